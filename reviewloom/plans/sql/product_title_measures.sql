-- The measures of the joined view per key and title; three marts are selections of them.
SELECT
    parent_asin,
    product_title,
    count(review_message) AS number_of_reviews,
    mean(user_rating) AS avg_rating,
    max(price) AS current_price,
    sum(number_of_helpful_votes)::BIGINT AS total_helpful_votes,
    total_helpful_votes / count(*) AS avg_helpful_votes,
    max(number_of_helpful_votes) AS max_helpful_votes,
    count(*) FILTER (user_rating IN (4, 5)) AS positive_reviews,
    count(*) FILTER (user_rating = 3) AS neutral_reviews,
    count(*) FILTER (user_rating IN (1, 2)) AS negative_reviews,
    ((20000 * positive_reviews + count(*)) // (2 * count(*))) / 100 AS pct_positive_reviews
FROM ${int_joined_product_data}
GROUP BY parent_asin, product_title
