SELECT
    parent_asin,
    count(*) AS total_reviews,
    count(*) - count(review_message) AS reviews_without_text,
    ((20000 * reviews_without_text + count(*)) // (2 * count(*))) / 100 AS pct_reviews_without_text,
    mean(number_of_helpful_votes) AS avg_helpful_votes
FROM ${int_joined_product_data}
GROUP BY parent_asin
