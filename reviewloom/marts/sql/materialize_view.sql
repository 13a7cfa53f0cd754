SELECT
    seller,
    count(*) AS reviews,
    count(*) FILTER (user_rating IN (1, 2)) AS bad_reviews,
    count(DISTINCT parent_asin) FILTER (user_rating IN (1, 2)) AS products_affected,
    (sum(number_of_helpful_votes) FILTER (user_rating IN (1, 2)))::BIGINT AS bad_review_votes
FROM ${int_joined_product_data}
WHERE seller IS NOT NULL AND average_rating >= 4
GROUP BY seller
HAVING bad_reviews > 0
