WITH rated AS (SELECT avg_rating FROM ${fact_product_reviews} WHERE avg_rating IS NOT NULL)
SELECT
    floor(avg_rating + 0.5) AS rating,
    count(*) AS number_of_products,
    ((20000 * count(*) // (SELECT count(*) FROM rated) + 1) // 2) / 100 AS pct_of_products
FROM rated
GROUP BY rating
