WITH rated AS (
    SELECT parent_asin, asin, rating FROM ${current_reviews} WHERE rating IS NOT NULL
), variants AS (
    SELECT parent_asin, asin, count(*) AS rated_reviews, avg(rating) AS avg_rating
    FROM rated GROUP BY ALL
)
SELECT
    variants.*,
    count(*) AS other_reviews,
    avg(other.rating) AS other_avg_rating,
    avg_rating - other_avg_rating AS gap
FROM variants
JOIN rated AS other ON other.parent_asin = variants.parent_asin AND other.asin <> variants.asin
GROUP BY 1, 2, 3, 4
HAVING rated_reviews >= 5 AND other_reviews >= 5
