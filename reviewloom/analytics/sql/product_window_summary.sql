WITH aged AS (
    SELECT *, run_date - reviewed_at::DATE AS age
    FROM ${current_reviews}
    WHERE parent_asin IS NOT NULL
),
summary AS (
    SELECT
        parent_asin,
        title,
        count(*) FILTER (age BETWEEN 1 AND 30) AS reviews,
        count(*) FILTER (age BETWEEN 31 AND 60) AS previous_reviews,
        mean(rating) FILTER (age BETWEEN 1 AND 30) AS avg_rating,
        mean(rating) FILTER (age BETWEEN 31 AND 60) AS previous_avg_rating,
        count(*) AS all_time_reviews
    FROM aged LEFT JOIN ${current_products} USING (parent_asin)
    GROUP BY parent_asin, title
)
SELECT *, rank() OVER (ORDER BY reviews - previous_reviews DESC) AS trend_rank
FROM summary
WHERE reviews > 0 OR previous_reviews > 0
