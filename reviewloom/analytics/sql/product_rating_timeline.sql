SELECT DISTINCT
    parent_asin,
    review_day,
    count(*) OVER (PARTITION BY parent_asin, review_day) AS day_ratings,
    count(*) OVER to_date AS ratings_to_date,
    mean(rating) OVER to_date AS avg_to_date,
    count(*) OVER (to_date RANGE INTERVAL 29 DAYS PRECEDING) AS ratings_30_days,
    mean(rating) OVER (to_date RANGE INTERVAL 29 DAYS PRECEDING) AS avg_30_days
FROM (SELECT *, reviewed_at::DATE AS review_day FROM ${current_reviews})
WHERE parent_asin IS NOT NULL AND review_day IS NOT NULL AND rating IS NOT NULL
WINDOW to_date AS (PARTITION BY parent_asin ORDER BY review_day)
