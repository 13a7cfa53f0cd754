WITH dated AS (
    SELECT *, date_trunc('month', reviewed_at)::DATE AS month
    FROM ${categorised_reviews}
    WHERE reviewed_at IS NOT NULL
),
months AS (
    SELECT main_category,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS review_month
    FROM dated
    GROUP BY main_category
)
SELECT
    m.main_category,
    review_month,
    count(month) AS reviews,
    count(DISTINCT user_id) AS reviewers,
    mean(rating) AS avg_rating,
    count(month) / nullif(lag(count(month), 1) OVER by_month, 0) AS month_ratio,
    count(month) / nullif(lag(count(month), 12) OVER by_month, 0) AS year_ratio
FROM months AS m
LEFT JOIN dated AS d
    ON d.main_category IS NOT DISTINCT FROM m.main_category AND month = review_month
GROUP BY m.main_category, review_month
WINDOW by_month AS (PARTITION BY m.main_category ORDER BY review_month)
