WITH dated AS (
    SELECT user_id, reviewed_at,
        date_trunc('month', min(reviewed_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM ${current_reviews}
    WHERE user_id IS NOT NULL AND reviewed_at IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, reviewed_at::DATE)::INTEGER AS months_since,
    count(DISTINCT user_id) AS active_reviewers,
    cohort_size,
    active_reviewers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
