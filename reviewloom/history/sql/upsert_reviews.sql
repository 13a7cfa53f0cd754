SELECT
    user_id, parent_asin, timestamp_ms, rating, helpful_vote, text,
    min(run_date) OVER review AS first_seen,
    run_date AS last_seen,
    run_date < (SELECT max(run_date) FROM reviews) AS removed
FROM ${identified_review_rows}
WINDOW review AS (PARTITION BY user_id, parent_asin, timestamp_ms)
QUALIFY row_number() OVER (
    review ORDER BY run_date DESC, helpful_vote DESC, rating DESC NULLS LAST, text NULLS LAST
) = 1
