SELECT user_id, parent_asin, timestamp_ms, run_date, rating, helpful_vote, text
FROM ${staged_review_rows}
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND timestamp_ms IS NOT NULL
