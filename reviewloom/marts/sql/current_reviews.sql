SELECT
    run_date, parent_asin, asin, user_id,
    epoch_ms(if(
        timestamp_ms >= epoch_ms(DATE '2000-01-01') AND timestamp_ms < epoch_ms(run_date + 1),
        timestamp_ms,
        NULL
    )) AS reviewed_at,
    rating, helpful_vote, review_title, text,
    raw.verified_purchase IS TRUE AS verified,
    coalesce(len(raw.images), 0)::INTEGER AS image_count
FROM ${staged_review_rows}
WHERE run_date = (SELECT max(run_date) FROM reviews)
