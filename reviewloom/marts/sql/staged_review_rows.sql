-- Every review row with the staging rules applied, and the columns that other reports need.
SELECT
    greatest(coalesce(r.helpful_vote, 0), 0)::INTEGER AS helpful_vote,
    nullif(trim(r.parent_asin, ${whitespace}), '') AS parent_asin,
    if(r.rating BETWEEN 1 AND 5 AND NOT isnan(r.rating), floor(r.rating + 0.5), NULL)
        ::INTEGER AS rating,
    nullif(trim(r.text, ${whitespace}), '') AS text,
    nullif(trim(r.title, ${whitespace}), '') AS review_title,
    nullif(trim(r.asin, ${whitespace}), '') AS asin,
    nullif(trim(r.user_id, ${whitespace}), '') AS user_id,
    r.timestamp_ms,
    r.run_date,
    r AS raw
FROM reviews AS r
