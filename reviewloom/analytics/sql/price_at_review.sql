SELECT
    r.parent_asin, user_id, reviewed_at, rating,
    known.run_date AS price_date, known.price AS price_then, today.price AS price_now
FROM ${current_reviews} AS r
ASOF LEFT JOIN ${prices_per_load} AS known
    ON known.parent_asin = r.parent_asin AND reviewed_at::DATE >= known.run_date
LEFT JOIN ${current_products} AS today ON today.parent_asin = r.parent_asin
WHERE r.parent_asin IS NOT NULL AND reviewed_at IS NOT NULL
