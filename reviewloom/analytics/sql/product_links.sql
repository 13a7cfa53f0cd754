SELECT DISTINCT src, dst
FROM (
    SELECT parent_asin AS src, trim(unnest(raw.bought_together), ${whitespace}) AS dst
    FROM ${staged_product_rows}
    WHERE run_date = (SELECT max(run_date) FROM meta_data)
)
WHERE src <> dst AND dst IN (SELECT parent_asin FROM ${current_products})
