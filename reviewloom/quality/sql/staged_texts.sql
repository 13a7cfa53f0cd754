-- Each value of a text column before and after staging.
SELECT 'reviews' AS table_name, run_date, unnest(['parent_asin', 'text']) AS column_name,
    unnest([raw.parent_asin, raw.text]) AS raw_value, unnest([parent_asin, text]) AS staged_value
FROM ${staged_review_rows}
UNION ALL
SELECT 'meta_data', run_date, unnest(['parent_asin', 'store', 'title']),
    unnest([raw.parent_asin, raw.store, raw.title]), unnest([parent_asin, seller, title])
FROM ${staged_product_rows}
