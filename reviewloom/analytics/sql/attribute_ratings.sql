WITH offered AS (
    SELECT DISTINCT parent_asin, attribute, lower(trim(value, ${whitespace})) AS attribute_value
    FROM (
        SELECT
            parent_asin,
            unnest(['color', 'material', 'size', 'department']) AS attribute,
            unnest([
                raw.details.color, raw.details.material, raw.details.size, raw.details.department
            ]) AS value
        FROM ${staged_product_rows}
        WHERE run_date = (SELECT max(run_date) FROM meta_data) AND parent_asin IS NOT NULL
    )
    WHERE attribute_value <> ''
)
SELECT
    attribute,
    attribute_value,
    count(DISTINCT parent_asin) AS products,
    count(run_date) AS reviews,
    count(*) FILTER (rating IN (1, 2)) AS negative_reviews,
    mean(rating) AS avg_rating
FROM offered LEFT JOIN ${current_reviews} USING (parent_asin)
GROUP BY ALL
