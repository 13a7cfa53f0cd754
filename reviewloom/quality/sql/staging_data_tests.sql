WITH r AS ${staged_review_rows},
p AS ${staged_product_rows},
verdicts (run_date, test_name, fails) AS (
    SELECT run_date, 'review_key_present', parent_asin IS NULL FROM r
    UNION ALL SELECT run_date, 'rating_present', rating IS NULL FROM r
    UNION ALL SELECT run_date, 'review_has_product', parent_asin IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM p WHERE p.run_date = r.run_date AND p.parent_asin = r.parent_asin
    ) FROM r
    UNION ALL SELECT run_date, 'product_key_present', parent_asin IS NULL FROM p
    UNION ALL SELECT run_date, 'product_key_unique',
        count(parent_asin) OVER (PARTITION BY run_date, parent_asin) > 1 FROM p
    UNION ALL SELECT run_date, 'price_positive', (price = 0) IS TRUE FROM p
),
tests AS (
    SELECT run_date, unnest([
        'review_key_present', 'rating_present', 'review_has_product',
        'product_key_present', 'product_key_unique', 'price_positive'
    ]) AS test_name
    FROM (SELECT DISTINCT run_date FROM verdicts)
)
SELECT
    run_date, test_name,
    count(fails) AS checked_rows,
    count(*) FILTER (fails) AS failing_rows,
    failing_rows = 0 AS passed
FROM tests LEFT JOIN verdicts USING (run_date, test_name)
GROUP BY run_date, test_name
