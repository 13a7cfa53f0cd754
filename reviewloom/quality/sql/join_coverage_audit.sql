WITH r AS (SELECT run_date, parent_asin, count(*) AS n FROM ${staged_review_rows} GROUP BY ALL),
p AS (SELECT run_date, parent_asin, count(*) AS n FROM ${staged_product_rows} GROUP BY ALL),
findings AS (
    SELECT
        run_date,
        parent_asin,
        CASE
            WHEN p.n IS NULL THEN 'orphan'
            WHEN r.n IS NULL THEN 'unreviewed'
            WHEN p.n > 1 THEN 'fan_out'
        END AS finding,
        coalesce(r.n, 0) AS review_rows,
        coalesce(p.n, 0) AS product_rows,
        coalesce(r.n, 0) * coalesce(p.n, 1) AS joined_rows
    FROM r FULL JOIN p USING (run_date, parent_asin)
)
SELECT *, (
    SELECT min(p.run_date) FROM p
    WHERE f.finding = 'orphan' AND p.parent_asin = f.parent_asin AND p.run_date > f.run_date
) AS listed_later
FROM findings AS f
WHERE parent_asin IS NOT NULL AND finding IS NOT NULL
