WITH loads AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS load_no
    FROM (SELECT DISTINCT run_date FROM meta_data)
),
states AS (
    SELECT run_date, parent_asin, max(COLUMNS(['title', 'seller', 'price']))
    FROM ${staged_product_rows}
    WHERE parent_asin IS NOT NULL
    GROUP BY run_date, parent_asin
),
runs AS (
    SELECT parent_asin, title, seller, price, min(run_date) AS valid_from, max(load_no) AS last_load
    FROM (
        SELECT *, load_no - row_number() OVER (
            PARTITION BY parent_asin, title, seller, price ORDER BY load_no
        ) AS island
        FROM states JOIN loads USING (run_date)
    )
    GROUP BY parent_asin, title, seller, price, island
)
SELECT
    parent_asin,
    (row_number() OVER (PARTITION BY parent_asin ORDER BY valid_from))::INTEGER AS version,
    valid_from, run_date AS valid_to, run_date IS NULL AS is_current, title, seller, price
FROM runs LEFT JOIN loads ON load_no = last_load + 1
