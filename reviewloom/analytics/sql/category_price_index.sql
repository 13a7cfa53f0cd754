WITH prices AS (SELECT * FROM ${prices_per_load} WHERE price > 0),
steps AS (
    SELECT
        n.run_date,
        n.main_category,
        count(*) AS matched_products,
        count(*) FILTER (n.price > o.price) AS raised,
        count(*) FILTER (n.price < o.price) AS lowered,
        geomean(n.price::DOUBLE / o.price::DOUBLE) AS price_ratio
    FROM prices AS n JOIN prices AS o USING (parent_asin)
    WHERE o.run_date = (SELECT max(m.run_date) FROM meta_data AS m WHERE m.run_date < n.run_date)
    GROUP BY n.run_date, n.main_category
)
SELECT *, 100 * product(price_ratio) OVER by_date AS chained_index
FROM steps
WINDOW by_date AS (PARTITION BY main_category ORDER BY run_date)
