WITH prices AS ${prices_per_load},
quartiles AS (
    SELECT
        run_date, main_category,
        list(price ORDER BY price)[(count(*) + 3) // 4] AS lower_quartile,
        list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price,
        list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM prices
    GROUP BY run_date, main_category
)
SELECT
    p.*, lower_quartile, median_price, upper_quartile,
    CASE
        WHEN price - upper_quartile > 3 * (upper_quartile - lower_quartile) THEN 'high'
        WHEN lower_quartile - price > 3 * (upper_quartile - lower_quartile) THEN 'low'
    END AS side
FROM prices AS p
JOIN quartiles AS q
    ON q.run_date = p.run_date AND q.main_category IS NOT DISTINCT FROM p.main_category
WHERE side IS NOT NULL
