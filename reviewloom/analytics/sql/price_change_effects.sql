WITH periods AS (
    SELECT parent_asin, run_date, price
    FROM ${prices_per_load}
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY parent_asin ORDER BY run_date)
), received AS (
    SELECT periods.parent_asin, run_date, count(*) AS reviews, avg(rating) AS avg_rating
    FROM ${price_at_review} AS written
    ASOF JOIN periods ON periods.parent_asin = written.parent_asin AND price_date >= run_date
    GROUP BY ALL
), newest AS (
    SELECT max(run_date) AS last_day
    FROM (SELECT run_date FROM meta_data UNION ALL SELECT run_date FROM reviews)
)
SELECT
    run_date, parent_asin,
    lag(price) OVER in_time AS old_price, price AS new_price,
    (run_date - lag(run_date) OVER in_time)::INTEGER AS old_days,
    (coalesce(lead(run_date) OVER in_time, last_day + 1) - run_date)::INTEGER AS new_days,
    coalesce(lag(reviews) OVER in_time, 0) AS old_reviews, coalesce(reviews, 0) AS new_reviews,
    lag(avg_rating) OVER in_time AS old_avg_rating, avg_rating AS new_avg_rating
FROM periods LEFT JOIN received USING (parent_asin, run_date), newest
WINDOW in_time AS (PARTITION BY parent_asin ORDER BY run_date)
QUALIFY old_price IS NOT NULL
