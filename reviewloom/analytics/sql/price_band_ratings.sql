SELECT
    main_category,
    CASE
        WHEN price < 10 THEN 'under_10'
        WHEN price < 25 THEN '10_to_25'
        WHEN price < 50 THEN '25_to_50'
        WHEN price < 100 THEN '50_to_100'
        WHEN price >= 100 THEN 'from_100'
        ELSE 'unknown'
    END AS price_band,
    count(DISTINCT parent_asin) AS products,
    count(run_date) AS reviews,
    count(*) FILTER (rating = 1) AS stars_1,
    count(*) FILTER (rating = 2) AS stars_2,
    count(*) FILTER (rating = 3) AS stars_3,
    count(*) FILTER (rating = 4) AS stars_4,
    count(*) FILTER (rating = 5) AS stars_5,
    count(run_date) - count(rating) AS unrated,
    mean(rating) AS avg_rating
FROM ${current_products} LEFT JOIN ${current_reviews} USING (parent_asin)
GROUP BY main_category, price_band
