SELECT run_date, parent_asin, max(main_category) AS main_category, max(price) AS price
FROM ${staged_product_rows} AS listings
WHERE parent_asin IS NOT NULL
GROUP BY run_date, parent_asin
HAVING count(listings.price) > 0
