WITH sellers AS (
    SELECT
        seller,
        regexp_replace(lower(seller), '[^\pL\pM\pN]+', '', 'g') AS bare_name,
        count(DISTINCT parent_asin) AS products,
        count(run_date) AS reviews
    FROM ${current_products} LEFT JOIN ${current_reviews} USING (parent_asin)
    GROUP BY seller
)
SELECT
    seller,
    first(seller) OVER (PARTITION BY bare_name ORDER BY products DESC, seller) AS preferred_name,
    count(*) OVER (PARTITION BY bare_name) AS spellings,
    products,
    reviews
FROM sellers
WHERE bare_name <> ''
QUALIFY spellings > 1
