WITH joined AS (
    SELECT * FROM ${current_products} LEFT JOIN ${current_reviews} USING (parent_asin)
    WHERE seller IS NOT NULL
),
ranges AS (
    SELECT
        seller,
        count(*) AS products,
        count(*) FILTER (n > 0) AS reviewed_products,
        list(price ORDER BY price NULLS LAST)[(count(price) + 1) // 2] AS median_price,
        first(parent_asin ORDER BY n DESC, parent_asin) FILTER (n > 0) AS top_product,
        max(n) / nullif(sum(n), 0) AS top_product_share
    FROM (SELECT seller, parent_asin, price, count(run_date) AS n FROM joined GROUP BY ALL)
    GROUP BY seller
),
audiences AS (
    SELECT seller, count(run_date) AS reviews, count(DISTINCT user_id) AS reviewers,
        mean(rating) AS avg_rating
    FROM joined
    GROUP BY seller
)
SELECT
    seller, products, reviewed_products, median_price, reviews, reviewers, avg_rating,
    top_product, top_product_share
FROM ranges JOIN audiences USING (seller)
