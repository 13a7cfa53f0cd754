WITH rated AS (
    SELECT
        main_category, parent_asin, title,
        count(*) AS rated_reviews,
        mean(rating) AS avg_rating,
        (sum(rating) * sum(count(*)) OVER category + 10 * sum(sum(rating)) OVER category)
            / ((count(*) + 10) * sum(count(*)) OVER category) AS weighted_rating
    FROM ${current_products} JOIN ${current_reviews} USING (parent_asin)
    WHERE rating IS NOT NULL
    GROUP BY main_category, parent_asin, title
    WINDOW category AS (PARTITION BY main_category)
)
SELECT
    main_category,
    (row_number() OVER (
        PARTITION BY main_category ORDER BY weighted_rating DESC, rated_reviews DESC, parent_asin
    ))::INTEGER AS position,
    * EXCLUDE (main_category)
FROM rated
QUALIFY position <= 10
