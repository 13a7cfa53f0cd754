WITH loads AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date DESC) AS age
    FROM (SELECT run_date FROM reviews UNION SELECT run_date FROM meta_data)
),
r AS (
    SELECT age, parent_asin, helpful_vote, rating, text
    FROM ${staged_review_rows} JOIN loads USING (run_date)
),
p AS (
    SELECT age, parent_asin, average_rating, number_of_ratings, price, seller, title
    FROM ${staged_product_rows} JOIN loads USING (run_date)
    WHERE parent_asin IS NOT NULL
),
changed AS (
    SELECT parent_asin FROM r GROUP BY parent_asin, helpful_vote, rating, text
    HAVING count(*) FILTER (age = 1) <> count(*) FILTER (age = 2)
    UNION
    SELECT parent_asin FROM p
    GROUP BY parent_asin, average_rating, number_of_ratings, price, seller, title
    HAVING count(*) FILTER (age = 1) <> count(*) FILTER (age = 2)
),
mart AS (
    SELECT
        parent_asin,
        title AS product_title,
        count(text) AS number_of_reviews,
        mean(rating) AS avg_rating,
        sum(helpful_vote)::BIGINT AS total_helpful_votes,
        max(price) AS current_price
    FROM r LEFT JOIN p USING (age, parent_asin)
    WHERE age = 1
    GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT 1 FROM changed WHERE changed.parent_asin IS NOT DISTINCT FROM mart.parent_asin
) AS refreshed
FROM mart
