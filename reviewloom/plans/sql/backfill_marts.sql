SELECT
    run_date,
    seller,
    count(*) AS total_reviews,
    count(*) - count(text) AS reviews_without_message,
    count(*) FILTER (rating = 5) AS five_star_reviews,
    count(*) FILTER (rating = 1) AS one_star_reviews,
    mean(rating) AS avg_rating,
    reviews_without_message / count(*) AS pct_reviews_without_message,
    five_star_reviews / count(*) AS pct_five_star_reviews,
    one_star_reviews / count(*) AS pct_one_star_reviews
FROM ${staged_review_rows} LEFT JOIN ${staged_product_rows} USING (run_date, parent_asin)
GROUP BY run_date, seller
