SELECT
    seller,
    count(*) AS total_reviews,
    count(*) - count(review_message) AS reviews_without_message,
    count(*) FILTER (user_rating = 5) AS five_star_reviews,
    count(*) FILTER (user_rating = 1) AS one_star_reviews,
    mean(user_rating) AS avg_rating,
    reviews_without_message / count(*) AS pct_reviews_without_message,
    five_star_reviews / count(*) AS pct_five_star_reviews,
    one_star_reviews / count(*) AS pct_one_star_reviews
FROM ${int_joined_product_data}
GROUP BY seller
