SELECT
    parent_asin,
    max(COLUMNS(['product_title', 'seller', 'price'])),
    count(*) AS total_reviews,
    mean(user_rating) AS avg_user_rating,
    count(*) FILTER (user_rating = 5) AS five_star_reviews,
    count(*) FILTER (user_rating = 1) AS one_star_reviews,
    count(*) - count(review_message) AS reviews_without_message
FROM ${int_joined_product_data}
GROUP BY parent_asin
