SELECT review_message, user_rating, number_of_helpful_votes, seller, product_title
FROM ${rank_reviews}
WHERE rn <= 10
