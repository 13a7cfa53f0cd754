SELECT
    parent_asin, helpful_vote AS number_of_helpful_votes, rating AS user_rating,
    text AS review_message, title AS product_title, seller, price, average_rating, number_of_ratings
FROM ${stg_reviews} LEFT JOIN ${stg_meta} USING (parent_asin)
