SELECT parent_asin, product_title, number_of_reviews, avg_rating, total_helpful_votes, current_price
FROM ${product_title_measures}
