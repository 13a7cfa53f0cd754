SELECT parent_asin, product_title, total_helpful_votes, avg_helpful_votes, max_helpful_votes
FROM ${product_title_measures}
