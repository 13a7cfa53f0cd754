SELECT
    parent_asin, product_title,
    positive_reviews, neutral_reviews, negative_reviews, pct_positive_reviews
FROM ${product_title_measures}
