SELECT mart, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'fact_helpful_products', count(*), sum(total_helpful_votes) FROM ${fact_helpful_products}
    UNION ALL
    SELECT 'fact_product_overall', count(*), sum(total_reviews) FROM ${fact_product_overall}
    UNION ALL
    SELECT 'fact_product_reviews', count(*), sum(number_of_reviews) FROM ${fact_product_reviews}
    UNION ALL
    SELECT 'fact_product_sentiment', count(*), sum(positive_reviews) FROM ${fact_product_sentiment}
    UNION ALL
    SELECT 'fact_rating_distribution', count(*), sum(number_of_products)
    FROM ${fact_rating_distribution}
    UNION ALL
    SELECT 'fact_review_quality', count(*), sum(reviews_without_text) FROM ${fact_review_quality}
    UNION ALL
    SELECT 'fact_seller_reviews', count(*), sum(total_reviews) FROM ${fact_seller_reviews}
    UNION ALL
    SELECT 'fact_top_helpful_reviews', count(*), sum(number_of_helpful_votes)
    FROM ${fact_top_helpful_reviews}
) AS marts (mart, row_count, total)
