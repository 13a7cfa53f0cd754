SELECT
    parent_asin,
    total_reviews,
    row_number() OVER busiest_first AS position,
    100 * total_reviews / sum(total_reviews) OVER () AS pct_of_reviews,
    100 * sum(total_reviews) OVER busiest_first / sum(total_reviews) OVER () AS cumulative_pct
FROM ${fact_product_overall}
WINDOW busiest_first AS (ORDER BY total_reviews DESC, parent_asin NULLS LAST)
