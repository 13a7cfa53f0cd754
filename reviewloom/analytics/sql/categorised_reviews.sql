SELECT r.*, main_category
FROM ${current_reviews} AS r LEFT JOIN ${current_products} USING (parent_asin)
