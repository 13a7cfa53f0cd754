SELECT
    parent_asin,
    max(average_rating) AS average_rating,
    max(number_of_ratings) AS number_of_ratings,
    max(price) AS price,
    max(seller) AS seller,
    max(title) AS title,
    max(main_category) AS main_category,
    max(nullif(array_to_string(
        [trim(c, ${whitespace}) FOR c IN raw.categories IF trim(c, ${whitespace}) <> ''], ' > '
    ), '')) AS category_path
FROM ${staged_product_rows}
WHERE run_date = (SELECT max(run_date) FROM meta_data) AND parent_asin IS NOT NULL
GROUP BY parent_asin
