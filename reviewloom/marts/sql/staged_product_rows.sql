-- Every product row with the staging rules applied, and the columns that other reports need.
-- Decimals are rounded from the shortest spelling of the double.
SELECT
    nullif(trim(m.parent_asin, ${whitespace}), '') AS parent_asin,
    if(m.average_rating BETWEEN 1 AND 5 AND NOT isnan(m.average_rating), m.average_rating, NULL)
        ::VARCHAR::DECIMAL(3, 2) AS average_rating,
    if(m.rating_number < 0, NULL, coalesce(m.rating_number, 0))::INTEGER AS number_of_ratings,
    if(m.price > 0 AND NOT isnan(m.price), m.price, NULL)::VARCHAR::DECIMAL(10, 2) AS price,
    nullif(trim(m.store, ${whitespace}), '') AS seller,
    nullif(trim(m.title, ${whitespace}), '') AS title,
    nullif(trim(m.main_category, ${whitespace}), '') AS main_category,
    m.run_date,
    m AS raw
FROM meta_data AS m
