-- Each value of a numeric column before and after staging, as doubles.
SELECT 'reviews' AS table_name, run_date, unnest(['helpful_vote', 'rating']) AS column_name,
    unnest([raw.helpful_vote::DOUBLE, raw.rating]) AS raw_value,
    unnest([helpful_vote, rating])::DOUBLE AS staged_value
FROM ${staged_review_rows}
UNION ALL
SELECT 'meta_data', run_date, unnest(['average_rating', 'rating_number', 'price']),
    unnest([raw.average_rating, raw.rating_number::DOUBLE, raw.price]),
    unnest([average_rating::DOUBLE, number_of_ratings::DOUBLE, price::DOUBLE])
FROM ${staged_product_rows}
