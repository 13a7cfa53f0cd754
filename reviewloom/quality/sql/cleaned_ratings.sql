SELECT * REPLACE (raw_value::DOUBLE AS raw_value, staged_value::INTEGER AS staged_value)
FROM ${changed_values}
WHERE column_name = 'rating'
