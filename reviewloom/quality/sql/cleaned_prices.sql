SELECT * REPLACE (raw_value::DOUBLE AS raw_value, staged_value::DECIMAL(10, 2) AS staged_value)
FROM ${changed_values}
WHERE column_name = 'price'
