SELECT * REPLACE (raw_value::BIGINT AS raw_value, staged_value::INTEGER AS staged_value)
FROM ${changed_values}
WHERE column_name = 'helpful_vote'
