-- What staging did to each value. Equal doubles have equal spellings, so all compare as text.
SELECT
    *,
    CASE
        WHEN raw_value IS NULL AND staged_value IS NULL THEN 'missing'
        WHEN raw_value IS NULL THEN 'defaulted'
        WHEN staged_value IS NULL THEN 'discarded'
        WHEN raw_value <> staged_value THEN 'altered'
        ELSE 'unchanged'
    END AS outcome
FROM (
    SELECT * FROM ${staged_texts}
    UNION ALL
    SELECT table_name, run_date, column_name, raw_value::VARCHAR, staged_value::VARCHAR
    FROM ${staged_numbers}
)
