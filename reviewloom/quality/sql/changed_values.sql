SELECT table_name, column_name, raw_value, staged_value, outcome, count(*) AS occurrences
FROM ${staging_outcomes}
WHERE outcome IN ('defaulted', 'discarded', 'altered')
GROUP BY ALL
