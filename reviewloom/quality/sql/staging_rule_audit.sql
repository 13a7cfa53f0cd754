SELECT
    table_name, run_date, column_name,
    count(*) FILTER (outcome = 'missing') AS missing,
    count(*) FILTER (outcome = 'defaulted') AS defaulted,
    count(*) FILTER (outcome = 'discarded') AS discarded,
    count(*) FILTER (outcome = 'altered') AS altered,
    count(*) FILTER (outcome = 'unchanged') AS unchanged
FROM ${staging_outcomes}
GROUP BY ALL
