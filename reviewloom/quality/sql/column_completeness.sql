WITH counted AS (
    SELECT 'reviews' AS table_name, *
    FROM (
        SELECT run_date, count(*) AS row_count, count(COLUMNS(* EXCLUDE run_date))
        FROM reviews GROUP BY run_date
    ) UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (run_date, row_count))))
    UNION ALL
    SELECT 'meta_data', *
    FROM (
        SELECT run_date, count(*) AS row_count, count(COLUMNS(* EXCLUDE run_date))
        FROM meta_data GROUP BY run_date
    ) UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (run_date, row_count))))
    UNION ALL
    SELECT 'meta_data', run_date, row_count, 'details.' || member, filled_rows
    FROM (
        SELECT run_date, count(*) AS row_count, count(COLUMNS(* EXCLUDE run_date))
        FROM (SELECT run_date, details.* FROM meta_data) GROUP BY run_date
    ) UNPIVOT (filled_rows FOR member IN (COLUMNS(* EXCLUDE (run_date, row_count))))
)
SELECT
    table_name, run_date, column_name, row_count, filled_rows,
    filled_rows / row_count AS filled_share,
    lag(filled_share) OVER by_date AS previous_share,
    coalesce(abs(filled_share - previous_share) > 0.1, false) AS shifted
FROM counted
WINDOW by_date AS (PARTITION BY table_name, column_name ORDER BY run_date)
