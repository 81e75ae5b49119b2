WITH cells AS (
    SELECT 'raw_results' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_results)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'goalscorers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM goalscorers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shootouts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shootouts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'former_names', * FROM (SELECT COLUMNS(*)::VARCHAR FROM former_names)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cup_roster', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cup_roster)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    (max(length(cell)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('raw_results', 'goalscorers', 'shootouts', 'former_names', 'cup_roster')
GROUP BY table_name, column_name
