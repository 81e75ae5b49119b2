WITH cells AS (
    SELECT
        unnest(['date', 'home_score', 'away_score', 'neutral']) AS column_name,
        unnest([date, home_score, away_score, neutral]) AS cell
    FROM raw_results
    UNION ALL
    SELECT 'minute', minute FROM goalscorers
)
SELECT
    column_name,
    regexp_replace(
        regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'),
        '[a-z]', 'a', 'g'
    ) AS shape,
    count(*) AS row_count,
    count(DISTINCT cell) AS distinct_values,
    min(cell) AS example
FROM cells
GROUP BY column_name, shape
