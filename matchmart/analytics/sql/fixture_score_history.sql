WITH marked AS (
    SELECT
        *,
        [home_score, away_score]::VARCHAR IS DISTINCT FROM lag([home_score, away_score]::VARCHAR)
            OVER (PARTITION BY date, home_key, away_key ORDER BY reported_at, report_id) AS is_new
    FROM $feed_typed_reports
    WHERE date IS NOT NULL AND home_key IS NOT NULL AND away_key IS NOT NULL
),
numbered AS (
    SELECT
        *,
        (
            count(*) FILTER (is_new)
                OVER (PARTITION BY date, home_key, away_key ORDER BY reported_at, report_id)
        )::INTEGER AS version
    FROM marked
)
SELECT
    date, home_key, away_key, version, home_score, away_score,
    count(*) AS reports,
    min(reported_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY date, home_key, away_key ORDER BY version) AS valid_to
FROM numbered
GROUP BY 1, 2, 3, 4, 5, 6
