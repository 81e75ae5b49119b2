WITH texts AS (FROM raw_results)
SELECT
    report.date,
    home_key,
    away_key,
    report_id,
    report.home_score,
    report.away_score,
    count(match_day) AS result_rows,
    CASE
        WHEN report.home_score IS NULL OR report.away_score IS NULL THEN 'reported_unplayed'
        WHEN year(report.date) < 1930 THEN 'too_early'
        WHEN bool_or(home_goals = report.home_score AND away_goals = report.away_score)
            THEN 'agrees'
        WHEN bool_or(home_goals IS NOT NULL AND away_goals IS NOT NULL) THEN 'score_differs'
        WHEN result_rows > 0 THEN 'delivered_unplayed'
        ELSE 'not_delivered'
    END AS status
FROM $stream_latest_report AS report
LEFT JOIN $parsed_texts AS result
    ON match_day = report.date
    AND lower(trim(home_team, ' ')) = home_key
    AND lower(trim(away_team, ' ')) = away_key
GROUP BY 1, 2, 3, 4, 5, 6
HAVING count(result_home) > 0
    OR bool_or(year(match_day) >= 1930 AND home_goals IS NOT NULL AND away_goals IS NOT NULL)
