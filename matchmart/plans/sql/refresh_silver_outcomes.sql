-- The Silver outcomes as a refresh sees them: source rows are compared after name repair.
SELECT * REPLACE (
    if(
        starts_with(rule, 'row_count_matches_source'),
        metric_value = (
            SELECT count(*)
            FROM (SELECT DISTINCT * EXCLUDE (home_team, away_team) FROM $repaired_results)
            WHERE match_day >= DATE '1930-01-01'
        ),
        passed
    ) AS passed
)
FROM $silver_dq_checks
