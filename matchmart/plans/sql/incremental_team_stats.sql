WITH old_sides AS (
    WITH raw_results AS (FROM raw_results_prior)
    SELECT team, match_id, home_team, away_team, home_score, away_score FROM $played_sides
),
new_sides AS (
    SELECT team, match_id, home_team, away_team, home_score, away_score FROM $played_sides
),
touched AS (
    SELECT team FROM (FROM old_sides EXCEPT ALL FROM new_sides)
    UNION
    SELECT team FROM (FROM new_sides EXCEPT ALL FROM old_sides)
)
SELECT
    touched.team,
    CASE
        WHEN stats.matches_played IS NULL THEN 'delete'
        WHEN EXISTS (FROM old_sides WHERE team IS NOT DISTINCT FROM touched.team) THEN 'update'
        ELSE 'insert'
    END AS action,
    stats.* EXCLUDE (team)
FROM touched
LEFT JOIN $dim_team_stats AS stats ON stats.team IS NOT DISTINCT FROM touched.team
