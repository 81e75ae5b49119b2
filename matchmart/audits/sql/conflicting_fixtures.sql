SELECT
    date,
    least(home_team, away_team) AS team_a,
    greatest(home_team, away_team) AS team_b,
    count(*) AS row_count,
    count(DISTINCT match_id) AS match_ids,
    count(DISTINCT home_team) > 1 AS sides_swapped,
    count(DISTINCT if(home_team <= away_team, [home_score, away_score], [away_score, home_score]))
        AS scorelines
FROM $silver_match_results
WHERE home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY 1, 2, 3
HAVING row_count > 1
