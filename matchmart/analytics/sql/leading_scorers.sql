SELECT
    team,
    row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, scorer)::INTEGER AS position,
    scorer,
    count(*) AS goals,
    count(*) FILTER (penalty) AS penalties,
    count(DISTINCT (date, home_team, away_team)) AS matches_scored_in,
    min(date) AS first_goal,
    max(date) AS last_goal
FROM $silver_goalscorers
WHERE team IS NOT NULL AND scorer <> '' AND own_goal IS NOT TRUE
GROUP BY team, scorer
QUALIFY position <= 10
