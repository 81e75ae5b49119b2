WITH scores AS (
    SELECT
        date, home_team, away_team,
        count(*) AS played,
        sum(home_score)::BIGINT AS home_score,
        sum(away_score)::BIGINT AS away_score
    FROM $silver_match_results
    WHERE result_home IS NOT NULL
    GROUP BY 1, 2, 3
),
listed AS (
    SELECT
        date, home_team, away_team,
        count(*) AS goals,
        count(*) FILTER (team = home_team) AS for_home,
        count(*) FILTER (team = away_team AND team <> home_team) AS for_away
    FROM $silver_goalscorers
    GROUP BY 1, 2, 3
)
SELECT
    date, home_team, away_team,
    ifnull(played, 0) AS matches,
    home_score,
    away_score,
    ifnull(for_home, 0) AS home_goals,
    ifnull(for_away, 0) AS away_goals,
    ifnull(goals - for_home - for_away, 0) AS other_goals,
    CASE
        WHEN matches = 0 THEN 'no_match'
        WHEN [home_goals, away_goals, other_goals] = [home_score, away_score, 0] THEN 'complete'
        WHEN goals IS NULL THEN 'no_goal_rows'
        ELSE 'mismatch'
    END AS status
FROM scores FULL JOIN listed USING (date, home_team, away_team)
WHERE home_team IS NOT NULL AND away_team IS NOT NULL
