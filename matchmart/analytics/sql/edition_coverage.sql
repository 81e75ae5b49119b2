WITH listed AS (SELECT DISTINCT date, home_team, away_team, true AS found FROM $silver_goalscorers)
SELECT
    year AS wc_year,
    count(*) AS matches,
    count(result_home) AS played,
    count(*) FILTER (had_shootout) AS shootouts,
    list_unique(list(home_team) || list(away_team))::BIGINT AS teams,
    ifnull(sum(home_score::BIGINT + away_score), 0)::BIGINT AS goals,
    min(date) AS first_match,
    max(date) AS last_match,
    count(result_home) FILTER (found) AS with_goal_rows
FROM $fct_wc_only LEFT JOIN listed USING (date, home_team, away_team)
GROUP BY year
