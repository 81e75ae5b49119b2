WITH wins AS (
    SELECT
        *,
        if(result_home = 'W', home_team, away_team) AS winner,
        if(result_home = 'W', away_team, home_team) AS loser
    FROM $silver_match_results
    QUALIFY count(*) OVER (PARTITION BY date, home_team, away_team) = 1
),
replayed AS (
    SELECT
        match_id, date, winner, loser, minute,
        sum(if(team = winner, 1, -1)) OVER (whole ORDER BY minute) AS margin
    FROM wins JOIN $silver_goalscorers USING (date, home_team, away_team)
    WHERE result_home IN ('W', 'L') AND home_team <> away_team
    WINDOW whole AS (PARTITION BY date, home_team, away_team)
    QUALIFY count(minute) FILTER (team = home_team) OVER whole = home_score
        AND count(minute) FILTER (team = away_team) OVER whole = away_score
        AND count(*) OVER whole = home_score::BIGINT + away_score
)
SELECT
    match_id, date, winner, loser,
    (-min(margin))::INTEGER AS largest_deficit,
    min(minute) FILTER (lowest_from_here > 0) AS ahead_from_minute
FROM (
    SELECT *, min(margin) OVER (PARTITION BY match_id ORDER BY minute DESC) AS lowest_from_here
    FROM replayed
)
GROUP BY 1, 2, 3, 4
HAVING min(margin) < 0
