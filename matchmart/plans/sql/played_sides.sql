-- Both sides of every played match, numbered per team from its latest match backwards.
SELECT
    *,
    row_number() OVER (PARTITION BY team ORDER BY date DESC, match_id, is_home DESC) AS recency
FROM (
    SELECT
        *,
        if(is_home, home_team, away_team) AS team,
        if(is_home, away_team, home_team) AS opponent,
        if(is_home, home_score, away_score) AS scored,
        if(is_home, away_score, home_score) AS conceded,
        if(is_home, result_home, result_away) AS result
    FROM (SELECT *, unnest([true, false]) AS is_home FROM $silver_match_results)
    WHERE result IS NOT NULL
)
