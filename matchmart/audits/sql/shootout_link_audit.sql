WITH results AS (SELECT DISTINCT * EXCLUDE (home_team, away_team) FROM $repaired_results),
shot AS (
    SELECT match_day, home, away, victor, count(*) AS copies
    FROM $repaired_shootouts
    GROUP BY 1, 2, 3, 4
),
linked AS (
    SELECT
        shot.*, count(results.date) AS match_rows, bool_or(home_goals = away_goals) AS drawn
    FROM shot LEFT JOIN results USING (match_day, home, away)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT
    match_day AS date,
    home AS home_team,
    away AS away_team,
    victor AS winner,
    copies,
    match_rows,
    CASE
        WHEN match_rows = 0 AND EXISTS (
            FROM results AS r
            WHERE r.match_day = linked.match_day AND r.home = linked.away AND r.away = linked.home
        ) THEN 'swapped'
        WHEN match_rows = 0 THEN 'orphan'
        WHEN (victor IN (home, away)) IS NOT TRUE THEN 'bad_winner'
        WHEN drawn IS NOT TRUE THEN 'not_drawn'
        ELSE 'ok'
    END AS status
FROM linked
