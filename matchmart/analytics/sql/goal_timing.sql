WITH cup AS (SELECT DISTINCT date, home_team, away_team, true AS found FROM $fct_wc_only),
banded AS (
    SELECT
        (decade(date) * 10)::INTEGER AS decade,
        found IS NOT NULL AS in_world_cup,
        if(
            minute >= 1,
            ['1-15', '16-30', '31-45', '46-60', '61-75', '76-90', '91+'][
                least((minute - 1) // 15, 6) + 1
            ],
            'unknown'
        ) AS minute_band,
        penalty,
        own_goal
    FROM $silver_goalscorers LEFT JOIN cup USING (date, home_team, away_team)
)
SELECT
    decade, in_world_cup, minute_band,
    count(*) AS goals,
    count(*) FILTER (penalty) AS penalties,
    count(*) FILTER (own_goal) AS own_goals,
    round(1e4 * goals / sum(goals) OVER (PARTITION BY decade, in_world_cup)) / 1e4 AS goal_share
FROM banded
GROUP BY 1, 2, 3
