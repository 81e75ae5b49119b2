SELECT
    ['tournament_decade', 'tournament', 'decade', 'total'][grouping(tournament_clean, decade) + 1]
        AS grain,
    tournament_clean,
    decade,
    count(*) AS matches,
    count(*) FILTER (result_home = 'D') AS draws,
    sum(home_score::BIGINT + away_score)::BIGINT AS goals,
    round(1e4 * goals / matches) / 1e4 AS avg_goals,
    count(*) FILTER (NOT neutral) AS home_ground_matches,
    round(avg(1e4 * (result_home = 'W')::INTEGER) FILTER (NOT neutral)) / 1e4 AS home_win_pct
FROM $silver_match_results
WHERE result_home IS NOT NULL
GROUP BY CUBE (tournament_clean, decade)
HAVING matches > 0
