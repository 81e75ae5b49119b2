WITH stats AS $dim_team_stats,
sides AS $played_sides,
fixtures AS (
    SELECT
        *,
        (
            SELECT [count(*), count(*) FILTER (s.result = 'W'), count(*) FILTER (s.result = 'L')]
            FROM sides AS s
            WHERE s.team = m.home_team
                AND s.opponent = m.away_team
                AND s.team <> s.opponent
                AND s.date < m.date
        ) AS earlier
    FROM $silver_match_results AS m
    WHERE result_home IS NULL
)
SELECT
    match_id, date, home_team, away_team,
    home.win_pct AS home_win_pct,
    home.recent_win_pct_last20 AS home_form,
    away.win_pct AS away_win_pct,
    away.recent_win_pct_last20 AS away_form,
    earlier[1] AS meetings,
    earlier[2] AS home_team_wins,
    earlier[3] AS away_team_wins
FROM fixtures
LEFT JOIN stats AS home ON home.team = home_team
LEFT JOIN stats AS away ON away.team = away_team
