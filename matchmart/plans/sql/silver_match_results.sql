WITH fixtures AS (
    FROM (SELECT DISTINCT * EXCLUDE (home_team, away_team) FROM $repaired_results)
    LEFT JOIN (SELECT *, true AS shot FROM $repaired_shootouts) USING (match_day, home, away)
    WHERE match_day >= DATE '1930-01-01'
),
named AS (
    SELECT
        fixtures.*,
        ifnull(h.current, home) AS home_team,
        ifnull(a.current, away) AS away_team,
        ifnull(v.current, victor) AS shootout_winner,
        trim(tournament, ' ') AS tournament_clean,
        sign(home_goals::BIGINT - away_goals) AS home_edge
    FROM fixtures
    LEFT JOIN former_names h ON h.former = home AND match_day BETWEEN h.start_date AND h.end_date
    LEFT JOIN former_names a ON a.former = away AND match_day BETWEEN a.start_date AND a.end_date
    LEFT JOIN former_names v ON v.former = victor AND match_day BETWEEN v.start_date AND v.end_date
)
SELECT
    sha256(
        concat_ws('|', match_day, home_team, away_team, tournament_clean, home_goals, away_goals)
    ) AS match_id,
    match_day AS date,
    home_team,
    away_team,
    home_goals AS home_score,
    away_goals AS away_score,
    tournament_clean,
    trim(city, ' ') AS city,
    trim(country, ' ') AS country,
    is_neutral AS neutral,
    ['L', 'D', 'W'][2 + home_edge] AS result_home,
    ['L', 'D', 'W'][2 - home_edge] AS result_away,
    tournament_clean = 'FIFA World Cup' AS is_world_cup,
    shot IS NOT NULL AS had_shootout,
    shootout_winner,
    year(match_day)::INTEGER AS year,
    (decade(match_day) * 10)::INTEGER AS decade
FROM named
