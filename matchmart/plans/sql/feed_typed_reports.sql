WITH texts AS (SELECT DISTINCT * FROM result_feed)
SELECT
    report_id,
    reported_at,
    match_day AS date,
    nullif(lower(trim(home_team, ' ')), '') AS home_key,
    nullif(lower(trim(away_team, ' ')), '') AS away_key,
    home_goals AS home_score,
    away_goals AS away_score,
    trim(tournament, ' ') AS tournament_clean,
    is_neutral AS neutral,
    ['L', 'D', 'W'][2 + sign(home_goals::BIGINT - away_goals)] AS result_home,
    tournament_clean = 'FIFA World Cup' AS is_world_cup
FROM $parsed_texts
