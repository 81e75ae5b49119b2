WITH texts AS (FROM raw_results),
results AS (
    SELECT DISTINCT
        match_day AS date,
        lower(trim(home_team, ' ')) AS home_key,
        lower(trim(away_team, ' ')) AS away_key,
        trim(tournament, ' ') AS tournament_clean
    FROM $parsed_texts
),
goals AS (
    SELECT DISTINCT
        date,
        nullif(lower(trim(home_team, ' ')), '') AS home_key,
        nullif(lower(trim(away_team, ' ')), '') AS away_key,
        nullif(lower(trim(team, ' ')), '') AS team_key,
        trim(scorer, ' ') AS scorer,
        try_cast(regexp_extract(minute, '\A\s*([+-]?\d+)\s*\z', 1) AS INTEGER) AS minute,
        own_goal,
        penalty
    FROM goalscorers
)
FROM goals JOIN results USING (date, home_key, away_key)
WHERE date >= DATE '1930-01-01'
