-- The caller's relation `texts`, which has the raw result columns, with their typed values added.
SELECT
    *,
    CASE
        WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN try_strptime(date, '%Y-%m-%d')
        WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}') THEN try_strptime(date, '%d/%m/%Y')
    END::DATE AS match_day,
    try_cast(regexp_extract(home_score, '\A\s*([+-]?\d+)\s*\z', 1) AS INTEGER) AS home_goals,
    try_cast(regexp_extract(away_score, '\A\s*([+-]?\d+)\s*\z', 1) AS INTEGER) AS away_goals,
    CASE lower(trim(neutral, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_neutral
FROM texts
