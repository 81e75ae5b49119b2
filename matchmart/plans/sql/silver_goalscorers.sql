WITH lookup AS $spelling_lookup,
goals AS (
    SELECT DISTINCT
        * EXCLUDE (home_team, away_team, team),
        (SELECT canonical_name FROM lookup WHERE raw_name = trim(home_team, ' ')) AS home,
        (SELECT canonical_name FROM lookup WHERE raw_name = trim(away_team, ' ')) AS away,
        (SELECT canonical_name FROM lookup WHERE raw_name = trim(team, ' ')) AS side
    FROM goalscorers
    WHERE date >= DATE '1930-01-01'
),
named AS (
    SELECT
        date,
        ifnull(h.current, home) AS home_team,
        ifnull(a.current, away) AS away_team,
        ifnull(s.current, side) AS team,
        trim(scorer, ' ') AS scorer,
        try_cast(regexp_extract(minute, '\A\s*([+-]?\d+)\s*\z', 1) AS INTEGER) AS minute,
        own_goal,
        penalty
    FROM goals
    LEFT JOIN former_names h ON h.former = home AND date BETWEEN h.start_date AND h.end_date
    LEFT JOIN former_names a ON a.former = away AND date BETWEEN a.start_date AND a.end_date
    LEFT JOIN former_names s ON s.former = side AND date BETWEEN s.start_date AND s.end_date
)
SELECT
    sha256(
        concat_ws(
            '|', date, home_team, away_team, team, scorer, ifnull(minute::VARCHAR, 'NA'),
            own_goal, penalty
        )
    ) AS goal_id,
    *,
    year(date)::INTEGER AS year
FROM named
