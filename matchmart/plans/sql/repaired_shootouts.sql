WITH lookup AS $spelling_lookup
SELECT
    date AS match_day,
    (SELECT canonical_name FROM lookup WHERE raw_name = trim(home_team, ' ')) AS home,
    (SELECT canonical_name FROM lookup WHERE raw_name = trim(away_team, ' ')) AS away,
    (SELECT canonical_name FROM lookup WHERE raw_name = trim(winner, ' ')) AS victor
FROM shootouts
