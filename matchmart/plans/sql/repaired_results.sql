-- Every raw result with its typed values and its case-repaired teams, `home` and `away`.
WITH lookup AS $spelling_lookup, texts AS (FROM raw_results)
SELECT
    *,
    (SELECT canonical_name FROM lookup WHERE raw_name = trim(home_team, ' ')) AS home,
    (SELECT canonical_name FROM lookup WHERE raw_name = trim(away_team, ' ')) AS away
FROM $parsed_texts
