WITH mentions AS (SELECT unnest([home_team, away_team]) AS name FROM raw_results)
FROM $canonical_spellings
