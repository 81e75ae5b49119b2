WITH mentions AS (
    SELECT unnest([home_team, away_team]) AS name FROM raw_results
    UNION ALL
    SELECT unnest([home_team, away_team, team]) FROM goalscorers
    UNION ALL
    SELECT unnest([home_team, away_team, winner]) FROM shootouts
)
FROM $canonical_spellings
