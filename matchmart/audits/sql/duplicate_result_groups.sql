SELECT
    date, home AS home_team, away AS away_team, home_score, away_score, tournament, city, country,
    neutral,
    count(*) AS copies,
    count(DISTINCT results) AS raw_variants
FROM $repaired_results AS results
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
HAVING copies > 1
