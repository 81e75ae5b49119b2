WITH texts AS (FROM raw_results)
SELECT
    date, home_team, away_team, home_score, away_score, tournament, city, country, neutral,
    CASE
        WHEN ifnull(trim(date, ' '), '') = '' THEN 'missing_date'
        WHEN min(match_day) IS NOT NULL THEN 'before_1930'
        ELSE 'unparsed_date'
    END AS reason,
    count(*) AS copies
FROM $parsed_texts
WHERE match_day IS NULL OR match_day < DATE '1930-01-01'
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
