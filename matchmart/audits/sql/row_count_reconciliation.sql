WITH matches AS $silver_match_results,
years AS (
    SELECT
        year(match_day)::INTEGER AS year,
        count(*) AS raw_rows,
        count(DISTINCT results) AS variants,
        count(DISTINCT (
            date, home, away, home_score, away_score, tournament, city, country, neutral
        )) AS remaining
    FROM $repaired_results AS results
    GROUP BY 1
)
SELECT
    year,
    raw_rows,
    raw_rows - variants AS exact_duplicates,
    variants - remaining AS casing_duplicates,
    if(year >= 1930, 0, remaining) AS dropped_rows,
    loaded - (remaining - dropped_rows) AS multiplied_rows,
    loaded AS silver_rows
FROM (SELECT *, (SELECT count(*) FROM matches WHERE year = years.year) AS loaded FROM years)
