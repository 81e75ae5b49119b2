WITH results AS $repaired_results,
names AS (
    SELECT
        unnest([trim(home_team, ' '), trim(away_team, ' ')]) AS raw,
        unnest([home, away]) AS fixed
    FROM results
)
SELECT
    count(*) AS total_rows,
    count(*) - count(DISTINCT results) AS exact_duplicates,
    count(DISTINCT results) - (
        SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (home_team, away_team) FROM results)
    ) AS casing_duplicates,
    count(match_day) FILTER (contains(date, '/')) AS day_first_dates,
    count(*) - count(match_day) AS unparsed_dates,
    count(*) FILTER (home_goals IS NULL OR away_goals IS NULL) AS non_numeric_scores,
    count(*) - count(is_neutral) AS unparsed_neutral,
    count(*) FILTER (home <> trim(home_team, ' ') OR away <> trim(away_team, ' ')) AS miscased_rows,
    count(*) FILTER (
        trim(tournament, ' ') = 'FIFA World Cup' AND (home_goals IS NULL OR away_goals IS NULL)
    ) AS unplayed_wc_rows,
    (SELECT count(DISTINCT nullif(raw, '')) FROM names) AS names_before,
    (SELECT count(DISTINCT nullif(fixed, '')) FROM names) AS names_after
FROM results
