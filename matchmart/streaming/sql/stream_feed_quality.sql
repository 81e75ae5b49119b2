WITH texts AS (SELECT DISTINCT * FROM result_feed)
SELECT
    reported_at::DATE AS report_day,
    count(*) AS reports,
    count(match_day) FILTER (contains(date, '/')) AS day_first_dates,
    count(*) - count(match_day) AS unparsed_dates,
    count(*) FILTER (home_goals IS NULL OR away_goals IS NULL) AS missing_scores,
    count(*) FILTER ((trim(home_team, ' ') <> '' AND trim(away_team, ' ') <> '') IS NOT TRUE)
        AS missing_teams,
    count(*) - count(is_neutral) AS unparsed_neutral,
    count(*) FILTER (
        home_team = upper(home_team) AND regexp_matches(home_team, '[A-Z]{2,}')
        OR away_team = upper(away_team) AND regexp_matches(away_team, '[A-Z]{2,}')
    ) AS all_caps_names
FROM $parsed_texts
GROUP BY 1
