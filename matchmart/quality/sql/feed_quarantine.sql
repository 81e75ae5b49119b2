SELECT DISTINCT
    report_id,
    concat_ws(
        ',',
        if(typed.date IS NULL, 'date_not_null', NULL),
        if(year(typed.date) < 1930, 'no_pre_1930_rows', NULL),
        if(least(typed.home_score, typed.away_score) < 0, 'scores_not_negative', NULL),
        if(home_key = away_key, 'teams_differ', NULL),
        if(home_key IS NULL OR away_key IS NULL, 'teams_not_null', NULL)
    ) AS broken_rules,
    sent.date,
    sent.home_team,
    sent.away_team,
    sent.home_score,
    sent.away_score
FROM $feed_typed_reports AS typed
JOIN result_feed AS sent USING (report_id)
WHERE broken_rules <> ''
