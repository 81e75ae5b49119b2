SELECT DISTINCT ON (date, home_key, away_key)
    date, home_key, away_key, report_id, reported_at, home_score, away_score, result_home,
    tournament_clean
FROM $feed_typed_reports
WHERE date IS NOT NULL AND home_key IS NOT NULL AND away_key IS NOT NULL
ORDER BY reported_at DESC, report_id DESC
