WITH findings AS (
    SELECT 'feed_typed_reports' AS table_name, unnest([
        ('date_not_null', 'error', sum(if(date IS NULL, 1, 0)), 0),
        ('teams_not_null', 'error', sum(if(home_key IS NULL OR away_key IS NULL, 1, 0)), 0),
        ('teams_differ', 'error', sum(if(home_key = away_key, 1, 0)), 0),
        ('scores_not_negative', 'error', sum(if(least(home_score, away_score) < 0, 1, 0)), 0),
        ('no_pre_1930_rows', 'error', sum(if(year(date) < 1930, 1, 0)), 0),
        ('result_in_domain_W_D_L', 'error', sum(if(result_home NOT IN ('W', 'D', 'L'), 1, 0)), 0),
        ('neutral_not_null', 'warn', sum(if(neutral IS NULL, 1, 0)), 0),
        ('row_count_positive', 'error', count(*), greatest(count(*), 1)),
        ('row_count_equals_source', 'warn', count(*), (SELECT count(*) FROM result_feed)),
        ('fixture_unique', 'warn', count(*), count(DISTINCT (date, home_key, away_key)))
    ]) AS finding
    FROM $feed_typed_reports
)
SELECT * EXCLUDE (table_name) FROM $rule_outcomes
