-- Each table gives a list of (rule, criticality, metric, the value that the metric must have).
WITH texts AS (SELECT DISTINCT * FROM raw_results),
source AS (SELECT count(*) FROM $parsed_texts WHERE match_day >= DATE '1930-01-01'),
findings AS (
    SELECT 'silver_match_results' AS table_name, unnest([
        ('row_count_matches_source_1930plus_deduped', 'error', count(*), (FROM source)),
        ('match_id_unique', 'error', count(DISTINCT match_id), count(*)),
        ('match_id_not_null', 'error', sum(if(match_id IS NULL, 1, 0)), 0),
        ('no_pre_1930_rows', 'error', sum(if(year < 1930, 1, 0)), 0),
        ('result_in_domain_W_D_L', 'error', sum(if(result_home NOT IN ('W', 'D', 'L'), 1, 0)), 0),
        (
            'result_consistent_with_score', 'warn',
            sum(if(strpos('LDW', result_home) - 2 <> sign(home_score::BIGINT - away_score), 1, 0)),
            0
        ),
        ('neutral_not_null', 'warn', sum(if(neutral IS NULL, 1, 0)), 0)
    ]) AS finding
    FROM $silver_match_results
    UNION ALL
    SELECT 'silver_goalscorers', unnest([
        ('goal_id_unique', 'error', count(DISTINCT goal_id), count(*)),
        ('row_count_positive', 'error', count(*), greatest(count(*), 1)),
        ('no_pre_1930_rows', 'error', sum(if(year < 1930, 1, 0)), 0)
    ])
    FROM $silver_goalscorers
    UNION ALL
    SELECT 'silver_cup_roster', unnest([
        ('exactly_48_teams', 'error', count(*), 48),
        ('team_unique', 'error', count(DISTINCT team), count(*))
    ])
    FROM $silver_cup_roster
)
FROM $rule_outcomes
