-- Each row gives its key and a list of (rule, criticality, whether the row breaks it).
WITH judged AS (
    SELECT 'silver_match_results' AS table_name, match_id AS key, [
        ('match_id_unique', 'error', match_id IS NULL OR count(*) OVER (PARTITION BY match_id) > 1),
        ('match_id_not_null', 'error', match_id IS NULL),
        ('no_pre_1930_rows', 'error', year < 1930),
        ('result_in_domain_W_D_L', 'error', result_home NOT IN ('W', 'D', 'L')),
        (
            'result_consistent_with_score', 'warn',
            strpos('LDW', result_home) - 2 <> sign(home_score::BIGINT - away_score)
        ),
        ('neutral_not_null', 'warn', neutral IS NULL)
    ] AS verdicts
    FROM $silver_match_results
    UNION ALL
    SELECT 'silver_goalscorers', goal_id, [
        ('goal_id_unique', 'error', goal_id IS NULL OR count(*) OVER (PARTITION BY goal_id) > 1),
        ('no_pre_1930_rows', 'error', year < 1930)
    ]
    FROM $silver_goalscorers
    UNION ALL
    SELECT 'silver_cup_roster', team, [
        ('team_unique', 'error', team IS NULL OR count(*) OVER (PARTITION BY team) > 1)
    ]
    FROM $silver_cup_roster
)
SELECT table_name, verdict[1] AS rule, verdict[2] AS criticality, key, count(*) AS row_count
FROM (SELECT *, unnest(verdicts) AS verdict FROM judged)
WHERE verdict[3]
GROUP BY ALL
