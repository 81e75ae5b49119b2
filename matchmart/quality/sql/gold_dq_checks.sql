-- Each table gives a list of (rule, criticality, metric, the value that the metric must have).
WITH matches AS $silver_match_results,
stats AS $dim_team_stats,
findings AS (
    SELECT 'fct_match_results' AS table_name, unnest([
        ('row_count_equals_silver', 'error', count(*), (SELECT count(*) FROM matches)),
        ('match_id_unique', 'error', count(DISTINCT match_id), count(*))
    ]) AS finding
    FROM $fct_match_results
    UNION ALL
    SELECT 'fct_wc_only', unnest([
        ('all_is_world_cup', 'error', sum(if(NOT is_world_cup, 1, 0)), 0),
        (
            'row_count_equals_silver_wc', 'error',
            count(*), (SELECT count(*) FILTER (is_world_cup) FROM matches)
        )
    ])
    FROM $fct_wc_only
    UNION ALL
    SELECT 'dim_team_stats', unnest([
        ('team_unique', 'error', count(DISTINCT team), count(*)),
        (
            'wdl_sums_to_matches_played', 'error',
            sum(if(wins + draws + losses <> matches_played, 1, 0)), 0
        ),
        ('no_negative_goals', 'error', sum(if(least(goals_for, goals_against) < 0, 1, 0)), 0),
        (
            'clean_sheets_not_exceed_matches', 'error',
            sum(if(clean_sheets > matches_played, 1, 0)), 0
        ),
        (
            'recent_form_in_range', 'error',
            sum(if(recent_win_pct_last20 NOT BETWEEN 0 AND 1, 1, 0)), 0
        ),
        (
            'goals_reconcile_with_silver', 'error',
            sum(goals_for), (SELECT sum(home_score::BIGINT + away_score) FROM matches)
        )
    ])
    FROM stats
    UNION ALL
    SELECT 'fct_cup_participants', unnest([
        ('exactly_48', 'error', count(*), 48),
        ('team_unique', 'error', count(DISTINCT team), count(*)),
        ('all_have_history', 'warn', sum(if(NOT has_history, 1, 0)), 0)
    ])
    FROM $fct_cup_participants
    UNION ALL
    SELECT 'dim_wc_team_edition', unnest([
        ('pk_unique', 'error', count(*), count(DISTINCT (team, wc_year))),
        (
            'wdl_sums_to_matches_played', 'error',
            sum(if(wins + draws + losses <> matches_played, 1, 0)), 0
        ),
        (
            'reconciles_with_dim_team_stats_wc_matches', 'error',
            sum(matches_played), (SELECT sum(wc_matches_played) FROM stats)
        )
    ])
    FROM $dim_wc_team_edition
)
FROM $rule_outcomes
