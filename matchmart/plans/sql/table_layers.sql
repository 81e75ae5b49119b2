SELECT table_name, if(starts_with(table_name, 'silver'), 'silver', 'gold') AS layer
FROM unnest([
    'silver_team_name_map', 'silver_match_results', 'silver_goalscorers', 'silver_cup_roster',
    'fct_match_results', 'fct_wc_only', 'dim_team_stats', 'fct_cup_participants',
    'dim_wc_team_edition'
]) AS names (table_name)
