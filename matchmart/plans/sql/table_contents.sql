-- Every row of the nine tables, with its key and its values as text.
SELECT 'silver_team_name_map' AS table_name, raw_name AS row_key, t::VARCHAR AS content
FROM $silver_team_name_map AS t
UNION ALL SELECT 'silver_match_results', match_id, t::VARCHAR FROM $silver_match_results AS t
UNION ALL SELECT 'silver_goalscorers', goal_id, t::VARCHAR FROM $silver_goalscorers AS t
UNION ALL SELECT 'silver_cup_roster', team, t::VARCHAR FROM $silver_cup_roster AS t
UNION ALL SELECT 'fct_match_results', match_id, t::VARCHAR FROM $fct_match_results AS t
UNION ALL SELECT 'fct_wc_only', match_id, t::VARCHAR FROM $fct_wc_only AS t
UNION ALL SELECT 'dim_team_stats', team, t::VARCHAR FROM $dim_team_stats AS t
UNION ALL SELECT 'fct_cup_participants', team, t::VARCHAR FROM $fct_cup_participants AS t
UNION ALL
SELECT 'dim_wc_team_edition', (team, wc_year)::VARCHAR, t::VARCHAR FROM $dim_wc_team_edition AS t
