FROM $silver_match_results
QUALIFY dense_rank() OVER (PARTITION BY decade, is_world_cup ORDER BY match_id) <= 20
