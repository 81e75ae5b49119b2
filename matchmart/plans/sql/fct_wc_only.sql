FROM $silver_match_results WHERE is_world_cup
