FROM $silver_match_results
