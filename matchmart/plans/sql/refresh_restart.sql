WITH gate AS $gate_state,
earlier AS (WITH raw_results AS (FROM raw_results_prior) FROM $dim_team_stats WHERE $gate_state)
FROM $dim_team_stats WHERE (FROM gate)
UNION ALL
FROM earlier WHERE NOT (FROM gate)
