WITH target AS (WITH raw_results AS (FROM raw_results_prior) FROM $dim_wc_team_edition)
SELECT
    ifnull(t.team, s.team) AS team,
    ifnull(t.wc_year, s.wc_year) AS wc_year,
    CASE WHEN t.wc_year IS NULL THEN 'insert' WHEN s.wc_year IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    t.matches_played AS old_matches_played,
    s.matches_played AS new_matches_played,
    t.goal_difference AS old_goal_difference,
    s.goal_difference AS new_goal_difference,
    t IS DISTINCT FROM s AS changed
FROM target AS t
FULL JOIN $dim_wc_team_edition AS s ON t.team = s.team AND t.wc_year = s.wc_year
