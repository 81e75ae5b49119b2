SELECT
    team,
    count(*) AS editions,
    count(*) FILTER (wins > 0) AS editions_with_win,
    avg(rate) AS mean_win_pct,
    max(rate) - min(rate) AS win_pct_range,
    first(wc_year ORDER BY rate DESC, goal_difference DESC, wc_year DESC) AS best_year,
    first(wc_year ORDER BY rate, goal_difference, wc_year DESC) AS worst_year
FROM (SELECT *, wins / matches_played AS rate FROM $dim_wc_team_edition)
WHERE team IS NOT NULL
GROUP BY team
