SELECT
    team,
    wc_year,
    (count(*) OVER so_far)::INTEGER AS appearance,
    round(1e4 * wins / matches_played) / 1e4 AS win_pct,
    goal_difference,
    lag(wc_year) OVER so_far AS previous_year,
    goal_difference - lag(goal_difference) OVER so_far AS goal_difference_change,
    (sum(matches_played) OVER so_far)::BIGINT AS matches_so_far,
    (sum(wins) OVER so_far)::BIGINT AS wins_so_far
FROM $dim_wc_team_edition
WHERE team IS NOT NULL
WINDOW so_far AS (PARTITION BY team ORDER BY wc_year)
