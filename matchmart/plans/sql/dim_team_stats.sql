SELECT
    team,
    count(*) AS matches_played,
    count(*) FILTER (scored > conceded) AS wins,
    count(*) FILTER (scored = conceded) AS draws,
    count(*) FILTER (scored < conceded) AS losses,
    round(1e4 * wins / matches_played) / 1e4 AS win_pct,
    sum(scored)::BIGINT AS goals_for,
    sum(conceded)::BIGINT AS goals_against,
    goals_for - goals_against AS goal_difference,
    round(1e4 * goals_for / matches_played) / 1e4 AS avg_goals_for,
    round(1e4 * goals_against / matches_played) / 1e4 AS avg_goals_against,
    count(*) FILTER (conceded = 0) AS clean_sheets,
    round(1e4 * clean_sheets / matches_played) / 1e4 AS clean_sheet_pct,
    round(avg(1e4 * (scored > conceded)::INTEGER) FILTER (recency <= 20 AND team IS NOT NULL)) / 1e4
        AS recent_win_pct_last20,
    min(date) AS first_match,
    max(date) AS last_match,
    count(DISTINCT year) FILTER (is_world_cup) AS wc_appearances,
    count(*) FILTER (is_world_cup) AS wc_matches_played,
    count(*) FILTER (is_world_cup AND scored > conceded) AS wc_wins,
    round(1e4 * wc_wins / nullif(wc_matches_played, 0)) / 1e4 AS wc_win_pct,
    ifnull(sum(scored) FILTER (is_world_cup), 0)::BIGINT AS wc_goals_for,
    ifnull(sum(conceded) FILTER (is_world_cup), 0)::BIGINT AS wc_goals_against,
    wc_goals_for - wc_goals_against AS wc_goal_difference
FROM $played_sides
GROUP BY team
