SELECT
    if(grouping(group_name) = 0, 'group', 'confederation') AS grouped_by,
    ifnull(group_name, confederation) AS label,
    count(*) AS teams,
    count(*) FILTER (has_history) AS with_history,
    count(*) FILTER (is_host) AS hosts,
    min(fifa_ranking) AS best_ranking,
    round(avg(1e4 * fifa_ranking)) / 1e4 AS avg_ranking,
    ifnull(sum(p.matches_played), 0)::BIGINT AS matches_played,
    ifnull(sum(p.goal_difference), 0)::BIGINT AS goal_difference,
    ifnull(sum(p.wc_wins), 0)::BIGINT AS wc_wins,
    round(1e4 * sum(goals_for) / sum(p.matches_played)) / 1e4 AS avg_goals_for,
    round(1e4 * sum(goals_against) / sum(p.matches_played)) / 1e4 AS avg_goals_against
FROM $fct_cup_participants AS p
GROUP BY GROUPING SETS (group_name, confederation)
