SELECT
    team,
    decade,
    count(*) AS matches_played,
    count(*) FILTER (scored > conceded) AS wins,
    count(*) FILTER (scored = conceded) AS draws,
    count(*) FILTER (scored < conceded) AS losses,
    sum(scored)::BIGINT AS goals_for,
    sum(conceded)::BIGINT AS goals_against,
    round(1e4 * wins / matches_played) / 1e4 AS win_pct,
    count(*) FILTER (is_world_cup) AS wc_matches_played,
    round(1e4 * count(*) FILTER (is_world_cup AND scored > conceded) / nullif(wc_matches_played, 0))
        / 1e4 AS wc_win_pct,
    rank() OVER (PARTITION BY decade ORDER BY wins DESC) AS wins_rank
FROM $played_sides
WHERE team IS NOT NULL
GROUP BY team, decade
