SELECT
    team,
    year AS wc_year,
    count(*) AS matches_played,
    count(*) FILTER (scored > conceded) AS wins,
    count(*) FILTER (scored = conceded) AS draws,
    count(*) FILTER (scored < conceded) AS losses,
    sum(scored)::BIGINT AS goals_for,
    sum(conceded)::BIGINT AS goals_against,
    goals_for - goals_against AS goal_difference
FROM $played_sides
WHERE is_world_cup
GROUP BY team, year
