SELECT
    team, recency, match_id, date, is_home, opponent, scored AS goals_for,
    conceded AS goals_against, result, is_world_cup
FROM $played_sides
WHERE team IS NOT NULL
