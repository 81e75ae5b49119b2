SELECT
    team AS team_a,
    opponent AS team_b,
    count(*) AS meetings,
    count(*) FILTER (is_world_cup) AS wc_meetings,
    count(*) FILTER (result = 'W') AS a_wins,
    count(*) FILTER (result = 'D') AS draws,
    count(*) FILTER (result = 'L') AS b_wins,
    sum(scored)::BIGINT AS a_goals,
    sum(conceded)::BIGINT AS b_goals,
    min(date) AS first_meeting,
    max(date) AS last_meeting
FROM $played_sides
WHERE team < opponent
GROUP BY team, opponent
