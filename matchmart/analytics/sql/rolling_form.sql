SELECT
    team, recency, match_id, date,
    count(*) OVER span AS matches,
    count(*) FILTER (result = 'W') OVER span AS wins,
    (sum(goals_for) OVER span)::BIGINT AS goals_for,
    (sum(goals_against) OVER span)::BIGINT AS goals_against,
    round(1e4 * wins / matches) / 1e4 AS win_pct
FROM $team_match_log
WINDOW span AS (PARTITION BY team ORDER BY recency ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
