WITH sides AS (
    SELECT
        unnest([home_key, away_key]) AS team_key,
        unnest([home_score, away_score]) AS scored,
        unnest([away_score, home_score]) AS conceded
    FROM $stream_latest_report
    WHERE result_home IS NOT NULL
)
SELECT
    team_key,
    count(*) AS matches_played,
    count(*) FILTER (scored > conceded) AS wins,
    count(*) FILTER (scored = conceded) AS draws,
    count(*) FILTER (scored < conceded) AS losses,
    count(*) FILTER (conceded = 0) AS clean_sheets,
    sum(scored)::BIGINT AS goals_for,
    sum(conceded)::BIGINT AS goals_against,
    round(1e4 * wins / matches_played) / 1e4 AS win_pct
FROM sides
GROUP BY team_key
