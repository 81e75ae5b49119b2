WITH sides AS (
    SELECT *, unnest([home_team, away_team]) AS team, unnest([away_team, home_team]) AS opponent
    FROM $silver_match_results
    WHERE had_shootout
)
SELECT
    team,
    count(*) AS shootouts,
    count(*) FILTER (shootout_winner = team) AS won,
    count(*) FILTER (shootout_winner = opponent AND opponent <> team) AS lost,
    count(*) - won - lost AS undecided,
    round(1e4 * won / nullif(won + lost, 0)) / 1e4 AS win_pct,
    count(*) FILTER (is_world_cup) AS wc_shootouts,
    count(*) FILTER (is_world_cup AND shootout_winner = team) AS wc_won,
    max(date) AS last_shootout
FROM sides
WHERE team IS NOT NULL
GROUP BY team
