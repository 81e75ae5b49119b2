WITH log AS $team_match_log,
openings AS (
    SELECT team, year(date)::INTEGER AS wc_year, min(date) AS opening_date
    FROM log
    WHERE is_world_cup
    GROUP BY 1, 2
),
history AS (
    SELECT
        openings.*,
        log.* EXCLUDE (team),
        1e4 * (result = 'W')::INTEGER AS won,
        row_number() OVER (PARTITION BY openings.team, wc_year ORDER BY recency) AS steps_back
    FROM openings
    LEFT JOIN log ON log.team = openings.team AND log.date < opening_date
)
SELECT
    team, wc_year, opening_date,
    count(result) AS matches_before,
    ifnull(sum(goals_for) - sum(goals_against), 0)::BIGINT AS goal_difference_before,
    count(DISTINCT year(date)) FILTER (is_world_cup) AS wc_appearances_before,
    round(avg(won)) / 1e4 AS win_pct_before,
    round(avg(won) FILTER (steps_back <= 20)) / 1e4 AS recent_win_pct_before
FROM history
GROUP BY 1, 2, 3
