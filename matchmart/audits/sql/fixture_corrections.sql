WITH earlier AS (
    WITH raw_results AS (FROM raw_results_prior)
    SELECT date, COLUMNS('(home|away)_(team|score)'), tournament_clean, city, country, neutral
    FROM $silver_match_results
),
later AS (
    SELECT date, COLUMNS('(home|away)_(team|score)'), tournament_clean, city, country, neutral
    FROM $silver_match_results
),
differing AS (
    SELECT *, false AS is_new FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL
    SELECT *, true FROM (FROM later EXCEPT ALL FROM earlier)
)
SELECT
    date,
    home_team,
    away_team,
    CASE
        WHEN bool_and(is_new) THEN 'added'
        WHEN bool_and(NOT is_new) THEN 'withdrawn'
        WHEN bool_and(is_new) FILTER (played) THEN 'played'
        WHEN bool_and(NOT is_new) FILTER (played) THEN 'struck_out'
        WHEN list_sort(list([home_score, away_score]) FILTER (is_new))
            IS DISTINCT FROM list_sort(list([home_score, away_score]) FILTER (NOT is_new)) THEN 'score_corrected'
        ELSE 'details_corrected'
    END AS change,
    count(*) FILTER (NOT is_new) AS old_rows,
    count(*) FILTER (is_new) AS new_rows,
    (sum(home_score) FILTER (NOT is_new))::BIGINT AS old_home_score,
    (sum(away_score) FILTER (NOT is_new))::BIGINT AS old_away_score,
    (sum(home_score) FILTER (is_new))::BIGINT AS new_home_score,
    (sum(away_score) FILTER (is_new))::BIGINT AS new_away_score,
    CASE WHEN count(DISTINCT is_new) = 2 THEN concat_ws(
        ',',
        if(list_sort(list([home_score]) FILTER (is_new))
            IS DISTINCT FROM list_sort(list([home_score]) FILTER (NOT is_new)), 'home_score', NULL),
        if(list_sort(list([away_score]) FILTER (is_new))
            IS DISTINCT FROM list_sort(list([away_score]) FILTER (NOT is_new)), 'away_score', NULL),
        if(list_sort(list([tournament_clean]) FILTER (is_new))
            IS DISTINCT FROM list_sort(list([tournament_clean]) FILTER (NOT is_new)), 'tournament_clean', NULL),
        if(list_sort(list([city]) FILTER (is_new))
            IS DISTINCT FROM list_sort(list([city]) FILTER (NOT is_new)), 'city', NULL),
        if(list_sort(list([country]) FILTER (is_new))
            IS DISTINCT FROM list_sort(list([country]) FILTER (NOT is_new)), 'country', NULL),
        if(list_sort(list([neutral]) FILTER (is_new))
            IS DISTINCT FROM list_sort(list([neutral]) FILTER (NOT is_new)), 'neutral', NULL)
    ) END AS differing_columns
FROM (SELECT *, home_score IS NOT NULL AND away_score IS NOT NULL AS played FROM differing)
GROUP BY date, home_team, away_team
