WITH earlier AS (WITH raw_results AS (FROM raw_results_prior) FROM $silver_match_results),
target AS (SELECT match_id, list(m ORDER BY m) AS held FROM earlier AS m GROUP BY match_id),
source AS (
    SELECT match_id, list(m ORDER BY m) AS sent FROM $silver_match_results AS m GROUP BY match_id
)
SELECT
    match_id,
    CASE
        WHEN held IS NULL THEN 'insert'
        WHEN sent IS NULL THEN 'delete'
        ELSE 'update'
    END AS action,
    ifnull(len(held), 0) AS target_rows,
    ifnull(len(sent), 0) AS source_rows,
    held IS DISTINCT FROM sent AS changed
FROM target FULL JOIN source USING (match_id)
