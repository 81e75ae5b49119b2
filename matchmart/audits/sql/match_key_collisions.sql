WITH matches AS $silver_match_results,
repeated AS (
    SELECT match_id, min(date) AS date, count(*) AS row_count, count(DISTINCT m) AS distinct_rows
    FROM matches AS m
    GROUP BY match_id
    HAVING row_count > 1
),
cells AS (
    SELECT match_id, unnest(json_keys(to_json(m))) AS name, unnest(to_json(m) -> '$$.*') AS cell,
        unnest(range(17)) AS place
    FROM matches AS m SEMI JOIN repeated USING (match_id)
),
differing AS (
    SELECT match_id, name, place FROM cells GROUP BY 1, 2, 3 HAVING count(DISTINCT cell) > 1
)
SELECT
    *,
    (
        SELECT ifnull(string_agg(name, ',' ORDER BY place), '')
        FROM differing WHERE match_id = repeated.match_id
    ) AS differing_columns
FROM repeated
