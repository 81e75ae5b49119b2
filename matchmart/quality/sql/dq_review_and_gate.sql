SELECT
    layer,
    row_number() OVER (
        PARTITION BY layer ORDER BY passed NULLS FIRST, criticality = 'error', table_name, rule
    )::INTEGER AS position,
    * EXCLUDE (layer),
    criticality = 'error' AND passed IS FALSE AS blocks,
    NOT bool_or(blocks) OVER (PARTITION BY layer) AS layer_safe
FROM (
    SELECT 'silver' AS layer, * FROM $silver_dq_checks
    UNION ALL
    SELECT 'gold', * FROM $gold_dq_checks
)
