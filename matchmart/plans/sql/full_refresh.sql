WITH gate AS $gate_state,
contents AS $table_contents,
failures AS (
    FROM (FROM $refresh_silver_outcomes UNION ALL FROM $gold_dq_checks) WHERE NOT passed
),
loads AS (SELECT *, layer = 'silver' OR (FROM gate) AS refreshed FROM $table_layers)
SELECT
    *,
    (SELECT count(*) FROM contents WHERE table_name = loads.table_name AND refreshed) AS row_count,
    (
        SELECT count(*) FROM failures
        WHERE table_name = loads.table_name AND refreshed AND criticality = 'error'
    ) AS failed_errors,
    (
        SELECT count(*) FROM failures
        WHERE table_name = loads.table_name AND refreshed AND criticality = 'warn'
    ) AS failed_warnings
FROM loads
