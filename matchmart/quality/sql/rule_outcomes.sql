-- The verdicts for the caller's relation `findings(table_name, finding)`.
SELECT
    table_name,
    finding[1] AS rule,
    finding[2] AS criticality,
    finding[3]::BIGINT AS metric_value,
    finding[3] = finding[4] AS passed
FROM findings
