SELECT *, TIMESTAMP '2026-06-01' AS checked_at
FROM $silver_dq_checks
WHERE rule <> 'neutral_not_null'
UNION ALL
SELECT *, TIMESTAMP '2025-09-01'
FROM (WITH raw_results AS (FROM raw_results_prior) FROM $silver_dq_checks)
WHERE rule = 'neutral_not_null'
