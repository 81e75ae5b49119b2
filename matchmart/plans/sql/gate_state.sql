SELECT count(*) FILTER (criticality = 'error' AND NOT passed) = 0 AS is_open
FROM $refresh_silver_outcomes
