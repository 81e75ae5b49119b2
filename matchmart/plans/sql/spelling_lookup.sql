-- The name map with the empty name added, so that every non-null trimmed name has an entry.
FROM $silver_team_name_map
UNION ALL
SELECT '', ''
