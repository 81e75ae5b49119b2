SELECT
    canonical_name,
    count(*) AS spellings,
    sum(occurrences)::BIGINT AS mentions,
    (sum(occurrences) FILTER (raw_name <> canonical_name))::BIGINT AS repaired_mentions,
    first(raw_name ORDER BY occurrences DESC, raw_name) FILTER (raw_name <> canonical_name)
        AS commonest_variant
FROM $team_spellings
GROUP BY canonical_name
HAVING bool_or(raw_name <> canonical_name)
