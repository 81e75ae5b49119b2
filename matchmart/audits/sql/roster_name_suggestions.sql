-- Every unmatched participant is tried against every known team.
WITH unmatched AS (
    SELECT DISTINCT team, lower(team) AS written
    FROM $fct_cup_participants
    WHERE NOT has_history AND team <> ''
),
known AS (
    SELECT team AS suggestion, lower(trim(team, ' ')) AS meant, matches_played
    FROM $dim_team_stats
    WHERE meant <> ''
),
renames AS (
    SELECT DISTINCT lower(trim(former, ' ')) AS written, lower(trim(current, ' ')) AS meant,
        true AS is_listed
    FROM former_names
),
candidates AS (
    SELECT
        *,
        [written[:i - 1] || written[i + 1:] FOR i IN generate_series(1, length(written))] AS w,
        [meant[:i - 1] || meant[i + 1:] FOR i IN generate_series(1, length(meant))] AS m,
        CASE
            WHEN written = meant THEN 1
            WHEN is_listed THEN 2
            WHEN meant IN w OR written IN m OR true IN [p[1] = p[2] FOR p IN list_zip(w, m)] THEN 3
        END AS doubt
    FROM (FROM unmatched, known) LEFT JOIN renames USING (written, meant)
),
likeliest AS (
    SELECT DISTINCT ON (team) * FROM candidates
    WHERE doubt IS NOT NULL
    ORDER BY doubt, matches_played DESC, suggestion
)
SELECT team, suggestion, ['casing', 'renamed', 'one_keystroke'][doubt] AS reason, matches_played
FROM unmatched LEFT JOIN likeliest USING (team)
