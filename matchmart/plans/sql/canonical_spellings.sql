-- The canonical spelling of every name in the caller's relation `mentions(name)`.
WITH spellings AS (
    SELECT raw_name, count(*) AS occurrences
    FROM (SELECT trim(name, ' ') AS raw_name FROM mentions)
    WHERE raw_name <> ''
    GROUP BY raw_name
),
elected AS (
    SELECT *, first_value(raw_name) OVER best AS winner, first_value(shouts) OVER best AS retitle
    FROM (
        SELECT *, raw_name = upper(raw_name) AND regexp_matches(raw_name, '[A-Z]{2,}') AS shouts
        FROM spellings
    )
    WINDOW best AS (PARTITION BY lower(raw_name) ORDER BY shouts, occurrences DESC, raw_name)
)
SELECT
    raw_name,
    if(
        retitle,
        array_to_string([upper(word[1]) || word[2:] FOR word IN split(lower(winner), ' ')], ' '),
        winner
    ) AS canonical_name,
    occurrences
FROM elected
