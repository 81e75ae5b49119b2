-- A team's results are spelt as one word, latest first, and searched for runs.
WITH words AS (
    SELECT
        team, string_agg(result, '' ORDER BY recency) AS word, list(date ORDER BY recency) AS dates
    FROM $team_match_log
    GROUP BY team
),
longest AS (
    SELECT
        *,
        length(list_max(regexp_extract_all(word, 'W*'))) AS longest_winning,
        length(list_max(regexp_extract_all(replace(word, 'D', 'W'), 'W*'))) AS longest_unbeaten,
        length(list_max(regexp_extract_all(word, 'L*'))) AS longest_losing,
        strpos(word, nullif(repeat('W', longest_winning), '')) AS found_at
    FROM words
)
SELECT
    team, longest_winning, longest_unbeaten, longest_losing,
    dates[found_at + longest_winning - 1] AS winning_from,
    dates[found_at] AS winning_to,
    word[1] AS current_result,
    length(regexp_extract(word, '^(W+|D+|L+)')) AS current_length
FROM longest
