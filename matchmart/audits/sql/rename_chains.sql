-- Chains are walked backwards from their ends; a name that is never reached loops.
WITH RECURSIVE steps AS (
    SELECT former, first("current" ORDER BY end_date DESC NULLS FIRST, "current") AS next_name
    FROM former_names
    WHERE former <> "current"
    GROUP BY former
),
reached AS (
    SELECT former, next_name AS final_name, 1 AS hops
    FROM steps
    WHERE next_name NOT IN (SELECT former FROM steps)
    UNION ALL
    SELECT steps.former, final_name, hops + 1
    FROM reached JOIN steps ON steps.next_name = reached.former
)
SELECT former, next_name, final_name, hops, hops IS NULL AS loops
FROM steps LEFT JOIN reached USING (former)
