WITH uses AS (
    SELECT match_day, unnest([home, away]) AS name
    FROM $repaired_results
    WHERE match_day IS NOT NULL
),
rules AS (
    SELECT "current", former, start_date, end_date, count(*) AS copies
    FROM former_names
    GROUP BY 1, 2, 3, 4
)
SELECT
    *,
    CASE
        WHEN "current" || former || start_date || end_date IS NULL THEN 'incomplete'
        WHEN start_date > end_date THEN 'inverted'
        WHEN (
            SELECT count(other."current")
            FROM former_names AS other
            WHERE other.former = rules.former
                AND other.start_date <= other.end_date
                AND other.start_date <= rules.end_date
                AND other.end_date >= rules.start_date
        ) > 1 THEN 'overlapping'
        ELSE 'ok'
    END AS status,
    (SELECT count(*) FROM uses WHERE name = former AND match_day BETWEEN start_date AND end_date)
        AS uses_inside,
    (
        SELECT count(*) FROM uses
        WHERE name = former AND (match_day BETWEEN start_date AND end_date) IS NOT TRUE
    ) AS uses_outside
FROM rules
