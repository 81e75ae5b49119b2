-- Every name is tried with each of its characters removed. DuckDB's own distances count bytes.
WITH names AS (
    SELECT name, count(*) AS mentions
    FROM (SELECT lower(trim(unnest([home_team, away_team]), ' ')) AS name FROM raw_results)
    WHERE name <> ''
    GROUP BY name
),
shortened AS (
    SELECT *, name[:place - 1] || name[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS place FROM names)
),
pairs AS (
    SELECT one.name AS one, other.name AS other
    FROM shortened AS one JOIN shortened AS other USING (rest, place)
    UNION
    SELECT unnest([shortened.name, rest]), unnest([rest, shortened.name])
    FROM shortened
    WHERE rest IN (SELECT name FROM names)
)
SELECT a.name AS name_a, b.name AS name_b, a.mentions AS mentions_a, b.mentions AS mentions_b
FROM pairs
JOIN names AS a ON a.name = one
JOIN names AS b ON b.name = other
WHERE one < other
