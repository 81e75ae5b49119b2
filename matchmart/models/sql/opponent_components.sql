-- Each team hears of every lower name that can reach it through names above that one.
WITH RECURSIVE links AS (SELECT DISTINCT team, opponent FROM $played_sides WHERE team IS NOT NULL),
heard AS (
    SELECT team, team AS origin FROM links
    UNION
    SELECT opponent, origin FROM heard JOIN links USING (team) WHERE origin < opponent
)
SELECT team, min(origin) AS pool, count(*) OVER (PARTITION BY pool) AS pool_size
FROM heard
GROUP BY team
