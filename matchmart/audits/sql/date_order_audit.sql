WITH ambiguous AS (
    SELECT
        date AS date_text,
        nullif(lower(trim(home_team, ' ')), '') AS home_key,
        nullif(lower(trim(away_team, ' ')), '') AS away_key,
        try_strptime(date, '%d/%m/%Y')::DATE AS day_first,
        try_strptime(date, '%m/%d/%Y')::DATE AS month_first,
        count(*) AS result_rows
    FROM raw_results
    WHERE regexp_full_match(date, '\d\d/\d\d/\d{4}') AND day_first <> month_first
    GROUP BY ALL
),
weighed AS (
    SELECT
        ambiguous.*,
        count(*) FILTER (date = day_first) AS day_first_goals,
        count(*) FILTER (date = month_first) AS month_first_goals
    FROM ambiguous
    LEFT JOIN goalscorers
        ON lower(trim(home_team, ' ')) = home_key AND lower(trim(away_team, ' ')) = away_key
    GROUP BY ALL
)
SELECT
    *,
    if(
        day_first_goals > 0,
        if(month_first_goals > 0, 'both', 'day_first'),
        if(month_first_goals > 0, 'month_first', 'no_evidence')
    ) AS verdict
FROM weighed
