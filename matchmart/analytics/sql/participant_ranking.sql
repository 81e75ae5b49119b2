SELECT
    team,
    group_name,
    fifa_ranking,
    if(win_pct IS NULL, NULL, rank() OVER (ORDER BY win_pct DESC NULLS LAST))::INTEGER AS win_rank,
    if(form IS NULL, NULL, rank() OVER (ORDER BY form DESC NULLS LAST))::INTEGER AS form_rank,
    if(defence IS NULL, NULL, rank() OVER (ORDER BY defence DESC NULLS LAST))::INTEGER
        AS defence_rank,
    if(pedigree IS NULL, NULL, rank() OVER (ORDER BY pedigree DESC NULLS LAST))::INTEGER
        AS pedigree_rank,
    if(
        win_pct IS NULL, NULL,
        rank() OVER (PARTITION BY group_name ORDER BY win_pct DESC NULLS LAST)
    )::INTEGER AS group_win_rank
FROM (
    SELECT *, recent_win_pct_last20 AS form, clean_sheet_pct AS defence,
        wc_goal_difference AS pedigree
    FROM $fct_cup_participants
)
