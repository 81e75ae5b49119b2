SELECT
    trim(team, ' ') AS team,
    trim(group_letter, ' ') AS group_name,
    trim(confederation, ' ') AS confederation,
    fifa_ranking::INTEGER AS fifa_ranking,
    is_host
FROM cup_roster
