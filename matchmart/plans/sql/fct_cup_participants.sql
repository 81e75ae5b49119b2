SELECT
    roster.*,
    stats.matches_played IS NOT NULL AS has_history,
    stats.* EXCLUDE (
        team, wins, draws, losses, clean_sheets, first_match, last_match, wc_goals_for,
        wc_goals_against
    )
FROM $silver_cup_roster AS roster
LEFT JOIN $dim_team_stats AS stats ON stats.team = roster.team
