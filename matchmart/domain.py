"""Football domain constants shared across jobs."""

# Year of the first World Cup. Earlier matches and goals are excluded from the cleaned tables.
FIRST_YEAR = 1930

# Number of most recent matches used to compute a team's current form.
RECENT_MATCHES = 20

# Number of teams that qualify for the next World Cup.
ROSTER_SIZE = 48

# Tournament label for the finals. Qualification matches use a different label.
WORLD_CUP = "FIFA World Cup"

# Join key that identifies a match across results, goals and shootouts.
FIXTURE_KEY = ("date", "home_team", "away_team")

# Home and away team name columns.
TEAM_COLUMNS = ("home_team", "away_team")

# Home and away score columns.
SCORE_COLUMNS = ("home_score", "away_score")
