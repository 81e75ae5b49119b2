SELECT raw_name, canonical_name FROM $team_spellings
