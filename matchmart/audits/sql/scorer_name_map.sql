WITH mentions AS (SELECT scorer AS name FROM goalscorers)
FROM $canonical_spellings
