"""Reports built on the cleaned tables: form, editions, rivalries, goals and qualified teams."""
