"""Generate raw tables from small pools of edge-case values, so rare cases co-occur in a row.

All names and malformed dates, scores and flags are synthetic test data.
"""

from __future__ import annotations

import datetime
import random

from tests.support import day, parse_timestamp

TEAMS = [
    "Avalon",
    "Borduria",
    "Carpania",
    "Old Carpania",
    "Île d'Or",
    "LONE ISLE",
    "U.S.X.",
    "Zed",
]
EDGE_CASE_TEAMS = [
    None,
    "",
    "  ",
    "Avalon\t",
    "Avalon\xa0",
    "Avallon",
    "Avalo",
    "A|B",
    "Ze𝔡",
    "Zeｄ",
]
YEARS = [1929, 1930, 1950, 1954, 1958, 1960, 2017, 2018, 2022]
EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "unknown",
    "31/02/1990",
    "1994-6-7",
    " 1950-06-01",
    "+11950-06-01",
]
EDGE_CASE_SCORES = [
    None,
    "NA",
    "",
    " 2",
    "02",
    "+1",
    "-1",
    "2.0",
    "3 (aet)",
    "2147483647",
    "2147483648",
]
EDGE_CASE_MINUTES = [None, "NA", "90+3", "07", "0", "-5", " 15", "120"]
TOURNAMENTS = ["FIFA World Cup", "Friendly"] * 4 + [
    " FIFA World Cup ",
    "fifa world cup",
    "",
    None,
]
CITIES = ["Port"] * 5 + [" Port", "Bay", "", None]
FLAGS = ["TRUE", "FALSE"] * 4 + [" true ", "False", "yes", "0", "", None]
SCORERS = [f"Player {letter}" for letter in "abcdefghijkl"] + [
    "PLAYER A",
    " Player b ",
    "",
    None,
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, alternatives: list, probability: float = 0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def spelling(self, team: str) -> str | None:
        variant = self.mostly(team, [team.upper(), team.lower(), f" {team}  "], 0.2)
        return self.mostly(team if team.isupper() else variant, EDGE_CASE_TEAMS, 0.06)

    def date(self) -> datetime.date:
        month, day_of_month = self.choice([(1, 1), (6, 1), (6, 2), (7, 9), (12, 31)])
        return datetime.date(self.choice(YEARS), month, day_of_month)

    def match(self) -> tuple:
        home = self.mostly(self.choice(TEAMS), TEAMS[:1], 0.3)
        return (
            self.date(),
            home,
            self.choice(TEAMS),
            self.randrange(4),
            self.randrange(4),
        )

    def result(self, match: tuple) -> tuple:
        date, home, away, *scores = match
        raw_date = self.mostly(
            self.mostly(date.isoformat(), [f"{date:%d/%m/%Y}"]), EDGE_CASE_DATES, 0.06
        )
        return (
            *(raw_date, self.spelling(home), self.spelling(away)),
            *[self.mostly(str(score), EDGE_CASE_SCORES) for score in scores],
            *map(self.choice, (TOURNAMENTS, CITIES, CITIES, FLAGS)),
        )

    def goals(self, match: tuple) -> list[tuple]:
        date, home, away, home_score, away_score = match
        return [
            (
                *(self.mostly(date, [None], 0.02), home, away, self.spelling(team)),
                self.choice(SCORERS),
                self.mostly(
                    str(self.choice([1, 15, 16, 45, 46, 60, 76, 90, 91])),
                    EDGE_CASE_MINUTES,
                ),
                *[self.mostly(False, [True, None], 0.2) for _ in range(2)],
            )
            for team in [home] * home_score + [away] * away_score
        ]

    def shootout(self, match: tuple) -> tuple:
        date, *teams = match[:3]
        home, away = self.mostly(teams, [teams[::-1]])
        winner = self.spelling(self.mostly(self.choice(teams), TEAMS))
        return (
            self.mostly(date, [None]),
            self.spelling(home),
            self.spelling(away),
            winner,
            None,
        )

    def with_repeats(self, rows: list, duplicate_fraction: float = 0.1) -> list:
        rows_with_duplicates = rows + self.choices(
            rows, k=int(len(rows) * duplicate_fraction)
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, deterministically for a given seed."""
    rng = _RandomDataGenerator(seed)
    matches = [rng.match() for _ in range(500)]
    results = [rng.result(match) for match in rng.with_repeats(matches)]
    results += [(row[0], row[1] and row[1].upper(), *row[2:]) for row in results[:30]]
    reported_matches = [
        match for match in matches[:60] for _ in range(rng.randint(1, 6))
    ]
    timestamps = [
        "2017-12-31 23:59:59.999999",
        "2018-01-01",
        "2018-01-31 12:00:00.5",
        "2022-06-01",
    ]
    feed = [
        (report_id, parse_timestamp(rng.choice(timestamps)), *rng.result(match))
        for report_id, match in enumerate(reported_matches)
    ]
    names = TEAMS + ["AVALON", " Zed", "", None]
    date_bounds = [rng.date() for _ in range(9)] + [None]
    former_names = [
        ("Carpania", "Old Carpania", day("1930-01-01"), day("1958-12-31")),
        ("Carpania", "Old Carpania", day("1958-12-31"), day("1960-06-01")),
        *[
            (f"Link {step + 1}", f"Link {step}", None, day("1900-01-01"))
            for step in range(9)
        ],
        *[
            (*rng.choices(names, k=2), *rng.choices(date_bounds, k=2))
            for _ in range(12)
        ],
    ]
    roster = [
        (
            rng.spelling(team),
            rng.choice(["A", "B ", "a", None]),
            rng.choice(["North", "", None]),
        )
        + (rng.mostly(rng.randint(1, 5), [None, -7]), rng.choice([True, False, None]))
        for team in (TEAMS + ["Newland"]) * 2
    ]
    return {
        "raw_results": rng.with_repeats(results),
        "raw_results_prior": results[40:]
        + [rng.result(rng.match()) for _ in range(20)],
        "goalscorers": rng.with_repeats(
            [g for match in matches[50:] for g in rng.goals(match)]
        ),
        "shootouts": rng.with_repeats([rng.shootout(match) for match in matches[::6]]),
        "former_names": rng.with_repeats(former_names),
        "cup_roster": rng.with_repeats(roster),
        "result_feed": rng.with_repeats(feed),
    }
