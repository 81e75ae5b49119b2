"""A sample delivery small enough to verify by hand, with one row per known data quality issue.

The teams, players and defects are synthetic test data.
"""

from __future__ import annotations

from tests.support import day, result

CUP = "FIFA World Cup"
QUALIFIER = f"{CUP} qualification"

RESULTS = [
    result("1950-06-01", "Avalon", "Borduria", "2", "0", CUP),
    result("1950-06-01", "Avalon", "Borduria", "2", "0", CUP),
    result("1950-06-01", "AVALON", "Borduria", "2", "0", CUP),
    result("05/06/1950", "Old Carpania", "Avalon", "1", "1", CUP, neutral="TRUE"),
    result("1959-12-31", "Borduria", "Old Carpania", "0", "3", neutral="false"),
    result(
        "1960-01-01", "Old Carpania", "Borduria", "0", "1", QUALIFIER, neutral="yes"
    ),
    result("1929-12-31", "Avalon", "Borduria", "5", "0"),
    result("1930-01-01", "LONE ISLE", "Avalon", "0", "0"),
    result("2026-06-11", "Avalon", "Carpania", "NA", "NA", CUP, neutral="TRUE"),
    result("31/02/1990", "Avalon", "Borduria"),
]

TABLES = {
    "raw_results": RESULTS,
    "shootouts": [
        (day("1950-06-05"), "OLD CARPANIA", "Avalon", "Old Carpania", "Avalon")
    ],
    "former_names": [
        ("Carpania", "Old Carpania", day("1940-01-01"), day("1959-12-31"))
    ],
    "cup_roster": [
        (" Avalon ", "A", "North", 1, True),
        ("Carpania", "A", "South", 2, False),
        ("Newland", "B", "South", 3, False),
    ],
    "goalscorers": [
        (day("1950-06-01"), "Avalon", "Borduria", "Avalon", "P One", "NA", False, True),
        (day("1950-06-01"), "Avalon", "Borduria", "AVALON", "P One", "NA", False, True),
        (
            day("1950-06-01"),
            "Avalon",
            "Borduria",
            "Avalon",
            " P Two ",
            "55",
            True,
            False,
        ),
        (
            day("1950-06-05"),
            "Old Carpania",
            "Avalon",
            "Old Carpania",
            "P 3",
            "10",
            False,
            False,
        ),
        (
            day("1929-12-31"),
            "Avalon",
            "Borduria",
            "Avalon",
            "P Four",
            "1",
            False,
            False,
        ),
    ],
}
