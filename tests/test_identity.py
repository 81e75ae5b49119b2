"""Tests for team identity resolution on synthetic cases and on renames withheld from the job."""

from __future__ import annotations

import pytest

from matchmart import crosscheck
from matchmart.audits.identity import UNLISTED_RENAME, resolve_identities
from matchmart.audits.queries import team_identity_resolution
from matchmart.sources.delivery import Delivery
from tests.support import to_multiset, day, result, run_sql, write_tables


def make_yearly_results(team, years, city, opponent="Guest"):
    return [result(f"{year}-06-01", team, opponent, city=city) for year in years]


@pytest.fixture(scope="module")
def proposals(spark, tmp_path_factory):
    # The team names and their misspellings are synthetic.
    variants = ("AVALON", "Ávalon\t", "Avallon")
    results = [
        *make_yearly_results("Avalon", range(1950, 1970), "Apple"),
        *[result("1960-01-01", name, "Guest", city="Apple") for name in variants],
        *make_yearly_results("Zambra", range(1950, 1970), "Zed"),
        *make_yearly_results("Gambra", range(1950, 1965), "Gee"),
        *make_yearly_results("Nambra", [1960], "Zed", opponent="Zambra"),
        *make_yearly_results("Old Listed", range(1950, 1955), "Here"),
        *make_yearly_results("New Listed", range(1980, 1985), "There"),
        *make_yearly_results("Old Quiet", range(1950, 1955), "Harbour"),
        *make_yearly_results("New Quiet", range(1956, 1960), "Harbour"),
        *make_yearly_results("Much Later", range(1990, 1995), "Harbour"),
        *make_yearly_results(
            "Stranger", range(1996, 1999), "Harbour", opponent="Other Guest"
        ),
        *make_yearly_results("Before Pause", range(1950, 1955), "Cliff"),
        *make_yearly_results("After Pause", range(1961, 1966), "Cliff"),
        *[
            match
            for opponent in ("North", "South")
            for match in make_yearly_results(
                f"Former {opponent}", range(1950, 1955), "Shared", opponent
            )
            + make_yearly_results(
                f"Present {opponent}", range(1955, 1960), "Shared", opponent
            )
        ],
        *make_yearly_results("Old Mover", range(1950, 1956), "Inland"),
        *make_yearly_results("Old Mover", range(1956, 1959), "Coast"),
        *make_yearly_results("New Mover", range(1959, 1965), "Coast"),
        *make_yearly_results("Old Tenant", range(1950, 1955), "Busy", "Early Visitor"),
        *make_yearly_results("Brief Lodger", [1955], "Busy", "Passing Visitor"),
        *make_yearly_results("New Tenant", range(1957, 1962), "Busy", "Late Visitor"),
        *make_yearly_results("Rival", [1952], "Elsewhere", "Old Tenant"),
        *make_yearly_results("Rival", [1959], "Elsewhere", "New Tenant"),
    ]
    renames = [("New Listed", "OLD LISTED", None, day("1954-12-31"))]
    input_dir = write_tables(
        tmp_path_factory.mktemp("raw"), raw_results=results, former_names=renames
    )
    rows = team_identity_resolution(spark, input_dir).collect()
    return {row.raw_name: (row.identity, row.evidence) for row in rows}


@pytest.mark.parametrize(
    ("spelling", "identity", "evidence"),
    [
        ("AVALON", "Avalon", "casing"),
        ("Ávalon\t", "Avalon", "accents_or_spacing"),
        ("Avallon", "Avalon", "misspelling"),
        ("Old Listed", "New Listed", "listed_rename"),
        ("Old Quiet", "New Quiet", "unlisted_rename"),
        ("Before Pause", "After Pause", "unlisted_rename"),
        ("Former North", "Present North", "unlisted_rename"),
        ("Former South", "Present South", "unlisted_rename"),
        ("Old Mover", "New Mover", "unlisted_rename"),
        ("Old Tenant", "New Tenant", "unlisted_rename"),
    ],
)
def test_name_variants_resolve_to_canonical_team(
    proposals, spelling, identity, evidence
):
    assert proposals[spelling] == (identity, evidence)


@pytest.mark.parametrize(
    "team", ["Zambra", "Gambra", "Nambra", "Much Later", "Stranger"]
)
def test_distinct_teams_with_similar_name_or_same_city_are_not_merged(proposals, team):
    assert proposals[team] == (team, "same")


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_spelling_resolves_to_one_identity(spark, request, folder):
    folder = request.getfixturevalue(folder)
    statement = crosscheck.expand_subqueries(
        "SELECT raw_name, occurrences FROM $team_spellings"
    )
    spellings = run_sql(folder, statement)
    resolved_df = team_identity_resolution(spark, folder).dropna(
        subset=["identity", "evidence"]
    )
    assert to_multiset(resolved_df.select("raw_name", "occurrences")) == to_multiset(
        spellings
    )


def test_withheld_renames_meet_precision_and_recall_thresholds(spark, medium_dir):
    full_delivery = Delivery.from_folder(spark, medium_dir)
    masked_delivery = Delivery(
        lambda name: full_delivery.read(name).where(f"'{name}' <> 'former_names'")
    )
    reference = dict(
        resolve_identities(full_delivery).select("raw_name", "identity").collect()
    )
    predicted_rows = resolve_identities(masked_delivery).collect()
    predicted = {row.raw_name: row.identity for row in predicted_rows}

    proposed_renames = [
        row for row in predicted_rows if row.evidence == UNLISTED_RENAME
    ]
    correct_count = sum(
        reference[row.raw_name] == reference.get(row.identity)
        for row in proposed_renames
    )
    known_renames = {
        row[:2]
        for row in full_delivery.former_names.collect()
        if set(row[:2]) <= predicted.keys()
    }
    recovered_count = sum(
        predicted[current] == predicted[former] for current, former in known_renames
    )
    assert correct_count / len(proposed_renames) >= 0.95
    assert recovered_count / len(known_renames) >= 0.7
