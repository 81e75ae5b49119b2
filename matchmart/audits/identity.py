"""Entity resolution: propose one identity per team across spelling variants, typos and renames.

The load merges names only when the match is certain. This job also proposes uncertain matches,
each with its evidence, for manual review. Names are first normalized for case, accents and
whitespace, then connected by three types of link. Two names that have played each other are never
linked.

``misspelling``
    A rare name one edit away from a much more frequent one, with matching dates, opponents or
    home ground.
``listed_rename``
    An entry in the former names table, regardless of its casing and validity period.
``unlisted_rename``
    A name that stops appearing and one that later starts at the same home ground, with opponents
    in common. The longer the gap between them, the more opponents they must share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.audits.renames import get_next_names
from matchmart.domain import TEAM_COLUMNS
from matchmart.functions.measures import min_max_dates
from matchmart.functions.text import loose_name, name_key
from matchmart.operators.frames import union_all
from matchmart.operators.graph import connected_components
from matchmart.operators.ranking import top_n_per_group
from matchmart.operators.similarity import find_one_edit_pairs
from matchmart.operators.skew import sharded_join
from matchmart.plans.silver import team_spellings, parse_result_columns
from matchmart.session import run_concurrently
from matchmart.sources.delivery import Delivery
from matchmart.sources.scratch import materialize

MISSPELLING = "misspelling"
LISTED_RENAME = "listed_rename"
UNLISTED_RENAME = "unlisted_rename"

# A name must be at least this many times as frequent as another to count as its correct spelling.
_MIN_FREQUENCY_RATIO = 3
# The gap between two names that halves a rename's support score, and the minimum score needed to
# propose a rename. The same ground and a single, shared opponent with no gap score 1.
_HALVING_PAUSE_DAYS = 3 * 365
_LEAST_SUPPORT = 0.025
# Width of the time buckets used to join the end dates of names to the start dates of others.
_PERIOD_DAYS = 20 * 365


def resolve_identities(delivery: Delivery) -> DataFrame:
    """Return every team spelling with its proposed ``identity`` and the ``evidence`` for it.

    An identity is labeled with the most common spelling of its most recently active name. The
    evidence is one of the three link types, ``same``, ``casing`` or ``accents_or_spacing``.
    ``linked_to`` is the link's target name, and ``shared_opponents`` counts the opponents that
    both names have played.
    """
    spellings, pairings = run_concurrently(
        delivery.results.sparkSession,
        lambda: materialize(
            team_spellings(delivery).withColumn("name", loose_name("raw_name"))
        ),
        lambda: materialize(_aggregate_pairings(delivery.results)),
    )
    spellings = spellings.dropna(subset="name")
    name_profiles = materialize(_build_name_profiles(spellings, pairings))
    links = _select_best_links(name_profiles, pairings, delivery.former_names)

    members = (
        connected_components(
            name_profiles.select(F.col("name").alias("node")),
            links.select("name", "to"),
        )
        .withColumnRenamed("node", "name")
        .join(name_profiles, "name")
        .join(links, "name", "left")
    )
    is_not_misspelling = ~F.col("link").eqNullSafe(MISSPELLING)
    representatives = members.groupBy("component").agg(
        F.max(
            F.struct(is_not_misspelling, "last_match", "mentions", "name", "spelling")
        ).alias("head")
    )
    identity = F.col("head.spelling")
    evidence = (
        F.when(F.col("raw_name") == identity, "same")
        .when(F.lower("raw_name") == F.lower(identity), "casing")
        .when(F.col("name") == F.col("head.name"), "accents_or_spacing")
        .otherwise(F.coalesce("link", F.lit(LISTED_RENAME)))
    )
    return spellings.join(members.join(representatives, "component"), "name").select(
        "raw_name",
        identity.alias("identity"),
        evidence.alias("evidence"),
        "occurrences",
        F.col("to").alias("linked_to"),
        "shared_opponents",
    )


def _aggregate_pairings(results: DataFrame) -> DataFrame:
    """Aggregate results to a match count and date range per home team, away team and ground."""
    home_ground = F.when(~F.col("neutral"), name_key("city"))
    return (
        results.withColumns(parse_result_columns())
        .groupBy(*TEAM_COLUMNS, home_ground.alias("ground"))
        .agg(F.count("*").alias("matches"), *min_max_dates("first_match", "last_match"))
        .withColumns({side: loose_name(side) for side in TEAM_COLUMNS})
    )


def _explode_pairings_by_team(pairings: DataFrame) -> DataFrame:
    sides = F.arrays_zip(F.array(*TEAM_COLUMNS), F.array(*reversed(TEAM_COLUMNS)))
    return pairings.select(
        F.inline(sides).alias("name", "opponent"), "first_match", "last_match"
    )


def _build_name_profiles(spellings: DataFrame, pairings: DataFrame) -> DataFrame:
    """Return each name's mention count, most common spelling, date range and main home ground."""
    most_common = F.min(F.struct(-F.col("occurrences"), "canonical_name"))
    usage = spellings.groupBy("name").agg(
        F.sum("occurrences").alias("mentions"),
        most_common["canonical_name"].alias("spelling"),
    )
    date_ranges = _explode_pairings_by_team(pairings).groupBy("name")
    date_ranges = date_ranges.agg(
        F.min("first_match").alias("first_match"),
        F.max("last_match").alias("last_match"),
    )
    home_pairings = pairings.dropna(subset="ground").groupBy(
        F.col("home_team").alias("name"), "ground"
    )
    main_grounds = top_n_per_group(
        home_pairings.sum("matches"), ["name"], [F.desc("sum(matches)"), "ground"], 1
    )
    return usage.join(date_ranges, "name", "left").join(
        main_grounds.select("name", "ground"), "name", "left"
    )


def _select_best_links(
    name_profiles: DataFrame, pairings: DataFrame, former_names: DataFrame
) -> DataFrame:
    """Select at most one link per ``name``, with its target, type and shared opponent count."""
    known_links = materialize(
        union_all(
            [_find_misspellings(name_profiles), _get_listed_renames(former_names)]
        )
    )
    opponents = materialize(
        _explode_pairings_by_team(pairings).select("name", "opponent").distinct()
    )
    successor_links = _find_successor_candidates(
        name_profiles, pairings, opponents, known_links
    )
    candidates = materialize(union_all([known_links, successor_links]))
    target_opponents = opponents.toDF("to", "opponent").withColumn(
        "is_shared", F.lit(True)
    )
    n_shared = F.count("is_shared")
    support = _rename_support_score(F.col("closeness"), n_shared, F.count("opponent"))
    scored_links = (
        union_all([sharded_join(opponents, candidates, "name"), candidates])
        .join(target_opponents, ["to", "opponent"], "left")
        .groupBy(*candidates.columns)
        .agg(
            n_shared.alias("shared_opponents"),
            support.alias("support"),
            F.count_if(F.col("opponent") == F.col("to")).alias("have_met"),
        )
        .where(
            (F.col("have_met") == 0)
            & (F.col("is_supported") | (F.col("shared_opponents") > 0))
        )
        .where(
            (F.col("link") != UNLISTED_RENAME) | (F.col("support") >= _LEAST_SUPPORT)
        )
    )
    # A name has at most one unlisted predecessor, but any number of misspellings.
    dedup_key = F.when(F.col("link") != UNLISTED_RENAME, F.struct("link", "name"))
    deduplicated_links = top_n_per_group(
        scored_links.withColumn("rivals", dedup_key),
        ["to", "rivals"],
        [F.desc("support"), "name"],
        1,
    )
    best_links = top_n_per_group(
        deduplicated_links,
        ["name"],
        ["link", F.desc("support"), F.desc("shared_opponents"), "to"],
        1,
    )
    return materialize(best_links.select("name", "to", "link", "shared_opponents"))


def _rename_support_score(
    closeness: Column, n_shared: Column, n_opponents: Column
) -> Column:
    """Score a rename by the fraction and count of shared opponents. The count term is unbounded."""
    return closeness * F.try_divide(n_shared, n_opponents) * F.sqrt(n_shared)


def _find_misspellings(name_profiles: DataFrame) -> DataFrame:
    """Link rare names to much more frequent names one edit away.

    A link is supported if the home grounds match or, when a ground is unknown, the dates agree.
    """
    a_is_rarer = F.col("a.mentions") < F.col("b.mentions")
    rare = F.when(a_is_rarer, F.col("a")).otherwise(F.col("b"))
    common = F.when(a_is_rarer, F.col("b")).otherwise(F.col("a"))
    is_within_date_range = (rare.first_match >= common.first_match) & (
        rare.last_match <= common.last_match
    )
    return (
        find_one_edit_pairs(name_profiles, "name")
        .where(common.mentions >= _MIN_FREQUENCY_RATIO * rare.mentions)
        .select(
            rare["name"].alias("name"),
            common["name"].alias("to"),
            F.lit(MISSPELLING).alias("link"),
            F.coalesce(
                rare.ground == common.ground, is_within_date_range, F.lit(True)
            ).alias("is_supported"),
        )
    )


def _get_listed_renames(former_names: DataFrame) -> DataFrame:
    """Return the latest listed rename of each former name. These always count as supported."""
    normalized = former_names.withColumns(
        {name: loose_name(name) for name in ("former", "current")}
    )
    renames = get_next_names(normalized).toDF("name", "to")
    return renames.withColumns(
        {"link": F.lit(LISTED_RENAME), "is_supported": F.lit(True)}
    )


def _find_successor_candidates(
    name_profiles: DataFrame,
    pairings: DataFrame,
    opponents: DataFrame,
    known_links: DataFrame,
) -> DataFrame:
    """Find pairs of names where one ends before the other starts at a shared home ground.

    ``closeness`` is the smaller of the two names' shares of home matches at that ground, decayed
    by the gap between them. Names already explained by ``known_links`` are excluded. Every pair
    with enough support is returned, even if other names start or end during its gap.
    """
    misspelled_names = known_links.where(F.col("link") == MISSPELLING).select("name")
    listed_successors = known_links.where(F.col("link") == LISTED_RENAME).select("to")
    home_pairings = pairings.dropna(subset="ground").withColumnRenamed(
        "home_team", "name"
    )
    ground_counts = home_pairings.groupBy("name", "ground").agg(
        F.sum("matches").alias("here")
    )
    home_counts = home_pairings.groupBy("name").agg(F.sum("matches").alias("anywhere"))
    ground_usage = ground_counts.join(home_counts, "name").join(
        name_profiles.drop("ground"), "name"
    )
    share = (F.col("here") / F.col("anywhere")).alias("share")
    epoch_days = [
        F.unix_date(name).alias(name) for name in ("first_match", "last_match")
    ]
    ground_usage = materialize(
        ground_usage.select("name", "ground", share, *epoch_days).dropna()
    )
    opponents = opponents.dropna()
    opponent_counts = opponents.groupBy("name").agg(F.count("*").alias("n_opponents"))
    predecessors = ground_usage.join(known_links, "name", "left_anti").join(
        opponent_counts, "name"
    )
    predecessors = predecessors.selectExpr(
        "name", "ground", "share", "n_opponents", "last_match + 1 AS ended"
    )
    successors = ground_usage.join(
        misspelled_names.union(listed_successors), "name", "left_anti"
    ).selectExpr("name AS to", "ground", "share AS new_share", "first_match AS began")
    scaled_gap = (F.col("began") - F.col("ended")) / _HALVING_PAUSE_DAYS
    closeness = (F.least("share", "new_share") / (1 + scaled_gap**2)).alias("closeness")
    return (
        _join_successors_within_max_gap(predecessors, successors, opponents)
        .groupBy("name", "to", "ground", "n_opponents", closeness)
        .count()
        .where(
            _rename_support_score(
                F.col("closeness"), F.col("count"), F.col("n_opponents")
            )
            >= _LEAST_SUPPORT
        )
        .groupBy("name", "to")
        .agg(F.max("closeness").alias("closeness"))
        .withColumns({"link": F.lit(UNLISTED_RENAME), "is_supported": F.lit(False)})
    )


def _join_successors_within_max_gap(
    predecessors: DataFrame, successors: DataFrame, opponents: DataFrame
) -> DataFrame:
    """Return one row per predecessor, later successor at the same ground, and shared opponent.

    A predecessor's maximum gap is the point beyond which even sharing all its opponents would give
    too little support. The join key is ground, time bucket and opponent, so names with no opponent
    in common are never paired.
    """

    def time_bucket(day: Column) -> Column:
        return F.floor(day / _PERIOD_DAYS)

    end_day = F.col("ended")
    start_day = F.col("began")
    blocking_key = ["ground", "period"]
    max_support = _rename_support_score(
        F.col("share"), F.col("n_opponents"), F.col("n_opponents")
    )
    max_gap_days = _HALVING_PAUSE_DAYS * F.sqrt(
        F.greatest(max_support / _LEAST_SUPPORT - 1, F.lit(0))
    )
    buckets = F.sequence(time_bucket(end_day), time_bucket(end_day + max_gap_days + 1))
    predecessors = materialize(
        predecessors.where(max_support >= _LEAST_SUPPORT).withColumn(
            "period", F.explode(buckets)
        )
    )
    successors = successors.withColumn("period", time_bucket(start_day))

    # Most names end after the latest start at their ground, so prune them before joining opponents.
    latest_starts = successors.groupBy(*blocking_key).agg(
        F.max(start_day).alias("began")
    )
    earliest_ends = predecessors.groupBy(*blocking_key).agg(
        F.min(end_day).alias("ended")
    )
    old_names = (
        predecessors.join(latest_starts, blocking_key)
        .where(end_day <= start_day)
        .drop("began")
        .join(opponents, "name")
    )
    new_names = (
        successors.join(earliest_ends, blocking_key)
        .where(end_day <= start_day)
        .drop("ended")
    )
    new_names = new_names.join(opponents.toDF("to", "opponent"), "to")
    return old_names.join(new_names, [*blocking_key, "opponent"]).where(
        end_day <= start_day
    )
