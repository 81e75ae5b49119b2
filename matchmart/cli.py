"""Refresh the warehouse, run a named query or a streaming job, or query the tables in SQL."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchmart.plans.dictionary import build_data_dictionary
from matchmart.plans.feed import FEED
from matchmart.plans.mart import Mart, RefreshedMart
from matchmart.plans.refresh import refresh
from matchmart.plans.tables import ALL_TABLES, GOLD, NAME_MAP, SILVER
from matchmart.plans.upgrade import describe_upgrade, upgrade_gold
from matchmart.quality.outcomes import gate, outcome_table, review, review_layers
from matchmart.quality.suites import check_gold, check_silver
from matchmart.registry import PACKAGES, discover_queries, get_query_summary
from matchmart.session import build_session
from matchmart.sources.delivery import Delivery
from matchmart.sources.table import Table
from matchmart.sources.warehouse import Warehouse
from matchmart.streaming import reports, results
from matchmart.streaming.sinks import StreamJob, UpsertTable

# The exit status when a rule closes the gate, so that a scheduler can tell it from a crash.
EXIT_QUALITY_GATE_FAILED = 3

_TABLES_BY_NAME = {table.name: table for table in ALL_TABLES}
_STREAM_JOB_NAMES = (
    "matches",
    "name-map",
    "tournament-goals",
    "latest-reports",
    "team-totals",
    "feed-quality",
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matchmart").setLevel(logging.INFO)
    return options.command(options) or 0


def _list(options: argparse.Namespace) -> None:
    """Show the named queries."""
    for package in options.packages or PACKAGES:
        print(f"{package}:")
        for name, query in discover_queries(package).items():
            print(f"  {name:<30}{get_query_summary(query)}")


def _run(options: argparse.Namespace) -> None:
    """Run a named query."""
    query = discover_queries()[options.query]
    if options.warehouse:
        if "warehouse_dir" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{options.query} keeps no tables in a warehouse; use --output"
            )
        query = partial(query, warehouse_dir=options.warehouse)
    _write_or_show(query(_create_session(options), options.input), options)


def _refresh(options: argparse.Namespace) -> int:
    """Load a delivery into Silver and, if the quality gate stays open, into Gold."""
    mart = _build_mart(options, options.run_id)
    report = refresh(mart.delivery, mart.warehouse, strict_gate=options.strict)
    report.summary().orderBy("layer", "table_name", ascending=[False, True]).show(
        truncate=False
    )
    return EXIT_QUALITY_GATE_FAILED if report.blocking_rules else 0


def _load(options: argparse.Namespace) -> None:
    """Load single tables from the stored ones that they depend on, without consulting the gate."""
    _build_mart(options).load(*[_TABLES_BY_NAME[name] for name in options.tables])


def _check(options: argparse.Namespace) -> int:
    """Run a layer's rules on its stored tables, store the outcomes and show them."""
    mart = _build_mart(options)
    if options.layer == SILVER:
        outcomes = check_silver(mart, allow_casing_twins=not options.count_casing_twins)
    else:
        outcomes = check_gold(mart)
    _write_or_show(review(outcomes), options)
    return EXIT_QUALITY_GATE_FAILED if gate(outcomes, options.strict) else 0


def _promote(options: argparse.Namespace) -> int:
    """Release tables that were loaded one by one to reports, if the Silver rules allow it."""
    mart = _build_mart(options)
    if gate(check_silver(mart, allow_casing_twins=True), options.strict):
        return EXIT_QUALITY_GATE_FAILED
    mart.warehouse.promote(ALL_TABLES)
    return 0


def _publish(options: argparse.Namespace) -> None:
    """Name Silver and Gold in Spark's catalog; every later load keeps the names current."""
    warehouse = Warehouse(_create_session(options), options.warehouse)
    for layer in (SILVER, GOLD):
        warehouse.publish(layer, f"{options.prefix}{layer}")


def _upgrade(options: argparse.Namespace) -> None:
    """Add and fill the Gold tables and columns that an earlier layout lacks."""
    mart = _build_mart(options)
    columns = describe_upgrade(mart.warehouse, upgrade_gold(mart))
    _write_or_show(
        columns.where("change != 'kept'").orderBy("table_name", "position"), options
    )


def _review(options: argparse.Namespace) -> None:
    """Show the stored rule outcomes, failures first."""
    warehouse = Warehouse(_create_session(options), options.warehouse)
    outcomes = {
        layer: warehouse.read(outcome_table(layer)) for layer in (SILVER, GOLD, FEED)
    }
    _write_or_show(
        review_layers(outcomes).orderBy("layer", "position", ascending=[False, True]),
        options,
    )


def _describe(options: argparse.Namespace) -> None:
    """Show the data dictionary of the stored tables."""
    warehouse = Warehouse(_create_session(options), options.warehouse)
    dictionary = build_data_dictionary(warehouse, _get_loaded_tables(warehouse))
    _write_or_show(dictionary.orderBy("table_name", "position"), options)


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL on the stored tables, named like gold.dim_team_stats."""
    warehouse = Warehouse(_create_session(options), options.warehouse)
    for table in _get_loaded_tables(warehouse):
        warehouse.register(table)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _superseded(options: argparse.Namespace) -> None:
    """List the folders of old table versions, which may be expired. Deletes nothing."""
    warehouse = Warehouse(_create_session(options), options.warehouse)
    for table in warehouse.declared_tables():
        for folder in (
            warehouse.superseded(table) + UpsertTable(warehouse, table).superseded()
        ):
            print(folder)


def _stream(options: argparse.Namespace) -> None:
    """Process the files that have arrived in a landing folder since the job last ran."""
    job = _build_stream_job(_create_session(options), options)
    if options.every:
        job.follow(options.every).awaitTermination()
    else:
        job.catch_up()
        _write_or_show(job.read(), options)


def _build_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    arriving = Delivery.from_landing(spark, options.landing)
    landed = Delivery.landed_so_far(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    match options.job:
        case "matches":
            if options.lookups is None:
                raise SystemExit("The matches job needs --lookups")
            lookups = Delivery.from_folder(spark, options.lookups).with_results(
                landed.results
            )
            name_map = RefreshedMart(warehouse).stored(NAME_MAP)
            return results.matches_job(arriving.results, lookups, name_map, warehouse)
        case "name-map":
            return results.name_map_job(arriving.results, warehouse)
        case "tournament-goals":
            return results.tournament_goals_job(
                arriving.goals, arriving.results, warehouse
            )
        case "latest-reports":
            return reports.latest_reports_job(arriving.feed, warehouse)
        case "team-totals":
            return reports.team_totals_job(arriving.feed, warehouse)
        case _:
            return reports.feed_quality_job(arriving.feed, warehouse)


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )


def _build_mart(options: argparse.Namespace, run_id: str | None = None) -> Mart:
    spark = _create_session(options)
    if options.format == "catalog":
        delivery = Delivery.from_catalog(spark, options.input)
    else:
        delivery = Delivery.from_folder(spark, options.input, options.format)
    return Mart(delivery, Warehouse(spark, options.warehouse, run_id))


def _get_loaded_tables(warehouse: Warehouse) -> list[Table]:
    loaded = warehouse.loaded_tables()
    if not loaded:
        raise SystemExit(f"No table has been loaded into {warehouse.root.uri}")
    return loaded


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=70)


def _build_parser() -> argparse.ArgumentParser:
    spark = argparse.ArgumentParser(add_help=False)
    spark.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    spark.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    stored = argparse.ArgumentParser(add_help=False, parents=[spark])
    stored.add_argument(
        "--warehouse", required=True, help="the root folder of the stored tables"
    )
    raw = argparse.ArgumentParser(add_help=False)
    raw.add_argument(
        "--input", required=True, help="the folder or database of the raw tables"
    )
    raw.add_argument(
        "--format",
        default="parquet",
        choices=("parquet", "orc", "json", "csv", "catalog"),
    )
    gated = argparse.ArgumentParser(add_help=False)
    gated.add_argument(
        "--strict", action="store_true", help="close the gate on empty tables too"
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--output", help="write all rows to this new Parquet folder")
    result.add_argument(
        "--rows", type=int, default=30, help="how many rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="matchmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        added.set_defaults(command=command)
        return added

    add(_list).add_argument(
        "--package", dest="packages", action="append", choices=PACKAGES
    )

    run = add(_run, spark, result)
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument(
        "--input", required=True, help="raw tables; reports also take a warehouse"
    )
    run.add_argument(
        "--warehouse", help="where a job that stores tables is to keep them"
    )

    add(_refresh, stored, raw, gated).add_argument(
        "--run-id", help="repeat it after a crash to keep the finished tables"
    )
    add(_load, stored, raw).add_argument(
        "tables", nargs="+", choices=_TABLES_BY_NAME, metavar="table"
    )

    check = add(_check, stored, raw, gated, result)
    check.add_argument("layer", choices=(SILVER, GOLD))
    check.add_argument(
        "--count-casing-twins",
        action="store_true",
        help="expect a match even for a source row that repeats another in different casing",
    )

    add(_promote, stored, raw, gated)
    add(_publish, stored).add_argument(
        "--prefix", default="", help="put before each layer's name"
    )
    add(_upgrade, stored, raw, result)
    add(_review, stored, result)
    add(_describe, stored, result)
    add(_sql, stored, result).add_argument("statement")
    add(_superseded, stored)

    stream = add(_stream, stored, result)
    stream.add_argument("job", choices=_STREAM_JOB_NAMES)
    stream.add_argument(
        "--landing", required=True, help="holds a folder per arriving raw table"
    )
    stream.add_argument(
        "--lookups", help="the raw shootouts and former names, for 'matches'"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    return parser
