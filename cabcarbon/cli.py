"""The command line. A command that fails ends with its error and a non-zero status."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules
from cabcarbon.jobs import compaction, deliveries, load, screening, stages
from cabcarbon.jobs.full_run import run_all_stages
from cabcarbon.jobs.rebuild import rebuild_stale_stages
from cabcarbon.period import REPORTING_PERIOD, Period
from cabcarbon.plans.catalog import named_queries
from cabcarbon.schema import FLEET_NAMES, FLEETS
from cabcarbon.session import build_session
from cabcarbon.sources.monthly_files import TripFile, monthly_files, scan_files
from cabcarbon.sources.raw_table import RawTable
from cabcarbon.sources.views import query_stages
from cabcarbon.sources.warehouse import FACTORS, Table, Warehouse
from cabcarbon.streaming import feed, trips
from cabcarbon.streaming.runtime import StreamOptions

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{query.topic:11} {name:28} {query.purpose}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabcarbon").setLevel(logging.INFO)
    args.run(build_session(args.master), args)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run all four stages, or carry on at the one that failed last time."""
    warehouse = Warehouse(spark, args.warehouse)
    summary = run_all_stages(
        warehouse,
        args.landing,
        _files(args),
        args.factors,
        _rules(args),
        by_header=args.by_header,
    )
    _show(summary, "stages")
    _show_tables(warehouse, stages.FINDINGS)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load the monthly files that are not stored yet, and replace the factor lookup."""
    warehouse = Warehouse(spark, args.warehouse)
    factors = load.read_valid_factors(warehouse, args.factors, args.by_header)
    load.load_trips(warehouse, args.landing, _files(args), factors)
    _show_tables(warehouse, load.LOAD_REPORT)


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the clean trips from the raw ones."""
    warehouse = Warehouse(spark, args.warehouse)
    stages.store_clean_trips(warehouse, RawTable(warehouse).read(), _rules(args))
    _show_tables(warehouse, stages.CLEANING_AUDIT, stages.CLEAN_CHECKS)


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the transformed trips from the clean ones and the lookup."""
    stages.store_transformed_trips(Warehouse(spark, args.warehouse))


def _report(spark: SparkSession, args: Arguments) -> None:
    """Rebuild and print the findings, the top trips and the monthly series."""
    warehouse = Warehouse(spark, args.warehouse)
    stages.store_report(warehouse)
    _show_tables(warehouse, stages.FINDINGS, stages.TOP_TRIPS, stages.MONTHLY_SERIES)


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Rebuild only the stages that are missing or out of date."""
    _show(
        rebuild_stale_stages(Warehouse(spark, args.warehouse), _rules(args)), "stages"
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite fragmented raw trips, and list the folders that are safe to expire."""
    warehouse = Warehouse(spark, args.warehouse)
    compaction.compact_raw_trips(warehouse)
    _show_tables(warehouse, compaction.COMPACTION_REPORT, compaction.EXPIRABLE_FOLDERS)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over the stored tables by name."""
    _write_or_show(
        query_stages(Warehouse(spark, args.warehouse), args.statement), "result", args
    )


def _factors(spark: SparkSession, args: Arguments) -> None:
    """Replace only the factor lookup."""
    warehouse = Warehouse(spark, args.warehouse)
    load.refresh_emission_factors(warehouse, args.factors, args.by_header)
    _show_tables(warehouse, FACTORS, load.REJECTED_FACTOR_LINES)


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Compare later monthly files with the stored tables, or take them in."""
    warehouse = Warehouse(spark, args.warehouse)
    rules = _rules(args)
    table = RawTable(warehouse)
    files = [TripFile(table.layout(fleet), name) for fleet, name in _files(args)]
    delivery = scan_files(spark, args.landing, files)
    match args.how:
        case "diff":
            _show(
                deliveries.store_diff(warehouse, delivery),
                deliveries.DELIVERY_DIFF.name,
            )
        case "validate":
            _show(screening.load_valid_files(warehouse, delivery, rules), "verdicts")
        case "append":
            deliveries.append_delivery(table, delivery, [file.key for file in files])
        case "replace":
            deliveries.replace_months(table, delivery)
        case "upsert":
            deliveries.upsert_corrections(table, delivery)
        case "merge":
            deliveries.merge_new_clean_trips(warehouse, delivery, args.landing, rules)
        case "totals":
            factors = warehouse.read(FACTORS)
            _show(
                deliveries.refresh_monthly_totals(warehouse, delivery, factors, rules),
                "totals",
            )


_STREAMS = {
    "raw": trips.stream_raw_trips,
    "alerts": trips.stream_vendor_alerts,
    "reports": trips.stream_transformed_trips,
    "messages": feed.stream_messages,
    "windows": feed.stream_sliding_co2,
}


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Follow a folder of arriving trip files or feed messages."""
    warehouse = Warehouse(spark, args.warehouse)
    options = StreamOptions(interval=args.interval)
    _STREAMS[args.stream](warehouse, args.source, options).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of input tables, or on a warehouse."""
    query = named_queries()[args.name]
    result = query.run(
        spark, args.data_dir, *([args.store_in] if query.stores_tables else [])
    )
    _write_or_show(result, args.name, args)


def _write_or_show(result: DataFrame, title: str, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, title)


def _files(args: Arguments) -> list[TripFile]:
    period = Period.parse(*args.months) if args.months else REPORTING_PERIOD
    return monthly_files(
        [fleet for fleet in FLEETS if fleet.name in args.fleets], period
    )


def _rules(args: Arguments) -> CleaningRules:
    return CleaningRules(args.max_miles, args.max_seconds)


def _show(rows: DataFrame, title: str) -> None:
    print(title)
    rows.show(50, truncate=60)


def _show_tables(warehouse: Warehouse, *tables: Table) -> None:
    for table in tables:
        _show(warehouse.read(table), table.name)


def _parser() -> argparse.ArgumentParser:
    groups = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    warehouse, files, factors, rules, output = groups
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    files.add_argument(
        "--landing", required=True, help="folder of the monthly trip files"
    )
    files.add_argument(
        "--months", nargs=2, metavar="YYYY-MM", help="first and last month"
    )
    files.add_argument("--fleets", nargs="+", choices=FLEET_NAMES, default=FLEET_NAMES)
    factors.add_argument(
        "--factors", required=True, help="CSV file of the emission factors"
    )
    factors.add_argument(
        "--by-header", action="store_true", help="let its header name the columns"
    )
    output.add_argument("--output", help="new folder for the whole result, as Parquet")
    rules.add_argument("--max-miles", type=float, default=DEFAULT_RULES.max_miles)
    rules.add_argument("--max-seconds", type=float, default=DEFAULT_RULES.max_seconds)

    parser = argparse.ArgumentParser(
        prog="cabcarbon", description="CO2 accounting for cab fleets."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Callable[..., None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), parents=parents, help=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    add(_run, warehouse, files, factors, rules)
    add(_load, warehouse, files, factors)
    add(_clean, warehouse, rules)
    add(_transform, warehouse)
    add(_report, warehouse)
    add(_rebuild, warehouse, rules)
    add(_compact, warehouse)
    add(_sql, warehouse, output).add_argument("statement")
    add(_factors, warehouse, factors)
    add(_deliver, warehouse, files, rules).add_argument(
        "how",
        choices=["diff", "validate", "append", "replace", "upsert", "merge", "totals"],
    )
    stream = add(_stream, warehouse)
    stream.add_argument("stream", choices=_STREAMS)
    stream.add_argument(
        "--source", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch every so often: '1 minute'"
    )
    query = add(_query, output)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see 'list'"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--store-in", help="warehouse for the tables that the query stores"
    )
    commands.add_parser("list", help="List the named queries.")
    return parser
