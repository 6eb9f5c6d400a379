"""Command-line interface: ``python -m lintel <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lintel.catalog import queries
from lintel.functions.money import PRICE_NOISE, PRICE_NOISE_WITH_SIGNS
from lintel.operators.checks import ChecksFailed, parse_checks
from lintel.plans.incremental.bronze import IncrementalBronze
from lintel.plans.incremental.city_stats import CityStatistics
from lintel.plans.incremental.current import CurrentListings
from lintel.plans.incremental.history import ListingHistory
from lintel.plans.incremental.silver import IncrementalSilver
from lintel.plans.incremental.star import IncrementalStar
from lintel.plans.quality.publish import POLICIES, publish_facts
from lintel.plans.quality.reconciliation import reconcile
from lintel.plans.quality.suite import WAREHOUSE_CHECKS
from lintel.plans.warehouse.dictionary import build_data_dictionary
from lintel.plans.warehouse.layout import (
    NAMESPACE_LAYERS,
    MissingSettingsError,
    Warehouse,
    require_settings,
)
from lintel.plans.warehouse.refresh import LAYERS, RefreshRun
from lintel.plans.warehouse.rules import ALL_DATE_FORMATS, DATE_FORMATS, SilverRules
from lintel.schema import BRONZE_SCHEMA, UPDATE_SCHEMA
from lintel.session import build_session
from lintel.streaming.changes import (
    CleanAndQuarantine,
    DeduplicatedChanges,
    LatestListings,
)
from lintel.streaming.ingest import CsvIngest
from lintel.streaming.signals import CityActivity, LateArrivals, PriceDropAlerts

MERGED_TABLES = {
    "listings": CurrentListings,
    "silver": IncrementalSilver,
    "star": IncrementalStar,
    "city-stats": CityStatistics,
    "history": ListingHistory,
}
STREAMS = {
    "csv": CsvIngest,
    "listings": LatestListings,
    "changes": DeduplicatedChanges,
    "clean": CleanAndQuarantine,
    "activity": CityActivity,
    "price-drops": PriceDropAlerts,
    "late": LateArrivals,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if failed checks aborted the run, 2 for a missing setting or table."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lintel").setLevel(logging.INFO)
    try:
        args.command(args)
    except (ChecksFailed, MissingSettingsError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1 if isinstance(error, ChecksFailed) else 2
    return 0


def _refresh(args: argparse.Namespace) -> None:
    rules = SilverRules(
        args.as_of,
        keep_first_version=args.keep_first_version,
        price_noise=(
            PRICE_NOISE_WITH_SIGNS if args.strip_currency_signs else PRICE_NOISE
        ),
        date_formats=ALL_DATE_FORMATS if args.all_date_formats else DATE_FORMATS,
    )
    refresh_run = RefreshRun(
        _get_warehouse(args),
        rules,
        args.source,
        drop_copies=args.drop_copies,
        keep_unknown_columns=args.keep_unknown_columns,
        keep_outliers=args.keep_outliers,
        checks=WAREHOUSE_CHECKS
        + (parse_checks(args.checks.read_text("utf-8")) if args.checks else []),
        stop_on_failed_checks=args.stop_on_failed_checks,
        gated=args.gated,
        retry_delay_seconds=args.retry_delay,
        **({"run_id": args.run_id} if args.run_id else {}),
    )
    refresh_run.run(args.layers)
    if args.register:
        refresh_run.warehouse.register()
    refresh_run.warehouse.row_counts().show()


def _sql(args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(args)
    warehouse.register()
    _output_result(warehouse.spark.sql(args.statement), args)


def _dictionary(args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(args)
    warehouse.register()
    _output_result(build_data_dictionary(warehouse), args)


def _reconcile(args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(args)
    _output_result(reconcile(warehouse, warehouse.table("bronze").read()), args)


def _publish(args: argparse.Namespace) -> None:
    publish_facts(_get_warehouse(args), args.policy)


def _load_incremental(args: argparse.Namespace) -> None:
    print(
        f"Loaded {IncrementalBronze(_get_session(args), args.target).load(args.source)} new deliveries"
    )


def _merge(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    table_cls = MERGED_TABLES[args.table]
    needs_rules = table_cls in (IncrementalSilver, IncrementalStar)
    table = (
        table_cls(spark, args.target, _build_silver_rules(args))
        if needs_rules
        else table_cls(spark, args.target)
    )
    if args.start_from:
        table.start(spark.read.schema(BRONZE_SCHEMA).parquet(args.start_from))
    for update_dir in args.updates:
        table.merge(
            spark.read.schema(UPDATE_SCHEMA).parquet(update_dir),
            batch=update_dir.rstrip("/"),
        )
    _output_result(table.read(), args)


def _stream(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    job_cls = STREAMS[args.job]
    if job_cls is CleanAndQuarantine:
        job = job_cls(spark, args.source, args.target, _build_silver_rules(args))
        if args.bronze or not job.fill_values.exists():
            require_settings(bronze=args.bronze)
            job.learn_fill_values(spark.read.schema(BRONZE_SCHEMA).parquet(args.bronze))
    else:
        job = job_cls(spark, args.source, args.target)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
        _output_result(job.read(), args)


def _query(args: argparse.Namespace) -> None:
    _output_result(queries()[args.name](_get_session(args), args.data), args)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(queries().items()):
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


def _describe_query(args: argparse.Namespace) -> None:
    query = queries()[args.name]
    print(f"{query.__module__}.{args.name}\n\n{inspect.getdoc(query)}")


def _get_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    namespaces = {
        layer: getattr(args, f"{layer}_namespace") for layer in NAMESPACE_LAYERS
    }
    return Warehouse(_get_session(args), args.target, namespaces)


def _build_silver_rules(args: argparse.Namespace) -> SilverRules:
    require_settings(as_of=args.as_of)
    return SilverRules(args.as_of)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lintel", description="A property-listing warehouse on PySpark."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("--target", help="root folder of the warehouse")
    for layer in NAMESPACE_LAYERS:
        warehouse.add_argument(
            f"--{layer}-namespace", help=f"name of the {layer} layer's namespace"
        )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )

    refresh = add_command(
        "refresh", _refresh, "build the warehouse, or some of its layers", warehouse
    )
    refresh.add_argument("--source", help="folder of CSV files")
    refresh.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day to take as today",
    )
    refresh.add_argument("--layers", nargs="+", choices=LAYERS, default=list(LAYERS))
    refresh.add_argument(
        "--run-id", help="name of the run; give it again to continue a run that stopped"
    )
    refresh.add_argument(
        "--retry-delay",
        type=float,
        default=60,
        metavar="SECONDS",
        help="wait before a retry",
    )
    refresh.add_argument(
        "--checks",
        type=Path,
        metavar="FILE",
        help="TOML file of checks to run besides the usual",
    )
    flags = {
        "--drop-copies": "store identical records in bronze only once",
        "--keep-unknown-columns": "store further header columns in bronze",
        "--keep-first-version": "keep each listing as first loaded instead of as last loaded",
        "--keep-outliers": "store the listings that silver drops, with the reasons",
        "--strip-currency-signs": "also read prices that are written with a currency sign",
        "--all-date-formats": "also read day-first and slashed ISO dates",
        "--stop-on-failed-checks": "exit with status 1 if a check fails",
        "--gated": "check each layer first, and keep the previous star if silver or gold fails",
        "--register": "point catalog views at the stored tables",
    }
    for flag, help_text in flags.items():
        refresh.add_argument(flag, action="store_true", help=help_text)

    sql = add_command(
        "sql",
        _sql,
        "run SQL on the warehouse, with tables named like gold.fact_listings",
        warehouse,
        output,
    )
    sql.add_argument("statement")

    add_command(
        "dictionary",
        _dictionary,
        "describe every table and column of the warehouse",
        warehouse,
        output,
    )
    add_command(
        "reconcile",
        _reconcile,
        "balance the layers of a warehouse built with --keep-outliers",
        warehouse,
        output,
    )
    publish = add_command(
        "publish",
        _publish,
        "check the facts and store them as gold.published_facts",
        warehouse,
    )
    publish.add_argument(
        "--policy", choices=POLICIES, default="stop", help="what to do if checks fail"
    )

    load_new = add_command(
        "load-new",
        _load_incremental,
        "load only the deliveries that have not been loaded before",
    )
    load_new.add_argument("--source", required=True, help="folder of CSV files")
    load_new.add_argument(
        "--target", required=True, help="folder for the rows and the ledger"
    )

    merge = add_command(
        "merge", _merge, "merge daily changes into a stored table", output
    )
    merge.add_argument("table", choices=MERGED_TABLES)
    merge.add_argument("--target", required=True, help="folder of the table")
    merge.add_argument(
        "--start-from",
        metavar="BRONZE",
        help="start the table afresh from these Parquet bronze rows",
    )
    merge.add_argument(
        "--updates",
        nargs="*",
        default=[],
        help="Parquet folders of changes; each is applied once",
    )
    merge.add_argument(
        "--as-of", type=date.fromisoformat, help="the day that silver takes as today"
    )

    stream = add_command(
        "stream", _stream, "follow a folder with a streaming job", output
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--source", required=True, help="folder in which files arrive")
    stream.add_argument(
        "--target", required=True, help="folder for the job's tables and progress"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, e.g. "1 minute"; else catch up and stop',
    )
    stream.add_argument(
        "--bronze",
        help="Parquet bronze rows from which the clean job learns its fill values",
    )
    stream.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day that the clean job takes as today",
    )

    query = add_command("query", _query, "run a ready-made query", output)
    query.add_argument("name", choices=sorted(queries()), metavar="name")
    query.add_argument("--data", required=True, help="folder of the input tables")
    add_command("list", _list_queries, "list the ready-made queries")
    describe = add_command(
        "describe", _describe_query, "say what a ready-made query does"
    )
    describe.add_argument("name", choices=sorted(queries()), metavar="name")
    return parser
