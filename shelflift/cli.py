"""Command-line interface. Run ``python -m shelflift <command> --help`` for details on each job."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelflift.incremental.deliveries import merge_delivery
from shelflift.ingest.sales_files import (
    MALFORMED_LINES_TABLE,
    ingest_control_totals,
    ingest_sales_files,
)
from shelflift.ingest.supplement import load_supplement
from shelflift.plans.build import warehouse_full_build, warehouse_layer_build
from shelflift.plans.catalog import LAYERS
from shelflift.plans.warehouse import Warehouse
from shelflift.quality.data_tests import (
    ALL_CHECKS,
    TEST_RESULTS,
    has_errors,
    store_test_results,
)
from shelflift.queries import QUERIES
from shelflift.session import get_session, list_expired_run_folders
from shelflift.settings import Settings
from shelflift.sources.inputs import InputError
from shelflift.sources.schemas import FEED_DATES, INPUT_SCHEMAS, SALES_FEED
from shelflift.sources.starter import build_starter_event_map
from shelflift.sources.store import MissingTableError, TableStore
from shelflift.streaming import advertising, sales
from shelflift.streaming.runner import LandingZone

STREAMS = {
    "spend": advertising.start_spend_stream,
    "funnel": advertising.start_funnel_stream,
    "impressions": advertising.start_impression_reconciliation_stream,
    "lift": sales.start_lift_stream,
    "faults": sales.start_sales_faults_stream,
}
MAX_DISPLAY_ROWS = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelflift").setLevel(logging.INFO)
    try:
        return options.run(get_session(), options) or 0
    except (InputError, MissingTableError) as error:
        print(error, file=sys.stderr)
        return 2


def _run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the warehouse or a single layer, skipping tables that are up to date."""
    warehouse = _create_warehouse(spark, options)
    build_fn = warehouse_full_build
    if options.layer:
        build_fn = partial(warehouse_layer_build, layers=[options.layer])
    _show(build_fn(spark, warehouse, options.output, by_month=options.by_month))


def _run_data_tests(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run all data tests. Exit with code 1 if any error-severity test fails."""
    warehouse = _create_warehouse(spark, options)
    results_df = store_test_results(
        warehouse, ALL_CHECKS, warehouse.store, TEST_RESULTS
    )
    _show(results_df)
    return int(has_errors(results_df))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query, using materialized tables where available."""
    query_fn = QUERIES[options.name]
    query_kwargs = dict(options.param)
    if "output_dir" in inspect.signature(query_fn).parameters:
        query_kwargs["output_dir"] = options.output
    _save_and_show(
        query_fn(spark, _create_warehouse(spark, options), **query_kwargs), options
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse tables."""
    _save_and_show(_create_warehouse(spark, options).sql(options.statement), options)


def _seed_event_map(spark: SparkSession, options: argparse.Namespace) -> None:
    """Seed the event map for the major ad platforms. Subsequent builds use the stored map."""
    _show(
        TableStore(spark, options.output).replace(
            "funnel_event_map", build_starter_event_map(spark)
        )
    )


def _load_supplement(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the reviewed mapping file. The next build applies it to all dependent tables."""
    _show(load_supplement(spark, options.csv, options.output))


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new sales files from the landing zone and show control totals."""
    store = TableStore(spark, options.output)
    multiline = not options.single_line_records
    query = ingest_sales_files(
        spark, _create_landing(options), store, line_breaks_in_fields=multiline
    )
    query.awaitTermination()
    _show(ingest_control_totals(store).orderBy("load_month", ascending=False))
    print(
        f"{store.read(MALFORMED_LINES_TABLE).count()} lines are set aside in {MALFORMED_LINES_TABLE}"
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Idempotently merge a feed's Parquet delivery and update downstream tables through to the report."""
    delivery_df = spark.read.schema(INPUT_SCHEMAS[options.feed]).parquet(
        options.delivery
    )
    is_new = merge_delivery(
        _create_warehouse(spark, options), options.delivery, {options.feed: delivery_df}
    )
    print("merged" if is_new else "already merged")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a live table by streaming Parquet files from the landing zone."""
    warehouse = _create_warehouse(spark, options)
    STREAMS[options.name](
        warehouse, _create_landing(options), warehouse.store
    ).awaitTermination()


def _list_superseded_dirs(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the data directories not referenced by the latest version of a table."""
    for folder in TableStore(spark, options.output).superseded_folders(options.table):
        print(folder)


def _list_scratch_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List intermediate results in the shared scratch directory that are older than --days."""
    for folder in list_expired_run_folders(spark, timedelta(options.days)):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder of the stored tables"
    )

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("--input", required=True, help="folder of the raw inputs")
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        tuple: {"nargs": "*"},
        str: {},
    }
    for name, default in asdict(Settings()).items():
        option = f"--{name.replace('_', '-')}"
        help_text = f"default: {default}"
        input_parser.add_argument(
            option, default=default, help=help_text, **kwargs_by_type[type(default)]
        )

    save_parser = argparse.ArgumentParser(add_help=False)
    save_parser.add_argument(
        "--save-as", metavar="TABLE", help="store the whole result under this name"
    )

    landing_parser = argparse.ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "--landing", required=True, help="folder with a subfolder per feed"
    )
    landing_parser.add_argument(
        "--max-files", type=int, help="most files of a feed per micro-batch"
    )
    landing_parser.add_argument(
        "--interval", help="keep running, and look for files this often"
    )

    parser = argparse.ArgumentParser(
        "shelflift", description="Marketing measurement on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[output_parser, *parents],
        )
        subparser.set_defaults(run=handler)
        return subparser

    build_parser = add_command("build", _run_build, input_parser)
    build_parser.add_argument("--layer", choices=LAYERS, help="build only this layer")
    build_parser.add_argument(
        "--by-month", action="store_true", help="lay the large facts out by month"
    )
    add_command("test", _run_data_tests, input_parser)
    query_parser = add_command("query", _run_query, input_parser, save_parser)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(sorted(QUERIES))
    )
    query_parser.add_argument(
        "--param",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    add_command("sql", _run_sql, input_parser, save_parser).add_argument("statement")
    add_command("starter-events", _seed_event_map)
    add_command("load-supplement", _load_supplement).add_argument("csv")
    add_command("ingest", _run_ingest, landing_parser).add_argument(
        "--single-line-records",
        action="store_true",
        help="no field holds a line break, so a large file can be split over many tasks",
    )
    merge_parser = add_command("merge", _run_merge, input_parser)
    merge_parser.add_argument("delivery")
    merge_parser.add_argument("--feed", choices=FEED_DATES, default=SALES_FEED)
    add_command("stream", _run_stream, input_parser, landing_parser).add_argument(
        "name", choices=STREAMS
    )
    add_command("superseded", _list_superseded_dirs).add_argument("table")
    add_command("scratch", _list_scratch_tables).add_argument(
        "--days", type=float, default=7, help="least age"
    )
    return parser


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    settings = Settings(**{name: getattr(options, name) for name in asdict(Settings())})
    return Warehouse(spark, options.input, settings, TableStore(spark, options.output))


def _create_landing(options: argparse.Namespace) -> LandingZone:
    return LandingZone(options.landing, options.max_files, options.interval)


def _save_and_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save_as:
        df = TableStore(df.sparkSession, options.output).replace(options.save_as, df)
    _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)
