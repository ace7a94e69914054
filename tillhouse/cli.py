"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import audits, learning, reports
from tillhouse.audits.loads import get_upserted_keys
from tillhouse.errors import TillhouseError
from tillhouse.model.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, UPDATED_FEEDS
from tillhouse.model.gold import INR_RATES
from tillhouse.model.landing import Landing, unpack
from tillhouse.model.layers import BRONZE, FACT, GOLD, bronze_name
from tillhouse.model.shop import Extract
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.fact_loads import (
    conversion_by_month,
    month_partitions,
    load_lines,
    merge_lines,
    restate_month,
)
from tillhouse.plans.inferred import land_inferred
from tillhouse.plans.orders import update_orders
from tillhouse.plans.refresh import (
    register_warehouse,
    summarize_warehouse,
    refresh,
    refresh_dimensions,
)
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.customers import maintain_customers
from tillhouse.streaming.feed_quality import maintain_feed_quality
from tillhouse.streaming.order_items import (
    append_to_bronze,
    maintain_fact,
    maintain_orders,
)
from tillhouse.streaming.sales import (
    maintain_category_region_sales,
    maintain_hourly_sales,
)
from tillhouse.streaming.sessions import maintain_sessions

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

ORDER_STREAMS = {
    "bronze": append_to_bronze,
    "orders": maintain_orders,
    "fact": maintain_fact,
    "hourly-sales": maintain_hourly_sales,
    "category-region-sales": maintain_category_region_sales,
    "sessions": maintain_sessions,
    "feed-quality": maintain_feed_quality,
}


def get_available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the audits, reports and models that take an input directory, keyed by function name."""
    registry = {}
    for package in (audits, reports, learning):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                dir_params = {"shop_dir", "extract_dir"} & inspect.signature(
                    function
                ).parameters.keys()
                if dir_params and function.__module__ == module_info.name:
                    registry[name] = function
    return registry


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _get_landing(spark: SparkSession, args: argparse.Namespace) -> Landing:
    return Landing(spark, args.landing)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild all tables and the reporting view from the CSV feeds."""
    warehouse = _get_warehouse(spark, args)
    refresh(_get_landing(spark, args), warehouse, resume=args.resume)
    return summarize_warehouse(warehouse)


def _update_dimensions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge changed dimension exports and new deliveries, and rebuild the silver and gold tables that they affect."""
    return refresh_dimensions(_get_landing(spark, args), _get_warehouse(spark, args))


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the keys upserted into a bronze dimension by the last load, or by all loads since a version."""
    (feed,) = (feed for feed in UPDATED_FEEDS if feed.name == args.feed)
    table = _get_warehouse(spark, args).table(BRONZE, bronze_name(feed))
    return get_upserted_keys(
        table, feed, args.since or max(table.version().number - 1, 1)
    )


def _update_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new order files through bronze and silver into the fact table."""
    update_orders(_get_landing(spark, args), _get_warehouse(spark, args))


def _merge_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge subfolders of order files directly into a standalone fact table, keeping each line's latest version."""
    deliveries = {
        name: _get_landing(spark, args).order_delivery(name) for name in args.names
    }
    load_lines(
        _get_warehouse(spark, args).table(GOLD, FACT), deliveries, rebuild=args.rebuild
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase customers from all tables, and print the superseded folders that must still be removed."""
    for folder in erase_customers(
        _get_warehouse(spark, args), spark.read.parquet(args.requests)
    ):
        print(folder)


def _restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restate one month of the fact table with corrected exchange rates."""
    table = _get_warehouse(spark, args).table(GOLD, FACT)
    restate_month(table, args.month, INR_RATES | dict(args.rate))
    return conversion_by_month(table.read(month_partitions(args.month)))


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job over the landing zone until it has caught up, or on a trigger interval."""
    landing = _get_landing(spark, args)
    warehouse = _get_warehouse(spark, args)
    if args.every and landing.has_line_breaks(
        ORDER_ITEMS if args.job in ORDER_STREAMS else CUSTOMERS
    ):
        raise TillhouseError(
            "Files with quoted line breaks are checked when a job starts; schedule it without --every"
        )
    if args.rebuild:
        if args.job != "fact":
            raise TillhouseError("--rebuild applies only to the fact job")
        merge_lines(
            warehouse.table(GOLD, FACT),
            landing.export(ORDER_ITEMS),
            latest_wins=False,
            rebuild=True,
        )
    if args.job in ORDER_STREAMS:
        return ORDER_STREAMS[args.job](landing.order_stream(), warehouse, args.every)
    return maintain_customers(
        landing.export(CUSTOMERS),
        landing.update_stream(CUSTOMERS),
        warehouse,
        args.every,
    )


def _load_inferred(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create an external table in the warehouse's bronze database from CSV files, inferring the schema."""
    return land_inferred(
        _get_warehouse(spark, args),
        args.source,
        args.table,
        args.location,
        line_breaks=args.line_breaks,
    )


def _unpack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a Parquet extract of the feeds to a landing zone as CSV files."""
    unpack(
        Extract(spark, args.extract),
        _get_landing(spark, args),
        FEEDS,
        updates=True,
        by_day=True,
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an audit, report or model over a warehouse or an extract."""
    return get_available_reports()[args.name](spark, args.folder)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the warehouse's tables, named <namespace>_<layer>.<table>."""
    register_warehouse(_get_warehouse(spark, args))
    return spark.sql(args.query)


def _unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the data folders that no recent table version references, one per line. Nothing is removed."""
    for table in _get_warehouse(spark, args).tables():
        for folder in table.unused_folders(args.keep_versions):
            print(folder)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _rate(text: str) -> tuple[str, float]:
    currency, inr_rate = text.split("=")
    return currency.upper(), float(inr_rate)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing", required=True, help="folder in which the CSV feeds arrive"
    )
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    warehouse.add_argument(
        "--namespace",
        default="shop",
        help="prefix of the SQL databases (default: shop)",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else its first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    command = add_command("refresh", _refresh, landing, warehouse, output)
    command.add_argument(
        "--resume",
        action="store_true",
        help="keep the finished tables of a failed refresh",
    )

    add_command("update-dimensions", _update_dimensions, landing, warehouse, output)

    command = add_command("changes", _changes, warehouse, output)
    command.add_argument("feed", choices=[feed.name for feed in UPDATED_FEEDS])
    command.add_argument(
        "--since",
        type=int,
        help="version of the table to compare with (default: the one before)",
    )

    add_command("update-fact", _update_fact, landing, warehouse)

    command = add_command("merge-deliveries", _merge_deliveries, landing, warehouse)
    command.add_argument(
        "names",
        nargs="+",
        metavar="subfolder",
        help="a delivery in the order lines' folder",
    )
    command.add_argument(
        "--rebuild",
        action="store_true",
        help="replace the fact table by these deliveries",
    )

    command = add_command("erase", _erase, warehouse)
    command.add_argument(
        "--requests", required=True, help="Parquet table with a column customer_id"
    )

    command = add_command("restate", _restate, warehouse, output)
    command.add_argument("--month", required=True, type=_month, help="such as 2025-03")
    command.add_argument(
        "--rate",
        required=True,
        type=_rate,
        action="append",
        help="in rupees, such as EUR=102.5",
    )

    command = add_command("stream", _stream, landing, warehouse, output)
    command.add_argument("job", choices=[*ORDER_STREAMS, "customers"])
    command.add_argument(
        "--every", help='keep running with this trigger interval, such as "5 minutes"'
    )
    command.add_argument(
        "--rebuild",
        action="store_true",
        help="take over a fact table that another job built",
    )

    command = add_command("load-inferred", _load_inferred, warehouse, output)
    command.add_argument(
        "--line-breaks", action="store_true", help="quoted values may span lines"
    )
    command.add_argument("--source", required=True, help="folder of headed CSV files")
    command.add_argument("--table", required=True, help="name of the new table")
    command.add_argument(
        "--location",
        required=True,
        help="empty folder for the table, outside the source",
    )

    command = add_command("unpack", _unpack, landing)
    command.add_argument(
        "--extract", required=True, help="folder with raw_<feed>.parquet"
    )

    command = add_command("report", _report, output)
    command.add_argument(
        "name",
        choices=sorted(get_available_reports()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument("folder", help="root of a warehouse, or an extract")

    command = add_command("sql", _sql, warehouse, output)
    command.add_argument("query")

    command = add_command("unused-folders", _unused_folders, warehouse)
    command.add_argument(
        "--keep-versions",
        type=int,
        default=2,
        help="versions that must stay readable (default: 2)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the process's exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result = args.command(build_session(), args)
    except TillhouseError as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(50, truncate=40)
    return 0
