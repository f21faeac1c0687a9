"""Run a batch job, a single report or a streaming query, and write the result as Parquet."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import Period, Years
from tallyhouse.operators.segments import SizeLimits
from tallyhouse.plans.delivery.daily_store import DailyMetricsStore
from tallyhouse.plans.funding.prepare import (
    DATE_COLUMNS,
    DEFAULT_THRESHOLDS,
    YEAR_MEASURES,
    Thresholds,
)
from tallyhouse.plans.monetisation.reports import ITEM_SORT_COLUMNS
from tallyhouse.plans.talks.prepare import Selection
from tallyhouse.session import build_session
from tallyhouse.sources.delimited import INPUT_FORMATS
from tallyhouse.sources.publishing import Publisher
from tallyhouse.sources.tables import read_validated_tables, read_table
from tallyhouse.streaming import delivery, purchases

SUBJECTS = (
    "monetisation",
    "talks",
    "listings",
    "games",
    "catering",
    "funding",
    "delivery",
    "quality",
)
STREAMING_TABLES = {
    "daily_active_users": delivery.daily_active_users,
    "customer_ltv": delivery.customer_ltv,
    "retention_cohorts": delivery.retention_cohorts,
    "item_sales": purchases.item_sales,
}

_RANGE_ARGUMENT = {"nargs": 2, "metavar": ("FIRST", "LAST")}
_BOOLEAN_ARGUMENT = {"action": BooleanOptionalAction}

# Maps each keyword parameter of a command's function to its CLI flags.
_FLAGS = {
    "city": {"--city": {}},
    "centre": {"--centre": {"help": "the district to look at on its own"}},
    "confidence": {"--confidence": {"type": float, "help": "between 0 and 1"}},
    "top": {"--top": {"type": int, "help": "the length of the list"}},
    "days": {"--days": {"type": int, "help": "how many days to report"}},
    "period": {"--period": {**_RANGE_ARGUMENT, "type": date.fromisoformat}},
    "as_of": {"--as-of": {"metavar": "DAY", "type": date.fromisoformat}},
    "years": {"--years": {**_RANGE_ARGUMENT, "type": int}},
    "cutoffs": {
        "--cutoffs": {"nargs": "+", "metavar": "DAY", "type": date.fromisoformat}
    },
    "input_format": {"--input-format": {"choices": INPUT_FORMATS}},
    "order_by": {"--order-by": {"choices": ITEM_SORT_COLUMNS}},
    "paid_only": {
        "--paid-only": {
            **_BOOLEAN_ARGUMENT,
            "help": "a buyer must have paid for something",
        }
    },
    "include_top": {
        "--include-top": {**_BOOLEAN_ARGUMENT, "help": "a perfect score counts as high"}
    },
    "share_within_region": {
        "--share-within-region": {**_BOOLEAN_ARGUMENT, "help": "or of all adverts"}
    },
    "placeholder_market": {
        "--placeholder-market": {**_BOOLEAN_ARGUMENT, "help": "list the market n/d"}
    },
    "selection": {
        "--countries": {"nargs": "+"},
        "--conferences": {"nargs": "+"},
        "--tags": {"nargs": "+"},
        "--filmed": {**_RANGE_ARGUMENT, "type": date.fromisoformat},
    },
    "thresholds": {
        "--mid-market": {
            **_RANGE_ARGUMENT,
            "type": int,
            "help": "the companies of a middling market",
        },
        "--fence-reach": {"type": float, "default": DEFAULT_THRESHOLDS.fence_reach},
        "--active-year": {"type": int, "default": DEFAULT_THRESHOLDS.active_year},
        "--year-measure": {
            "choices": YEAR_MEASURES,
            "default": DEFAULT_THRESHOLDS.year_measure,
        },
        "--dated-by": {"choices": DATE_COLUMNS, "default": DEFAULT_THRESHOLDS.dated_by},
    },
    "compact_every": {
        "--compact-every": {"type": int, "help": "batches; the same on every start"}
    },
    "lookups": {
        "--data-dir": {"required": True, "help": "the folder that holds the lookups"}
    },
}


def discover_entry_points(module_name: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each subject's ``jobs`` or ``queries`` module, by name."""
    modules = [
        import_module(f"tallyhouse.plans.{subject}.{module_name}")
        for subject in SUBJECTS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _resolve_option(spark: SparkSession, name: str, args: Namespace) -> object:
    """Return the value of a keyword parameter, or None if its flags were omitted."""
    match name:
        case "period":
            return args.period and Period(*args.period)
        case "years":
            return args.years and Years(*args.years)
        case "selection":
            filmed_period = args.filmed and Period(*args.filmed)
            filters = (args.countries, args.conferences, args.tags, filmed_period)
            return Selection(*filters) if any(filters) else None
        case "thresholds":
            market_thresholds = SizeLimits(*args.mid_market or ())
            year_options = (args.active_year, args.year_measure, args.dated_by)
            return Thresholds(market_thresholds, args.fence_reach, *year_options)
        case "lookups":
            return read_table(spark, args.data_dir, "lookups")
    return getattr(args, name)


def _get_configurable_params(function: Callable) -> list[str]:
    return [name for name in inspect.signature(function).parameters if name in _FLAGS]


def _resolve_options(spark: SparkSession, args: Namespace) -> dict[str, object]:
    values = {
        name: _resolve_option(spark, name, args)
        for name in _get_configurable_params(args.function)
    }
    return {name: value for name, value in values.items() if value is not None}


def _run_job(spark: SparkSession, args: Namespace) -> None:
    """Run an analysis, dashboard or load job that publishes its own tables."""
    args.function(
        spark, args.data_dir, args.output_dir, **_resolve_options(spark, args)
    )


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Compute a single report and publish it under its name."""
    report = args.function(spark, args.data_dir, **_resolve_options(spark, args))
    Publisher(spark, args.output_dir).publish(args.function.__name__, report)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming table from the Parquet files that arrive in a directory."""
    table = args.function(**_resolve_options(spark, args))
    table.start(spark, args.inbox, args.output_dir, args.every).awaitTermination()


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge one load of delivery events into the stored daily metrics."""
    [events] = read_validated_tables(spark, args.data_dir, "delivery_events")
    DailyMetricsStore(spark, args.output_dir).apply_load(events, args.load_name)


def build_parser() -> ArgumentParser:
    """Build the parser for the ``job``, ``report``, ``stream`` and ``refresh`` commands."""
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, handler, functions, arguments in (
        ("job", _run_job, discover_entry_points("jobs"), ("data_dir", "output_dir")),
        (
            "report",
            _run_report,
            discover_entry_points("queries"),
            ("data_dir", "output_dir"),
        ),
        ("stream", _run_stream, STREAMING_TABLES, ("inbox", "output_dir", "--every")),
    ):
        command_parser = commands.add_parser(command, help=handler.__doc__)
        subparsers = command_parser.add_subparsers(required=True, metavar="NAME")
        for name, function in functions.items():
            doc = inspect.getdoc(function)
            subparser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            subparser.set_defaults(run=handler, function=function)
            for argument in arguments:
                subparser.add_argument(argument)
            for parameter in _get_configurable_params(function):
                for flag, settings in _FLAGS[parameter].items():
                    subparser.add_argument(flag, **settings)
    refresh_parser = commands.add_parser("refresh", help=_run_refresh.__doc__)
    refresh_parser.set_defaults(run=_run_refresh)
    for argument in ("load_name", "data_dir", "output_dir"):
        refresh_parser.add_argument(argument)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, get a Spark session and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    args.run(build_session(), args)
