"""Command-line interface. Exits with status 1 if a table fails or a period cannot be closed."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from brewtally.jobs import Job, all_jobs, get_job_summary
from brewtally.plans.refresh import period_close
from brewtally.plans.refresh.preview import (
    FIRST_ROWS_TABLE,
    get_preview_warehouse,
    preview_snapshot,
)
from brewtally.plans.refresh.run import ALL_OUTPUTS, RefreshOptions, refresh_summary
from brewtally.plans.tables.clean import RefreshedFeeds
from brewtally.policy import LOCAL_ZONE, Period
from brewtally.session import build_session
from brewtally.sinks.warehouse import (
    CatalogDestination,
    Destination,
    MissingTableError,
    Warehouse,
)
from brewtally.sources import ExportedFeeds, Feeds, open_feeds
from brewtally.sources.exports import ExportOptions
from brewtally.sources.feeds import FeedsWithOutage
from brewtally.sources.schemas import FEED_SCHEMAS
from brewtally.streaming.runner import TriggerOptions

SUMMARY_ROWS = 1000


class UsageError(ValueError):
    """Raised when a command parses successfully but has an invalid argument."""


def _parse_date(text: str) -> date:
    if text == "today":
        return datetime.now(datetime.strptime(LOCAL_ZONE, "%z").tzinfo).date()
    return date.fromisoformat(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _show_rows(df: DataFrame, limit: int = SUMMARY_ROWS) -> None:
    df.show(limit, truncate=120)


def _feeds(args: argparse.Namespace, strict: bool = False) -> Feeds:
    feeds = open_feeds(build_session(), args.source)
    if not isinstance(feeds, ExportedFeeds):
        return feeds
    options = ExportOptions(dict(args.header), strict, args.keep_added_columns)
    return ExportedFeeds(feeds.spark, args.source, options)


def _resolve_destination(args: argparse.Namespace) -> Destination:
    if args.namespace:
        return CatalogDestination(args.destination, args.namespace, dict(args.name))
    if args.name:
        raise UsageError("--name needs a --namespace")
    return args.destination


def _refresh(args: argparse.Namespace) -> int:
    """Rebuild and publish all tables and store sheets."""
    feeds = FeedsWithOutage(_feeds(args, args.strict), args.without)
    options = RefreshOptions(
        run_date=args.run_date,
        run_id=args.run_id,
        outputs=args.only or ALL_OUTPUTS,
        strict=args.strict,
        publish_sessions=args.publish_sessions,
        sheets_after=args.sheets_after,
    )
    summary = refresh_summary(
        feeds, Warehouse(feeds.spark, _resolve_destination(args)), options
    )
    _show_rows(summary.drop("run_ok"))
    return 0 if summary.first().run_ok else 1


def _preview(args: argparse.Namespace) -> int:
    """Build and profile all tables without publishing them."""
    feeds = _feeds(args)
    _show_rows(preview_snapshot(feeds.spark, feeds, args.destination, args.run_date))
    first_rows = get_preview_warehouse(Warehouse(feeds.spark, args.destination)).read(
        FIRST_ROWS_TABLE
    )
    first_rows.orderBy("table_name").show(SUMMARY_ROWS, truncate=False, vertical=True)
    return 0


def _check_period_close(args: argparse.Namespace) -> int:
    """Check whether the period between two yyyymm months can be closed."""
    try:
        period = Period.of_months(args.first_month, args.last_month)
    except ValueError as error:
        raise UsageError(error) from error
    warehouse = Warehouse(build_session(), args.destination)
    orders, reservations, views = period_close.read_close_inputs(warehouse, period)
    check_results = period_close.evaluate_close_readiness(
        orders, reservations, views, period
    ).cache()
    _show_rows(check_results)
    _show_rows(period_close.build_backlog_report(reservations, period))
    return 0 if check_results.first().can_close else 1


# Command-line value parsers, keyed by the type of the job parameter's default.
_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda text: tuple(
        int(item) if item.isdecimal() else item for item in text.split(",")
    ),
    Period: lambda text: Period.of_months(*text.partition("-")[::2]),
}


def _parse_job_arguments(job: Job, args: argparse.Namespace) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    trigger_options = TriggerOptions(args.files_per_batch, args.poll_every)
    common_arguments = {
        "destination": _resolve_destination(args),
        "pace": trigger_options,
    }
    arguments = {
        name: value for name, value in common_arguments.items() if name in parameters
    }
    parsers = {
        name: _ARGUMENT_PARSERS.get(type(param.default))
        for name, param in parameters.items()
    }
    for name, text in args.set:
        if not parsers.get(name):
            settable = ", ".join(filter(parsers.get, parsers)) or "nothing"
            raise UsageError(f"{args.job} cannot set {name}; it can set {settable}")
        try:
            arguments[name] = parsers[name](text)
        except (KeyError, ValueError) as error:
            raise UsageError(f"bad value for {name}: {text!r}") from error
    return arguments


def _run_job(args: argparse.Namespace) -> int:
    """Run one job and show its first rows."""
    job = all_jobs().get(args.job)
    if job is None:
        raise UsageError(f"there is no job {args.job}; `brewtally jobs` lists them")
    arguments = _parse_job_arguments(job, args)
    feeds = _feeds(args)
    if args.orders_from:
        feeds = RefreshedFeeds(feeds, Warehouse(feeds.spark, args.orders_from))
    result = job(feeds.spark, feeds, **arguments)
    if args.destination and "destination" not in arguments:
        result = Warehouse(feeds.spark, _resolve_destination(args)).overwrite(
            args.job, result
        )
    _show_rows(result, args.rows)
    return 0


def _list_jobs(_args: argparse.Namespace) -> int:
    """List the available jobs."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name:34}{get_job_summary(job)}")
    return 0


def _locate_table(args: argparse.Namespace) -> int:
    """Print the Parquet folders of a table's current version."""
    warehouse = Warehouse(build_session(), args.destination)
    contents = warehouse.contents(args.table)
    if contents.deltas:
        raise UsageError(f"{args.table} has changes that only `Warehouse.read` applies")
    for folder in warehouse.folders(contents):
        print(folder)
    return 0


def _repeatable_option(metavar: str, help_text: str, **kwargs) -> dict:
    return {
        "action": "append",
        "default": [],
        "metavar": metavar,
        "help": help_text,
        **kwargs,
    }


_SOURCE_OPTIONS = {
    "--header": _repeatable_option(
        "USUAL=OWN", "exports spell this header their own way", type=_parse_key_value
    ),
    "--keep-added-columns": {
        "action": "store_true",
        "help": "exports: pass on unknown columns",
    },
}
_CATALOG_OPTIONS = {
    "--namespace": {
        "help": "keep each table under a name in this namespace of the catalog"
    },
    "--name": _repeatable_option(
        "TABLE=NAME", "the name for a table in that namespace", type=_parse_key_value
    ),
}
_PREVIEW_OPTIONS = {
    **_SOURCE_OPTIONS,
    "--run-date": {
        "type": _parse_date,
        "default": "today",
        "help": "sets the fiscal year; default: today",
    },
}
_REFRESH_OPTIONS = {
    **_PREVIEW_OPTIONS,
    "--run-id": {"help": "name the run, so that it can be resumed"},
    "--strict": {"action": "store_true", "help": "fail a table on any rejected row"},
    "--publish-sessions": {
        "action": "store_true",
        "help": "publish the session table as well",
    },
    "--sheets-after": {
        "type": datetime.fromisoformat,
        "help": "export only later reports",
    },
    **_CATALOG_OPTIONS,
    "--only": _repeatable_option(
        "TABLE", "build just this output", choices=ALL_OUTPUTS
    ),
    "--without": _repeatable_option(
        "FEED", "treat this feed as down", choices=FEED_SCHEMAS
    ),
}
_RUN_OPTIONS = {
    **_SOURCE_OPTIONS,
    **_CATALOG_OPTIONS,
    "--destination": {"help": "where to publish; default: a scratch folder"},
    "--orders-from": {
        "metavar": "DESTINATION",
        "help": "reports: reuse a refresh's clean orders",
    },
    "--set": _repeatable_option(
        "NAME=VALUE", "give a parameter of the job", type=_parse_key_value
    ),
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--files-per-batch": {"type": int, "help": "streams: files to take in at a time"},
    "--poll-every": {"help": "streams: keep running, e.g. '5 minutes'"},
}

# Command name -> (handler, positional arguments, options).
_COMMANDS = {
    "refresh": (_refresh, ["source", "destination"], _REFRESH_OPTIONS),
    "preview": (_preview, ["source", "destination"], _PREVIEW_OPTIONS),
    "close": (_check_period_close, ["destination", "first_month", "last_month"], {}),
    "run": (_run_job, ["job", "source"], _RUN_OPTIONS),
    "jobs": (_list_jobs, [], {}),
    "locate": (_locate_table, ["destination", "table"], {}),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brewtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, positionals, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        return args.action(args)
    except (UsageError, MissingTableError, FileNotFoundError) as error:
        parser.error(str(error))
