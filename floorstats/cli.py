"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from floorstats.functions.clock import local_today
from floorstats.functions.days import ALL_DATES, DateRanges
from floorstats.jobs import bonus, corrections, forms, refresh, roster, serving, upload
from floorstats.jobs.initial_load import initial_load, store_schedule
from floorstats.plans.catalog import discover_queries
from floorstats.session import build_session
from floorstats.sources.inbox import Inbox
from floorstats.sources.inputs import Inputs
from floorstats.sources.state import State
from floorstats.streaming.ingest import watch_uploads

_OPTIONS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "a Spark SQL query"},
    "--once": {
        "action": "store_true",
        "help": "stop when the files that are there are done",
    },
    "--data": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--state": {"required": True, "help": "folder of the stored tables"},
    "--inbox": {
        "required": True,
        "help": "folder of uploaded exports and their receipts",
    },
    "--downloads": {"required": True, "help": "folder for the CSV files"},
    "--output": {
        "help": "new folder for the whole result as Parquet; without it, a preview"
    },
    "--worker": {"help": "only this login"},
    "--day": {"type": date.fromisoformat, "help": "only this day"},
    "--today": {"type": date.fromisoformat, "help": "default: today at the warehouse"},
    "--start": {"type": date.fromisoformat, "required": True, "help": "first day"},
    "--end": {"type": date.fromisoformat, "help": "last day; default: today"},
    "--purge-before": {
        "type": date.fromisoformat,
        "help": "remove scans older than this day",
    },
    "--month": {
        "type": lambda text: date.fromisoformat(f"{text}-01"),
        "required": True,
        "help": "the month in which the bonus period starts, as YYYY-MM",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a further argument of the query, such as start=2025-01-01; may be repeated",
    },
}

# Parsers for --set values, keyed by the query parameter's annotated type.
_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    str: str,
}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on the input tables, using the current time unless overridden."""
    query = discover_queries()[args.name]
    now = datetime.now(UTC)
    _, _, *extra_params = inspect.signature(query).parameters.values()
    types = {
        p.name: (get_args(p.annotation) or [p.annotation])[0] for p in extra_params
    }
    time_defaults = {"now": now, "today": local_today(now)}
    kwargs = {name: value for name, value in time_defaults.items() if name in types}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in types:
            raise SystemExit(
                f"the query has no {name}; it takes: {', '.join(types) or 'nothing'}"
            )
        kwargs[name] = _PARSERS[types[name]](raw_value)
    _write_or_show(query(spark, args.data, **kwargs), args)


def _run_init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a new state directory from the input tables."""
    initial_load(
        State(spark, args.state), Inputs(spark, args.data), _resolve_today(args)
    )


def _run_upload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new exports from the inbox and refresh downstream tables."""
    log = Inputs(spark, args.data).exact_log()
    today = _resolve_today(args)
    _write_or_show(
        upload.run_upload(spark, args.inbox, args.state, log, today, args.purge_before),
        args,
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch the inbox and run the upload pipeline as new exports arrive."""
    inputs = Inputs(spark, args.data)
    state_and_inbox = State(spark, args.state), Inbox(spark, args.inbox)
    job = watch_uploads(
        *state_and_inbox, inputs.exact_log, args.today, args.purge_before
    )
    if args.once:
        job.catch_up()
    else:
        job.keep_up()


def _run_edit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new aliases and schedule rows; apply worker edits, decisions, absences and notes."""
    state = State(spark, args.state)
    inputs = Inputs(spark, args.data)
    store_schedule(state, inputs)
    # Add aliases first to protect their workers from deletion, then again for new workers.
    aliases = inputs["worker_aliases"]
    roster.add_aliases(state, aliases.join(state.workers.read(), "username", "semi"))
    roster.apply_worker_edits(state, inputs["worker_edits"])
    roster.add_aliases(state, aliases)
    roster.apply_decisions(state, inputs["worker_edits"])
    forms.apply_absence_edits(state, inputs["absence_edits"])
    forms.apply_note_edits(state, inputs["note_edits"])


def _run_sync_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the current manual log and list the restated worker days."""
    log = Inputs(spark, args.data).exact_log()
    _write_or_show(
        corrections.sync_log(spark, args.state, log, _resolve_today(args)), args
    )


def _run_change_hours(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply schedule edits and restate the snapshots for a date range using the new hours."""
    state = State(spark, args.state)
    edits = Inputs(spark, args.data)["schedule_edits"]
    corrections.change_schedule(
        state, edits, args.start, args.end, _resolve_today(args)
    )


def _run_recalculate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the snapshots and daily detail for a date range from the stored history."""
    state = State(spark, args.state)
    log = Inputs(spark, args.data).exact_log()
    counts = refresh.refresh_range(state, log, args.start, args.end, datetime.now(UTC))
    for table, count in counts.items():
        print(f"{table}: {count} rows upserted")


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the stored daily detail as CSV and print each day's output directory."""
    days = DateRanges.between(args.day or date.min, args.day or date.max)
    detail = State(spark, args.state).daily_detail.read_days(days)
    print(
        *refresh.export_detail(detail, args.downloads, args.worker).folders(), sep="\n"
    )


def _run_close_bonus(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply bonus edits and publish the ranking and staff sheet from the daily snapshot."""
    state = State(spark, args.state)
    inputs = Inputs(spark, args.data)
    edits = {table: inputs[table] for table in bonus.BONUS_EDIT_TABLES}
    _write_or_show(
        bonus.close_periods(state, state.daily_snapshot.read(), **edits), args
    )


def _run_close_month(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply bonus edits and publish the ranking and staff sheet for a single month."""
    edits = (Inputs(spark, args.data)[table] for table in bonus.BONUS_EDIT_TABLES)
    year, month = args.month.year, args.month.month
    published = bonus.close_month(spark, args.state, year, month, *edits)
    _write_or_show(
        published.filter(f"bonus_year = {year} AND bonus_month = {month}"), args
    )


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show daily and weekly trends for a date range from the stored tables."""
    _write_or_show(
        serving.dashboard(
            spark, args.state, args.start, args.end or _resolve_today(args)
        ),
        args,
    )


def _run_leaderboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the top workers for a bonus month from the stored snapshot."""
    _write_or_show(
        serving.leaderboard(
            State(spark, args.state), args.month.year, args.month.month
        ),
        args,
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the stored tables, and the live view daily_productivity over them, in SQL."""
    state = State(spark, args.state)
    log = Inputs(spark, args.data).exact_log()
    state.register_views()
    view = refresh.build_productivity_view(state, log, ALL_DATES)
    view.createOrReplaceTempView("daily_productivity")
    _write_or_show(spark.sql(args.statement), args)


def _run_tidy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the stored tables and list the paths that are no longer referenced."""
    for table in State(spark, args.state).tables().values():
        table.compact()
        for path in table.superseded_paths():
            print(path)


_COMMANDS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], str]] = {
    "query": (_run_query, "name --data --set --output"),
    "init": (_run_init, "--data --state --today"),
    "upload": (_run_upload, "--inbox --data --state --today --purge-before --output"),
    "watch": (_run_watch, "--inbox --data --state --today --purge-before --once"),
    "edit": (_run_edit, "--data --state"),
    "sync-log": (_run_sync_log, "--data --state --today --output"),
    "change-hours": (_run_change_hours, "--data --state --start --end --today"),
    "recalculate": (_run_recalculate, "--data --state --start --end"),
    "export": (_run_export, "--state --downloads --worker --day"),
    "close-bonus": (_run_close_bonus, "--data --state --output"),
    "close-month": (_run_close_month, "--data --state --month --output"),
    "dashboard": (_run_dashboard, "--state --start --end --today --output"),
    "leaderboard": (_run_leaderboard, "--state --month --output"),
    "sql": (_run_sql, "statement --data --state --output"),
    "tidy": (_run_tidy, "--state"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "floorstats", description="Warehouse productivity on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; default: Spark's own"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("floorstats").setLevel(logging.INFO)
    args.job(build_session(args.master), args)


def _resolve_today(args: argparse.Namespace) -> date:
    return args.today or local_today(datetime.now(UTC))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()
