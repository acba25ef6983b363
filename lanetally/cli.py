"""Load, stream, publish and query traffic-camera reports."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.catalog import discover_queries
from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans import folders
from lanetally.plans.cameras import CODES_WITHOUT_CAMERA, SIGHTED_FILES, SIGHTINGS
from lanetally.plans.feeds import ALL_FACTS
from lanetally.plans.intake import (
    LANDABLE_TABLES,
    audit_deliveries,
    ingest,
    land_files,
    register_balance,
)
from lanetally.plans.publish import DAYS_PER_TRANSACTION, publish_to_database
from lanetally.plans.reconcile import reconcile, reconcile_rows, reload_stale_days
from lanetally.plans.refresh import refresh, compute_table_totals
from lanetally.plans.summaries import all_summaries
from lanetally.session import build_session
from lanetally.sources.landing import PROVIDERS, LandingZone
from lanetally.sources.register import Register
from lanetally.store.database import Database
from lanetally.store.schema import ALL_TABLES
from lanetally.store.tables import Store
from lanetally.streaming import silence, totals
from lanetally.streaming.ingest import stream_facts, watch_downloads
from lanetally.streaming.pacing import Pacing, await_all

STREAMS = {
    **{name: partial(stream_facts, facts=facts) for name, facts in ALL_FACTS.items()},
    "ledger_balances": totals.stream_ledger_totals,
    "hourly_reviews": totals.stream_review_totals,
    "signs_of_life": silence.stream_signs_of_life,
}

STORED_TABLES = (
    *ALL_TABLES,
    *(summary.table for summary in all_summaries()),
    CODES_WITHOUT_CAMERA,
    SIGHTINGS,
    SIGHTED_FILES,
    folders.LANE_ROWS,
    folders.LEDGER_LINES,
    totals.LEDGER_BALANCES,
    totals.COUNTED_REVIEWS,
    totals.HOURLY_REVIEWS,
    silence.CAMERA_ACTIVITY,
)

# Options of the query command, forwarded to the query as keyword arguments of the same name.
QUERY_OPTIONS = {
    "store_dir": str,
    "quarantine_dir": str,
    "report_dir": str,
    "location": str,
    "cam_type": str,
    "account": str,
    "agency": str,
    "report_name": str,
    "today": date.fromisoformat,
    "cutoff": date.fromisoformat,
}
_MAX_LISTED_DAYS = 100_000


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lanetally").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(spark or build_session(args.master), args)


def build_parser(today: date | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanetally", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as 'local[*]'")
    parser.add_argument("-q", "--quiet", action="store_true", help="log warnings only")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    nightly_window = DateWindow.trailing(today or date.today())
    subparser = add_command("refresh", _refresh, "landing_dir", "store_dir")
    _add_date_window_args(subparser, nightly_window)
    subparser.add_argument(
        "--force", action="store_true", help="reload days already loaded"
    )
    subparser.add_argument(
        "--rebuild-cameras", action=argparse.BooleanOptionalAction, default=True
    )
    subparser.add_argument("--without", action="append", choices=PROVIDERS, default=[])
    subparser.add_argument(
        "--days-per-commit", type=int, help="commit a backfill in parts"
    )
    subparser.add_argument(
        "--fetched-since", type=date.fromisoformat, help="ignore older downloads"
    )

    subparser = add_command("stream", _stream, "landing_dir", "store_dir")
    subparser.add_argument("table", choices=STREAMS)
    _add_interval_arg(subparser)

    subparser = add_command("watch", _watch, "raw_dir", "store_dir")
    subparser.add_argument(
        "--landing-dir", help="needed for CSV exports, manifests and landed feeds"
    )
    _add_interval_arg(subparser)

    subparser = add_command("ingest", _ingest, "raw_dir", "landing_dir", "store_dir")
    _add_date_window_args(subparser, nightly_window)
    subparser.add_argument(
        "--force", action="store_true", help="reload days already loaded"
    )

    subparser = add_command("reconcile", _reconcile, "landing_dir", "store_dir")
    _add_date_window_args(subparser)
    mode_group = subparser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--rows", action="store_true", help="preview the differing rows instead"
    )
    mode_group.add_argument(
        "--reload", action="store_true", help="load those days instead"
    )

    add_command("register", _register, "landing_dir")
    add_command("index-ledger", _index_ledger, "landing_dir")
    add_command("deliveries", _deliveries, "raw_dir", "landing_dir")

    subparser = add_command("land", _land, "folder", "landing_dir")
    subparser.add_argument("table", choices=LANDABLE_TABLES)
    _add_date_window_args(subparser)

    _add_date_window_args(
        add_command("load-lane-files", _load_lane_files, "folder", "store_dir")
    )
    add_command("load-ledger-files", _load_ledger_files, "folder", "store_dir")

    subparser = add_command("publish", _publish, "data_dir")
    subparser.add_argument(
        "--url", help="JDBC URL; default: spark.lanetally.database.url"
    )
    subparser.add_argument(
        "--quarantine-dir", help="where to list the rows that are held back"
    )
    for name, metavar, help_text in (
        (
            "--property",
            "NAME=VALUE",
            "a JDBC connection property, such as user=reports",
        ),
        (
            "--secret-property",
            "NAME=VARIABLE",
            "one whose value is in an environment variable",
        ),
        (
            "--type-name",
            "TYPE=NAME",
            "the database's name for a Spark type, such as boolean=BIT",
        ),
    ):
        subparser.add_argument(
            name,
            action="append",
            type=_parse_key_value,
            default=[],
            metavar=metavar,
            help=help_text,
        )
    subparser.add_argument("--connections", type=int, default=Database.connections)
    subparser.add_argument(
        "--days-per-transaction", type=int, default=DAYS_PER_TRANSACTION
    )
    subparser.add_argument(
        "--force", action="store_true", help="also send days that are unchanged"
    )
    _add_date_window_args(subparser)

    subparser = add_command("query", _query, "name", "data_dir")
    _add_date_window_args(subparser)
    for name, arg_type in QUERY_OPTIONS.items():
        subparser.add_argument(f"--{name.replace('_', '-')}", type=arg_type)
    subparser.add_argument(
        "--strict", action="store_const", const=True, help="fail on findings"
    )
    subparser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    subparser = add_command("unused", _unused, "store_dir")
    subparser.add_argument("--keep-commits", type=int, default=7)

    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _add_date_window_args(
    parser: argparse.ArgumentParser, default: DateWindow = ALL_DATES
) -> None:
    for bound, default_date in (("start", default.start), ("end", default.end)):
        help_text = f"YYYY-MM-DD, inclusive (default: {default_date or 'none'})"
        parser.add_argument(
            f"--{bound}", type=date.fromisoformat, default=default_date, help=help_text
        )


def _add_interval_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _date_window_from_args(args: argparse.Namespace) -> DateWindow:
    return DateWindow(args.start, args.end)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every fact table, then rebuild the cameras table."""
    landing = LandingZone(spark, args.landing_dir, since=args.fetched_since).without(
        *args.without
    )
    store = Store(spark, args.store_dir)
    refresh(
        landing,
        store,
        _date_window_from_args(args),
        args.force,
        args.rebuild_cameras,
        args.days_per_commit,
    )
    _show(compute_table_totals(store))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream newly landed files into one table."""
    landing = LandingZone(spark, args.landing_dir)
    store = Store(spark, args.store_dir)
    pacing = Pacing(args.files_per_batch, args.interval)
    STREAMS[args.table](landing, store, pacing=pacing).awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream raw reports and exports into the fact tables as they arrive."""
    landing = args.landing_dir and LandingZone(spark, args.landing_dir)
    pacing = Pacing(args.files_per_batch, args.interval)
    await_all(
        watch_downloads(args.raw_dir, Store(spark, args.store_dir), pacing, landing)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new raw files (one directory per table) into the landing zone, then refresh."""
    store = Store(spark, args.store_dir)
    ingest(
        args.raw_dir,
        LandingZone(spark, args.landing_dir),
        store,
        _date_window_from_args(args),
        args.force,
    )
    _show(compute_table_totals(store))


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """List loaded days that are stale because of newer downloads."""
    landing = LandingZone(spark, args.landing_dir).without_absent()
    store = Store(spark, args.store_dir)
    if args.reload:
        reload_stale_days(landing, store, _date_window_from_args(args))
    elif args.rows:
        _show(
            reconcile_rows(landing, store, _date_window_from_args(args)).orderBy(
                "table_name", "date"
            )
        )
    else:
        stale_df = reconcile(landing, store, _date_window_from_args(args)).filter(
            "stale"
        )
        _show(stale_df.orderBy("table_name", "date"), rows=_MAX_LISTED_DAYS)


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """List days where landed and registered record counts differ, and any uncommitted drafts."""
    landing = LandingZone(spark, args.landing_dir).without_absent()
    mismatched_df = register_balance(landing).filter(
        "registered_records <> landed_records"
    )
    _show(mismatched_df.orderBy("source", "fetch_date"), rows=_MAX_LISTED_DAYS)
    for table in LANDABLE_TABLES:
        for draft in Register(landing, table).drafts():
            print(draft)


def _index_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index newly landed ledger files by posting date to enable file skipping during loads."""
    print(f"Indexed {LandingZone(spark, args.landing_dir).index_ledger()} files")


def _deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count raw files by ingestion status, such as landed, missing or truncated."""
    audit_df = audit_deliveries(args.raw_dir, LandingZone(spark, args.landing_dir))
    by_status = audit_df.groupBy("source", "status")
    counts_df = by_status.agg(
        F.count("*").alias("files"), F.min("path").alias("example")
    )
    _show(counts_df.orderBy("source", "status"), rows=_MAX_LISTED_DAYS)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new raw reports, exports or pages from a directory to a landing table."""
    land_files(
        args.folder,
        LandingZone(spark, args.landing_dir),
        args.table,
        _date_window_from_args(args),
    )


def _load_lane_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load dated directories of raw lane reports into a typed table."""
    folders.load_lane_folders(
        args.folder, Store(spark, args.store_dir), _date_window_from_args(args)
    )


def _load_ledger_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a directory of ledger CSV files into a table."""
    folders.load_ledger_folder(args.folder, Store(spark, args.store_dir))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert changes from the seven tables into a reporting database."""
    secrets = {name: os.environ[env_var] for name, env_var in args.secret_property}
    result_df = publish_to_database(
        spark,
        args.data_dir,
        args.url,
        _date_window_from_args(args),
        args.quarantine_dir,
        properties=dict(args.property) | secrets,
        type_names=dict(args.type_name),
        connections=args.connections,
        days_per_transaction=args.days_per_transaction,
        force=args.force,
    )
    _show(result_df)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and preview or save its result."""
    query = discover_queries().get(args.name)
    if query is None:
        raise SystemExit(f"There is no query {args.name}; see 'lanetally list'")
    accepted_params = inspect.signature(query).parameters
    kwargs = {
        name: vars(args)[name]
        for name in (*QUERY_OPTIONS, "strict")
        if vars(args)[name]
    }
    if args.start or args.end:
        kwargs["window"] = _date_window_from_args(args)
    if unsupported_params := sorted(set(kwargs) - set(accepted_params)):
        raise SystemExit(f"{args.name} does not take {', '.join(unsupported_params)}")

    result_df = query(spark, args.data_dir, **kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List data directories that are not referenced by any recent commit."""
    for table in map(Store(spark, args.store_dir).open, STORED_TABLES):
        if table.exists():
            keep_commits = args.keep_commits
            for folder in (
                *table.unused_folders(keep_commits),
                *table.unused_key_runs(keep_commits),
            ):
                print(folder)


def _show(df: DataFrame, rows: int = 20) -> None:
    df.show(rows, truncate=False)
