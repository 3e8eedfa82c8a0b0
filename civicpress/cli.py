"""Command-line interface: ``python -m civicpress <command>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from civicpress.learning import queries as learning
from civicpress.plans.disclosures import jobs as disclosure_jobs
from civicpress.plans.disclosures import queries as disclosures
from civicpress.plans.landing import queries as landing
from civicpress.plans.marts import (
    MARTS,
    Mart,
    UnknownDataset,
    export_feeds,
    publish_datasets,
)
from civicpress.plans.postings import jobs as posting_jobs
from civicpress.plans.postings import queries as postings
from civicpress.plans.refresh import queries as refresh
from civicpress.plans.refresh.weekly import STAGES, refresh_all
from civicpress.plans.restaurants import queries as restaurants
from civicpress.plans.restaurants.jobs import TEST_REPORT
from civicpress.plans.steps import queries as steps
from civicpress.plans.waitlists import queries as waitlists
from civicpress.session import build_session
from civicpress.settings import Settings
from civicpress.sinks.snapshots import RefusedPublication
from civicpress.sinks.versions import NeverWritten
from civicpress.sources.tables import RawTables
from civicpress.storage import Location
from civicpress.streaming import queries as streaming
from civicpress.streaming.jobs import JOB_SOURCE_TABLES, FixedRunDate, run_inbox_job
from civicpress.streaming.runner import BATCH_BYTES, Streams
from civicpress.workspace import Workspace

_QUERY_MODULES = (
    restaurants,
    waitlists,
    postings,
    disclosures,
    landing,
    refresh,
    streaming,
    learning,
    steps,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_settings(args: argparse.Namespace) -> Settings:
    overrides = {field.name: getattr(args, field.name) for field in fields(Settings)}
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _declared_mart(text: str) -> Mart:
    name, _, rest = text.partition(":")
    tags, _, primary_key = rest.partition(":")
    return Mart.tagged(
        name, *filter(None, tags.split(",")), primary_key=primary_key or None
    )


def _resolve_marts(args: argparse.Namespace) -> list[Mart]:
    return list({mart.name: mart for mart in (*MARTS, *args.mart)}.values())


def _get_public_workspace(
    spark: SparkSession, args: argparse.Namespace
) -> Workspace | None:
    return Workspace.at(spark, args.public) if args.public else None


def _weekly(spark: SparkSession, args: argparse.Namespace) -> int:
    """Land, build, test and publish all four marts. The same --run-time resumes a stopped run."""
    workspace = Workspace.at(spark, args.output)
    stages = refresh_all(
        RawTables(spark, args.data, args.run_time),
        workspace,
        _build_settings(args),
        _get_public_workspace(spark, args),
        args.stop_after,
        _resolve_marts(args),
        args.enforce_keys,
    )
    print(
        f"finished: {', '.join(stages)}" if stages else "this run was already finished"
    )
    if "test" in stages:
        workspace.report(TEST_REPORT).read().show(truncate=False)
    return 0


def _refresh_jobs(spark: SparkSession, args: argparse.Namespace) -> int:
    """Land, build and publish the jobs dataset alone."""
    pages = RawTables(spark, args.data)["posting_pages"]
    posting_jobs.refresh(pages, Workspace.at(spark, args.output), _build_settings(args))
    return 0


def _refresh_disclosures(spark: SparkSession, args: argparse.Namespace) -> int:
    """Land fetched disclosure pages, then build and publish the holdings dataset."""
    pages = RawTables(spark, args.data)["disclosure_pages"]
    disclosure_jobs.refresh(
        pages, Workspace.at(spark, args.output), _build_settings(args)
    )
    return 0


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the declared data tests; exits with 1 if any fails."""
    results = restaurants.run_data_tests(spark, args.data, _build_settings(args))
    results.show(truncate=False)
    return 0 if results.filter("NOT passed").isEmpty() else 1


def _export_feeds(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write every stored mart that is a map feed as JSON arrays."""
    workspace = Workspace.at(spark, args.output)
    export_feeds(
        workspace,
        _resolve_marts(args),
        _get_public_workspace(spark, args),
        args.single_file,
        args.enforce_keys,
    )
    return 0


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the named stored marts, or all of the portal's, as CSV datasets."""
    publish_datasets(
        Workspace.at(spark, args.output),
        args.names,
        _resolve_marts(args),
        args.enforce_keys,
    )
    return 0


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring a table up to date with the Parquet files that are new in an inbox folder."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    runner = Streams(
        Workspace.at(spark, args.output), trigger, args.partitions, args.batch_bytes
    )
    inbox = Location(spark, args.inbox)
    tables = RawTables(spark, args.data)
    run_inbox_job(args.job, inbox, tables, runner, _build_settings(args))
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named query, and show its first rows or save them all."""
    query = get_named_queries()[args.name]
    options = {"settings": _build_settings(args), "output_dir": args.output}
    params = inspect.signature(query).parameters
    result = query(
        spark, args.data, **{key: options[key] for key in options if key in params}
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)
    return 0


def _add_run_options(command: argparse.ArgumentParser) -> None:
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    command.add_argument("--data", required=True, help="the folder of raw tables")
    command.add_argument(
        "--run-time", type=_utc_time, default=now, help="ISO time; default: now"
    )
    command.add_argument("--business-lookback-months", type=int, metavar="N")
    command.add_argument("--inspection-lookback-months", type=int, metavar="N")
    command.add_argument("--first-inspection-window-days", type=int, metavar="N")
    command.add_argument("--employment-types", nargs="+", metavar="TYPE")
    command.add_argument(
        "--job-classes", nargs="*", metavar="CODE", help="none allows every class"
    )
    command.add_argument("--job-url-base", metavar="URL")
    command.add_argument(
        "--one-prior-per-waitlist",
        action="store_true",
        help="keep repeated lists from multiplying",
    )
    command.add_argument(
        "--disclosures-from-pages",
        action="store_true",
        help="land fetched pages, not stored items",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="civicpress", description="Clean, link and publish civic open data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    weekly = add_command("weekly", _weekly)
    jobs = add_command("refresh-jobs", _refresh_jobs)
    holdings = add_command("refresh-disclosures", _refresh_disclosures)
    test = add_command("test", _test)
    feeds = add_command("export-feeds", _export_feeds)
    publish = add_command("publish", _publish)
    stream = add_command("stream", _stream)
    query = add_command("query", _query)
    subparsers.add_parser("list", help="List the named queries.")

    for command in (weekly, jobs, holdings, test, stream, query):
        _add_run_options(command)
    for command in (weekly, jobs, holdings, feeds, publish, stream, query):
        command.add_argument(
            "--output", required=command is not query, help="the workspace folder"
        )
    for command in (weekly, feeds):
        command.add_argument(
            "--public", help="a second folder that gets a copy of the feeds"
        )
    for command in (weekly, feeds, publish):
        command.add_argument(
            "--enforce-keys", action="store_true", help="refuse broken keys"
        )
        command.add_argument(
            "--mart",
            action="append",
            default=[],
            type=_declared_mart,
            metavar="NAME:TAGS[:KEY]",
            help="a further stored mart to publish, such as facilities:feed,portal:id",
        )
    weekly.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    feeds.add_argument("--single-file", action="store_true", help="one file per feed")
    publish.add_argument("names", nargs="*")
    stream.add_argument("job", choices=JOB_SOURCE_TABLES)
    stream.add_argument(
        "--inbox", required=True, help="the folder that new raw rows arrive in"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    stream.add_argument(
        "--partitions", type=int, help="of the job's state; fixed at first start"
    )
    stream.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="of input per batch"
    )
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument("--save", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("civicpress").setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(), args)
    except (UnknownDataset, RefusedPublication, NeverWritten, FixedRunDate) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
