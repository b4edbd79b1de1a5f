"""Command-line interface: ``python -m tapehouse --warehouse ROOT COMMAND ...``.

Exits with status 1 if an evening load, quality check or audit fails, and 2 if a request is rejected.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.api import MarketData
from tapehouse.catalog import DELIVERED_TABLES, GROUPS, MINUTE_BARS, table_named
from tapehouse.errors import TableNotLoaded
from tapehouse.functions.dates import DateRange, market_today
from tapehouse.jobs import audits
from tapehouse.jobs.factors import validate_factors
from tapehouse.jobs.financials import compact_mirror, plan_next_requests
from tapehouse.jobs.minutes import (
    backfill_minute_bars,
    build_intraday_factors,
    build_resampled_bars,
)
from tapehouse.jobs.news import compact_news, rebuild_news, search_watch_list, sync_news
from tapehouse.jobs.prices import refresh_bucketed_prices
from tapehouse.jobs.quality import run_quality
from tapehouse.jobs.report import reports_to_df
from tapehouse.jobs.schedule import run_evening_load
from tapehouse.jobs.status import find_missing_dates
from tapehouse.jobs.sync import sync
from tapehouse.jobs.universes import build_research_panel, build_universes
from tapehouse.operators.audits import MIN_MINUTE_ROWS
from tapehouse.operators.news_search import validate_keyword
from tapehouse.session import build_session, create_literal_df
from tapehouse.sources import Deliveries, Warehouse
from tapehouse.sources.deliveries import NEWS_DATASET
from tapehouse.sources.ledger import Ledger
from tapehouse.streaming.bars import stream_load
from tapehouse.streaming.jumps import stream_return_jumps
from tapehouse.streaming.landing import Landing
from tapehouse.streaming.minutes import stream_minute_sums
from tapehouse.streaming.news import stream_news

Arguments = argparse.Namespace
Command = Callable[[Warehouse, Arguments], bool | None]

_MIRRORS = [table.name for table in DELIVERED_TABLES if table.group == "finance"]
_STREAMS = {
    "bars": partial(stream_load, check=True),
    "minute-sums": stream_minute_sums,
    "news": stream_news,
    "return-jumps": stream_return_jumps,
}


def _output_result(df: DataFrame, arguments: Arguments) -> None:
    """Write the full result to a new ``--output`` directory if given; otherwise print the first rows."""
    if arguments.output:
        df.write.parquet(arguments.output, mode="errorifexists")
    else:
        df.show(arguments.show, truncate=False)


def _get_date_range(arguments: Arguments) -> DateRange:
    return DateRange(arguments.start_date, arguments.end_date)


def _get_reports_folder(store: Warehouse, arguments: Arguments) -> str:
    return arguments.reports or store.reports_folder


def _sync(store: Warehouse, arguments: Arguments) -> None:
    """Load tables or market groups from a deliveries directory."""
    deliveries = Deliveries(store.spark, arguments.deliveries)
    reports = sync(
        store, deliveries, arguments.selection, arguments.start_date, arguments.end_date
    )
    _output_result(reports_to_df(store.spark, reports), arguments)


def _run_evening(store: Warehouse, arguments: Arguments) -> bool:
    """Incrementally load the stock tables through a date and validate that date, continuing if a table fails."""
    status_df = run_evening_load(
        store,
        Deliveries(store.spark, arguments.deliveries),
        arguments.date or market_today(),
    )
    _output_result(status_df, arguments)
    return not status_df.where("failed").isEmpty()


def _backfill(store: Warehouse, arguments: Arguments) -> None:
    """Backfill minute bars, retrying only the dates that failed."""
    deliveries = Deliveries(store.spark, arguments.deliveries)
    _output_result(
        backfill_minute_bars(
            store, deliveries, arguments.table, _get_date_range(arguments)
        ).orderBy("month"),
        arguments,
    )


def _sync_news(store: Warehouse, arguments: Arguments) -> None:
    """Archive newly fetched news and merge it into the stored items."""
    stats_df = sync_news(
        store, Deliveries(store.spark, arguments.deliveries).dataset(NEWS_DATASET)
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_rows", "n_new", "n_seen", "n_revised")
    ]
    _output_result(
        stats_df.groupBy("api", "src").agg(*sum_exprs).orderBy("api", "src"), arguments
    )


def _rebuild_news(store: Warehouse, arguments: Arguments) -> None:
    """Rebuild the news items and revisions from the raw archive."""
    rebuild_news(store, arguments.archive)


def _search_news(store: Warehouse, arguments: Arguments) -> None:
    """Count the news titles matching each keyword using the title index. Keywords default to the stock names."""
    if not store.has("title_postings"):
        raise TableNotLoaded("news_items")
    requested_df = create_literal_df(
        store.spark, zip(map(validate_keyword, arguments.keywords)), "keyword string"
    )
    keywords_df = (
        requested_df
        if arguments.keywords
        else store.read("basic").selectExpr("name AS keyword")
    )
    _output_result(
        search_watch_list(store, keywords_df).summary.orderBy(
            F.desc("n_matches"), "keyword"
        ),
        arguments,
    )


def _compact(store: Warehouse, arguments: Arguments) -> None:
    """Compact the news and financial tables so that reads open fewer files."""
    if store.has("news_items"):
        compact_news(store)
    for name in filter(store.has, _MIRRORS):
        compact_mirror(store, name)


def _bucket_prices(store: Warehouse, arguments: Arguments) -> None:
    """Refresh the copies of stock bars and adjustment factors that are bucketed by code."""
    refresh_bucketed_prices(store, arguments.buckets)


def _stream(store: Warehouse, arguments: Arguments) -> None:
    """Process the files added to the landing directory since the stream last ran."""
    landing = Landing(
        arguments.landing, arguments.checkpoint, max_bytes=arguments.max_bytes
    )
    if arguments.every:
        landing = replace(landing, trigger={"processingTime": arguments.every})
    _STREAMS[arguments.stream](store, landing).awaitTermination()


def _status(store: Warehouse, arguments: Arguments) -> None:
    """Show the last loaded date of every table."""
    _output_result(
        Ledger(store)
        .status([table.name for table in DELIVERED_TABLES])
        .orderBy("table_name"),
        arguments,
    )


def _pending(store: Warehouse, arguments: Arguments) -> None:
    """List the expected dates that are missing from the stored dated tables."""
    tables = [
        table for table in DELIVERED_TABLES if table.period and store.has(table.name)
    ]
    if not tables:
        raise TableNotLoaded("with dates")
    loaded_df = store.loaded_dates([table.name for table in tables])
    _output_result(
        find_missing_dates(
            store, tables, loaded_df, _get_date_range(arguments)
        ).orderBy("table_name", "due_date"),
        arguments,
    )


def _next_requests(store: Warehouse, arguments: Arguments) -> None:
    """List the next date window to fetch for each stock in a financial table."""
    _output_result(
        plan_next_requests(
            store, arguments.table, arguments.end_date or market_today()
        ),
        arguments,
    )


def _build_universes(store: Warehouse, arguments: Arguments) -> None:
    """Build the daily stock universes."""
    date_kwargs = {
        "date": arguments.date,
        "start_date": arguments.start_date,
        "end_date": arguments.end_date,
    }
    report = build_universes(store, incremental=not arguments.rebuild, **date_kwargs)
    member_counts_df = report.counts.groupBy("action", "universe").agg(
        F.sum("n_members").alias("n_members")
    )
    _output_result(member_counts_df.orderBy("action", "universe"), arguments)


def _build_panel(store: Warehouse, arguments: Arguments) -> None:
    """Build the daily research panel."""
    build_research_panel(store, dates=_get_date_range(arguments))


def _resample(store: Warehouse, arguments: Arguments) -> None:
    """Build 5, 15, 30 and 60-minute bars from the stored minute bars."""
    build_resampled_bars(store, dates=_get_date_range(arguments))


def _intraday(store: Warehouse, arguments: Arguments) -> None:
    """Build daily factors from the stored minute bars."""
    build_intraday_factors(store, dates=_get_date_range(arguments))


def _quality(store: Warehouse, arguments: Arguments) -> bool:
    """Run data quality checks on bars and factors, and write a report."""
    option_names = (
        "table",
        "market",
        "all_tables",
        "mode",
        "date",
        "start_date",
        "end_date",
    )
    options = {name: getattr(arguments, name) for name in option_names}
    report = run_quality(store, _get_reports_folder(store, arguments), **options)
    _output_result(report.summary.orderBy("table_name"), arguments)
    return report.failed


def _validate_factors(store: Warehouse, arguments: Arguments) -> None:
    """Compare published adjustment factors with those implied by prices."""
    summary_df = validate_factors(
        store, _get_reports_folder(store, arguments), _get_date_range(arguments)
    )
    _output_result(summary_df.orderBy(F.desc("max_diff_pct")), arguments)


def _report_audit(audit: audits.AuditResult, arguments: Arguments) -> bool:
    _output_result(audit.rows.orderBy(*audit.rows.columns[:2]), arguments)
    return audit.failed


def _audit_daily(store: Warehouse, arguments: Arguments) -> bool:
    """Audit the daily stock bars against the trading calendar."""
    return _report_audit(
        audits.audit_daily_store(store, _get_date_range(arguments)), arguments
    )


def _audit_minute(store: Warehouse, arguments: Arguments) -> bool:
    """Audit every stored date of a minute bar table."""
    audit = audits.audit_minute_store(
        store, [arguments.table], _get_date_range(arguments), arguments.min_rows
    )
    return _report_audit(audit, arguments)


def _audit_files(store: Warehouse, arguments: Arguments) -> bool:
    """Find misnamed partition directories and missing or undersized files in a date-partitioned table."""
    table = table_named(arguments.table)
    if table.partition_by[:1] != (table.date_column,):
        raise ValueError(f"table {table.name} is not stored by date")
    if not store.has(table.name):
        raise TableNotLoaded(table.name)
    return _report_audit(
        audits.audit_files(store.spark, store.location(table.name), table.date_column),
        arguments,
    )


def _audit_redeliveries(store: Warehouse, arguments: Arguments) -> None:
    """List corrections in later deliveries that were not applied because loads keep the first delivery."""
    corrections_df = audits.find_missed_corrections(
        Deliveries(store.spark, arguments.deliveries)
    )
    _output_result(corrections_df.orderBy(*corrections_df.columns[:4]), arguments)


def _query(store: Warehouse, arguments: Arguments) -> None:
    """Query an endpoint, for example: query daily ts_code=000001.SZ start_date=20240101 limit=10."""
    params = dict(pair.partition("=")[::2] for pair in arguments.request)
    pagination = {
        name: int(params[name]) for name in ("limit", "offset") if name in params
    }
    _output_result(
        MarketData(store).query(arguments.endpoint, **params | pagination), arguments
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tapehouse", description="A Spark warehouse for Chinese market data."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the root folder of the stored tables"
    )
    parser.add_argument("--master", help="the Spark master; by default the launcher's")
    parser.add_argument(
        "--reports", help="the folder for reports; by default inside the warehouse"
    )
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=60, help="how many rows to print otherwise"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Command,
        *,
        dates: str | None = None,
        deliveries: bool = False,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if deliveries:
            command.add_argument(
                "--deliveries", required=True, help="the folder of delivered datasets"
            )
        for flag in ("--start-date", "--end-date") if dates else ():
            command.add_argument(flag, required=dates == "required", metavar="YYYYMMDD")
        return command

    command = add_command("sync", _sync, dates="optional", deliveries=True)
    command.add_argument(
        "selection",
        nargs="+",
        help=f"table names, 'all', or the groups {', '.join(GROUPS)}",
    )
    add_command("evening", _run_evening, deliveries=True).add_argument(
        "--date", metavar="YYYYMMDD", help="by default today"
    )
    add_command("backfill", _backfill, dates="required", deliveries=True).add_argument(
        "table", choices=MINUTE_BARS
    )
    add_command("sync-news", _sync_news, deliveries=True)
    add_command("rebuild-news", _rebuild_news).add_argument(
        "--archive", help="by default the warehouse's own"
    )
    add_command("search-news", _search_news).add_argument("keywords", nargs="*")
    add_command("compact", _compact)
    add_command("bucket-prices", _bucket_prices).add_argument(
        "--buckets", type=int, help="fixed by the first run"
    )
    command = add_command("stream", _stream)
    command.add_argument("stream", choices=_STREAMS)
    command.add_argument(
        "--landing", required=True, help="the folder into which deliveries are dropped"
    )
    command.add_argument(
        "--checkpoint", required=True, help="the stream's own checkpoint folder"
    )
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, as in '1 minute'",
    )
    command.add_argument(
        "--max-bytes",
        type=int,
        help="work off a backlog in batches of at most this size",
    )

    add_command("status", _status)
    add_command("pending", _pending, dates="required")
    command = add_command("next-requests", _next_requests)
    command.add_argument("table", choices=_MIRRORS)
    command.add_argument("--end-date", metavar="YYYYMMDD", help="by default today")

    command = add_command("build-universes", _build_universes, dates="optional")
    command.add_argument("--date", metavar="YYYYMMDD", help="build just this day")
    command.add_argument(
        "--rebuild", action="store_true", help="also build the days that are stored"
    )
    add_command("build-panel", _build_panel, dates="optional")
    add_command("resample", _resample, dates="optional")
    add_command("intraday", _intraday, dates="optional")

    command = add_command("quality", _quality, dates="optional")
    command.add_argument("--table")
    command.add_argument("--market")
    command.add_argument("--all", dest="all_tables", action="store_true")
    command.add_argument("--mode", choices=("daily", "full"), default="daily")
    command.add_argument(
        "--date", metavar="YYYYMMDD", help="the day that daily mode checks"
    )
    add_command("validate-factors", _validate_factors, dates="optional")
    add_command("audit-daily", _audit_daily, dates="required")
    command = add_command("audit-minute", _audit_minute, dates="optional")
    command.add_argument("table", choices=MINUTE_BARS)
    command.add_argument(
        "--min-rows",
        type=int,
        default=MIN_MINUTE_ROWS,
        help="warn of days with fewer rows",
    )
    add_command("audit-files", _audit_files).add_argument("table")
    add_command("audit-redeliveries", _audit_redeliveries, deliveries=True)

    command = add_command("query", _query)
    command.add_argument("endpoint")
    command.add_argument("request", nargs="*", metavar="NAME=VALUE")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tapehouse").setLevel(logging.INFO)
    try:
        failed = arguments.run(
            Warehouse(build_session(arguments.master), arguments.warehouse), arguments
        )
    except (ValueError, NotImplementedError, TableNotLoaded) as error:
        print(f"tapehouse: {error}", file=sys.stderr)
        return 2
    return 1 if failed else 0
