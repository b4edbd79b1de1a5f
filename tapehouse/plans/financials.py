"""Plans that validate financial responses, load them into the mirror tables and query statements."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.catalog import table_named
from tapehouse.catalog.financial import FINANCIAL_TABLES
from tapehouse.functions.dates import format_day
from tapehouse.jobs.financials import (
    conform_records,
    read_current_records,
    load_mirror,
    plan_next_requests,
)
from tapehouse.operators import financials
from tapehouse.operators.arrivals import union_shards
from tapehouse.plans.setting import (
    RUN_DATE,
    rename_table_name_to_feed,
    create_loaded_warehouse,
    create_warehouse,
    create_market_data,
)
from tapehouse.session import create_literal_df, run_concurrently, new_scratch_path
from tapehouse.sources import AsLoaded, Deliveries, Warehouse
from tapehouse.sources.ledger import Ledger

_FEEDS = ("income", "balancesheet", "dividend")
_FILING_COLUMNS = ("ann_date", "end_date", "report_type", "update_flag")
_EARNINGS_COLUMNS = ("ts_code", *_FILING_COLUMNS, "revenue", "n_income")
_EXTRA_COLUMNS = ("rd_exp", "ebit", "ebitda", "carbon_cost")


def validate_financial_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each response's validation result, total record count and count within its request window."""
    responses = Deliveries(spark, folder).dataset("fin_responses")
    uses_end_date = F.col("feed").isin(
        [table.name for table in FINANCIAL_TABLES if table.date_column == "end_date"]
    )
    validated_dfs = [
        financials.validate_window(responses.where(uses_end_date), "end_date"),
        financials.validate_window(responses.where(~uses_end_date), "ann_date"),
    ]
    return union_shards(validated_dfs).select(
        "seq", "feed", "ts_code", "verdict", "n_records", "n_kept"
    )


def sync_financial_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Load all responses and return the stored income statements, balance sheets and dividends."""
    records = rename_table_name_to_feed(
        create_loaded_warehouse(spark, folder, _FEEDS).stack(_FEEDS)
    )
    value_columns = (
        "revenue",
        "n_income",
        "total_assets",
        "total_liab",
        "cash_div_tax",
        "div_proc",
    )
    return records.select(
        "feed", "ts_code", "response_seq", *_FILING_COLUMNS, *value_columns
    )


def _refresh_nightly(store: Warehouse, deliveries: Deliveries, name: str) -> DataFrame:
    """Load a feed's responses in nightly batches with strict parsing and return the changes per run and stock."""
    run_dates = (
        deliveries.feed(name).select(format_day("fetched_at")).distinct().collect()
    )
    runs = []
    strict_columns = _EXTRA_COLUMNS if name == "income" else ()
    store.create(name)
    for (run_date,) in sorted(run_dates):
        runs.append((run_date, name, Ledger(store).cursor(name).next_load_id))
        load_mirror(
            store,
            table_named(name),
            deliveries.as_of(run_date).feed(name),
            strict_columns,
        )
    runs_df = create_literal_df(
        store.spark, runs, "run_date string, feed string, load_id string"
    )
    return runs_df.join(store.scan("mirror_changes", keys=[name]), "load_id").drop(
        "load_id", "table_name"
    )


def refresh_financial_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes per nightly run and stock.

    A response with an invalid number in an extra numeric column is rejected, leaving the existing data in place.
    """
    refresh_feed = partial(
        _refresh_nightly, create_warehouse(spark), Deliveries(spark, folder)
    )
    return union_shards(run_concurrently(spark, refresh_feed, _FEEDS))


def financial_column_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Run all nightly refreshes and return each source column's non-null coverage per reporting period."""
    store = create_warehouse(spark)
    run_concurrently(
        spark, partial(_refresh_nightly, store, Deliveries(spark, folder)), _FEEDS
    )
    populated_by_feed = {
        name: financials.get_populated_columns(
            read_current_records(store, name), store.extra_names(name)
        )
        for name in _FEEDS
    }
    return financials.compute_column_coverage(
        union_shards(populated_by_feed, tag="feed")
    )


def financial_refresh_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored cursor and next request window for each stock whose mirrored data is stale."""
    store = create_loaded_warehouse(spark, folder, ["basic", *_FEEDS])
    return union_shards(
        {name: plan_next_requests(store, name, RUN_DATE) for name in _FEEDS}, tag="feed"
    )


def conform_financial_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Conform income records to the declared schema.

    Extra numeric columns are parsed strictly; unknown columns remain strings.
    """
    responses = Deliveries(spark, folder).feed("income")
    reports_folder = new_scratch_path(spark, "reports")
    records = conform_records(
        responses, table_named("income"), _EXTRA_COLUMNS, reports_folder
    )
    return records.select(
        "response_seq", "record_no", "ts_code", "end_date", "revenue", *_EXTRA_COLUMNS
    )


def refused_financial_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the income responses rejected by strict numeric parsing, with the invalid column and raw value."""
    return financials.find_numeric_rejections(
        Deliveries(spark, folder).feed("income"), table_named("income"), _EXTRA_COLUMNS
    )


def query_financial_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Query recent income statements, mid-2024 balance sheets and two years of dividends for all stocks."""
    market_data = create_market_data(spark, folder)
    fields = [
        "ts_code",
        *_FILING_COLUMNS,
        "revenue",
        "n_income",
        "total_assets",
        "cash_div_tax",
    ]
    results_by_feed = {
        "income": market_data.income(
            start_date="20240101", end_date=RUN_DATE, report_type="1,4", fields=fields
        ),
        "balancesheet": market_data.balancesheet(period="20240630", fields=fields),
        "dividend": market_data.dividend(
            start_date="20230101", end_date="20241231", fields=fields
        ),
    }
    return union_shards(results_by_feed, tag="feed")


def financials_asof_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build a point-in-time panel with the latest income statement already published for each stock and day."""
    deliveries = Deliveries(spark, folder)
    income = AsLoaded(deliveries).statements("income", *_EARNINGS_COLUMNS)
    return financials.attach_latest_statements(deliveries.read("daily_basic"), income)


def financials_trailing_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock's single-quarter and trailing-twelve-month revenue and net income, plus return on equity."""
    mirror = AsLoaded(Deliveries(spark, folder))
    balance_sheets = mirror.statements(
        "balancesheet", "ts_code", *_FILING_COLUMNS, "total_assets", "total_liab"
    )
    return financials.compute_ttm_metrics(
        mirror.statements("income", *_EARNINGS_COLUMNS), balance_sheets
    )
