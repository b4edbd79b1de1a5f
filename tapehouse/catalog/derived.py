"""Derived tables written by warehouse jobs: stock universes, news and load progress."""

from __future__ import annotations

from tapehouse.catalog.table import Load, Table, parse_column_types


def _derived_table(name: str, columns: str, **options) -> Table:
    return Table(name, "derived", Load.DERIVED, parse_column_types(columns), **options)


def _progress_table(
    name: str, columns: str, *extra_partition_keys: str, **options
) -> Table:
    """Define a progress table partitioned by ``table_name``, so loads of different tables never write the same file."""
    partition_by = ("table_name", *extra_partition_keys)
    return _derived_table(
        name,
        f"table_name {columns}",
        key_column="table_name",
        partition_by=partition_by,
        **options,
    )


RESEARCH_TABLES = (
    _derived_table(
        "universe",
        "trade_date universe ts_code",
        order=("universe", "ts_code", "trade_date"),
        date_column="trade_date",
        key_column="universe",
        code_column="ts_code",
        partition_by=("universe", "trade_date"),
        first_date="20160101",
        marker_column="ts_code",
    ),
    _derived_table(
        "research_panel",
        "trade_date ts_code adj_close:d total_mv:d pb:d l1_code",
        date_column="trade_date",
        code_column="ts_code",
        partition_by=("trade_date",),
        marker_column="ts_code",
    ),
    _derived_table(
        "minute_sums",
        "feed order_book_id trade_date n_bars:l volume:d total_turnover:d num_trades:d",
        kept=parse_column_types("req_date fetched_at:ts batch_id"),
        date_column="req_date",
        key_column="feed",
        code_column="order_book_id",
        partition_by=("feed", "req_date"),
    ),
    _derived_table(
        "resampled_bars",
        "feed order_book_id minutes:l bar_end:ts n_bars:l open:d high:d low:d close:d volume:d total_turnover:d",
        kept=parse_column_types("trade_date"),
        date_column="trade_date",
        key_column="feed",
        code_column="order_book_id",
        partition_by=("feed", "minutes", "trade_date"),
    ),
    _derived_table(
        "intraday_factors",
        """feed order_book_id trade_date n_bars:l vwap:d realized_vol:d downside_share:d max_drawdown:d
        late_volume_share:d premium:d""",
        date_column="trade_date",
        key_column="feed",
        code_column="order_book_id",
        partition_by=("feed", "trade_date"),
    ),
    _derived_table(
        "return_jumps",
        "table_name ts_code trade_date prev_trade_date adj_close:d prev_adj_close:d adjusted_return:d",
        kept=parse_column_types("load_id"),
        date_column="trade_date",
        partition_by=("load_id",),
    ),
)

NEWS_TABLES = (
    _derived_table(
        "news_items",
        "news_id api src pub_time title content channels content_hash first_seen_at:ts last_seen_at:ts",
        kept=parse_column_types("pub_day first_seq:l last_seq:l"),
        date_column="pub_day",
        key_column="api",
        code_column="src",
        partition_by=("api", "pub_day"),
        log_of="news_items",
    ),
    _derived_table(
        "news_revisions",
        "seq:l news_id content content_hash replaced_at:ts",
        log_of="news_items",
    ),
    _derived_table(
        "title_postings",
        "trigram news_id api pub_time position:l",
        order=("trigram", "pub_time"),
        key_column="trigram",
        code_column="trigram",
        partition_by=("bucket",),
        buckets=32,
        log_of="news_items",
    ),
    _derived_table(
        "news_fetches",
        "api src day run_id:l fetch_id:l win_start win_end n_rows:l saturated:b error fetched_at:ts last_seq:l",
        log_of="news_items",
    ),
    _derived_table(
        "news_days",
        "api src day n_runs:l failed_windows:l saturated_windows:l done:b n_rows:l",
        date_column="day",
        partition_by=("day",),
    ),
)

PROGRESS_TABLES = (
    _progress_table(
        "cursors", "key last_date last_seq:l", is_small=True, has_slots=True
    ),
    _progress_table(
        "manifest",
        "key date status n_rows:l n_codes:l n_bytes:l error load_id fetched_at:ts",
        is_small=True,
        has_slots=True,
    ),
    _progress_table(
        "rejected_responses",
        "seq:l ts_code win_start win_end verdict error load_id",
        "load_id",
    ),
    _progress_table(
        "unreadable_numbers", "seq:l ts_code column text load_id", "load_id"
    ),
    _progress_table(
        "mirror_changes",
        "ts_code n_accepted:l n_rejected:l n_unreadable:l n_removed:l n_added:l n_stored:l last_date load_id",
        "load_id",
    ),
    _derived_table(
        "load_checks", "load_id tables error", partition_by=("load_id",), is_small=True
    ),
    _progress_table(
        "load_findings",
        "trade_date rule severity n_bad:l message sample",
        "trade_date",
        kept=parse_column_types("load_id"),
        date_column="trade_date",
        marker_column="rule",
    ),
)
