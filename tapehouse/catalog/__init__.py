"""Catalog of all warehouse tables, organized by name and market group."""

from __future__ import annotations

from collections.abc import Iterable

from tapehouse.catalog.derived import NEWS_TABLES, PROGRESS_TABLES, RESEARCH_TABLES
from tapehouse.catalog.financial import FINANCIAL_TABLES, MIRROR_LOGS
from tapehouse.catalog.market import (
    ETF_TABLES,
    FUTURES_TABLES,
    MINUTE_TABLES,
    OPTION_TABLES,
    STOCK_TABLES,
)
from tapehouse.catalog.table import Load, Period, Table

DELIVERED_TABLES = (
    *STOCK_TABLES,
    *ETF_TABLES,
    *FUTURES_TABLES,
    *OPTION_TABLES,
    *MINUTE_TABLES,
    *FINANCIAL_TABLES,
)
_DERIVED_TABLES = (*RESEARCH_TABLES, *NEWS_TABLES, *MIRROR_LOGS, *PROGRESS_TABLES)
TABLES = {table.name: table for table in (*DELIVERED_TABLES, *_DERIVED_TABLES)}
GROUPS = tuple(dict.fromkeys(table.group for table in DELIVERED_TABLES))

MASTERS = ("basic", "etf_basic", "fut_basic", "opt_basic")
MINUTE_INSTRUMENTS = ("stock_instruments", "etf_instruments")
MINUTE_BARS = ("stock_minute", "etf_minute")
DAILY_BARS = ("daily_kline", "index_daily", "fund_daily", "fut_daily", "opt_daily")
MEMBERSHIPS = ("sw_member", "ci_member")


def table_named(name: str) -> Table:
    """Return the table definition for ``name``, raising ``ValueError`` if it is unknown."""
    if name not in TABLES:
        raise ValueError(f"unknown table: {name}")
    return TABLES[name]


def tables_named(names: Iterable[str]) -> list[Table]:
    """Return the table definitions for the given names."""
    return [table_named(name) for name in names]


__all__ = [
    "DAILY_BARS",
    "DELIVERED_TABLES",
    "GROUPS",
    "MASTERS",
    "MEMBERSHIPS",
    "MINUTE_BARS",
    "MINUTE_INSTRUMENTS",
    "TABLES",
    "Load",
    "Period",
    "Table",
    "table_named",
    "tables_named",
]
