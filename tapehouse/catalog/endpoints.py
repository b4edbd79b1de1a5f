"""Read endpoint definitions and the arguments each accepts.

Endpoint and argument names match the data vendors' APIs for compatibility with existing scripts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Endpoint:
    """Mapping from request arguments to table filters.

    Attributes:
        members: ``IN`` filter arguments, each accepting a list, a comma-separated string or a DataFrame of values.
        equals: Equality filter arguments, each accepting a single value.
        columns: Argument-to-column mapping for arguments named differently from the column they filter.
        defaults: Default filter values, used when the caller omits the argument.
        ignored: Arguments that are accepted but have no effect.
        range_column: The column filtered by ``start_date`` and ``end_date``, or ``None`` if they are unsupported.
        takes_single_date: Whether an argument with the same name as ``range_column`` selects a single date.
        needs_date: Whether a date filter is required, to prevent full table scans.
    """

    table: str
    members: tuple[str, ...] = ()
    equals: tuple[str, ...] = ()
    columns: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    ignored: tuple[str, ...] = ()
    range_column: str | None = None
    takes_single_date: bool = True
    needs_date: bool = False


def _dated_endpoint(table: str, *equality_args: str, **options) -> Endpoint:
    defaults = {
        "members": ("ts_code",),
        "range_column": "trade_date",
        "needs_date": True,
    }
    return Endpoint(table, equals=equality_args, **defaults | options)


def _master_data_endpoint(table: str, *equality_args: str, **options) -> Endpoint:
    return Endpoint(table, ("ts_code",), equality_args, **options)


_INDUSTRY_FILTERS = ("l1_code", "l2_code", "l3_code", "is_new")
_ETF_FILTERS = ("index_code", "list_date", "list_status", "exchange", "mgr", "mgr_name")

ENDPOINTS = {
    "trade_cal": Endpoint(
        "trade_cal",
        equals=("exchange", "is_open"),
        defaults={"exchange": "SSE"},
        range_column="cal_date",
        takes_single_date=False,
    ),
    "stock_basic": Endpoint(
        "basic",
        equals=("ts_code", "name", "market", "list_status", "exchange", "is_hs"),
        defaults={"list_status": "L"},
    ),
    "daily": _dated_endpoint("daily_kline"),
    "adj_factor": _dated_endpoint("adj_factor"),
    "daily_basic": _dated_endpoint("daily_basic"),
    "stock_st": _dated_endpoint("stock_st"),
    "suspend_d": _dated_endpoint("suspend_d"),
    "stk_limit": _dated_endpoint("stk_limit"),
    "stk_holdertrade": _dated_endpoint(
        "stk_holdertrade",
        "holder_type",
        "trade_type",
        columns={"trade_type": "in_de"},
        range_column="ann_date",
    ),
    "universe": _dated_endpoint("universe", "universe", needs_date=False),
    "index_daily": _dated_endpoint("index_daily"),
    "index_weight": _dated_endpoint(
        "index_weight", "index_code", members=(), needs_date=False
    ),
    "sw_daily": _dated_endpoint("sw_daily"),
    "idx_anns": _dated_endpoint(
        "idx_anns",
        "src",
        members=(),
        columns={"src": "source"},
        range_column="ann_date",
    ),
    "index_classify": Endpoint(
        "sw_classify", equals=("index_code", "level", "src", "parent_code")
    ),
    "index_member_all": _master_data_endpoint("sw_member", *_INDUSTRY_FILTERS),
    "ci_index_member": _master_data_endpoint("ci_member", *_INDUSTRY_FILTERS),
    "etf_basic": _master_data_endpoint(
        "etf_basic", *_ETF_FILTERS, columns={"mgr": "mgr_name"}
    ),
    "etf_index": _master_data_endpoint("etf_index", "pub_date", "base_date"),
    "fund_daily": _dated_endpoint("fund_daily"),
    "fund_adj": _dated_endpoint("fund_adj"),
    "etf_share_size": _dated_endpoint("etf_share_size", "exchange"),
    "etf_sh_cons": _dated_endpoint("etf_sh_cons", "con_code"),
    "fut_basic": _master_data_endpoint(
        "fut_basic", "exchange", "fut_code", ignored=("fut_type",)
    ),
    "fut_daily": _dated_endpoint("fut_daily"),
    "fut_holding": _dated_endpoint("fut_holding", "symbol", "exchange", members=()),
    "fut_wsr": _dated_endpoint("fut_wsr", "symbol", "exchange", members=()),
    "fut_settle": _dated_endpoint("fut_settle", "exchange"),
    "fut_mapping": _dated_endpoint("fut_mapping"),
    "ft_limit": _dated_endpoint("ft_limit", "exchange"),
    "fut_weekly": _dated_endpoint("fut_weekly", "exchange"),
    "fut_monthly": _dated_endpoint("fut_monthly", "exchange"),
    "fut_index_daily": _dated_endpoint("fut_index_daily"),
    "fut_weekly_detail": _dated_endpoint(
        "fut_weekly_detail",
        "exchange",
        "prd",
        members=(),
        range_column="week_date",
        takes_single_date=False,
    ),
    "opt_basic": _master_data_endpoint(
        "opt_basic", "exchange", "opt_code", "call_put", "name", "list_date"
    ),
    "opt_daily": _dated_endpoint("opt_daily", "exchange"),
}

# Industry endpoints can also be queried by table name.
ALIASES = {
    "sw_classify": "index_classify",
    "sw_member": "index_member_all",
    "ci_member": "ci_index_member",
}
