"""Market data table definitions.

Column names, start dates and default sort orders match the data vendors' feeds. Scripts written
against those feeds depend on them, including their exact spelling.
"""

from __future__ import annotations

from tapehouse.catalog.table import Load, Period, Table, parse_column_types

STOCK_EXCHANGES = ("SSE", "SZSE")
DEFAULT_EXCHANGE = "SSE"

_INGESTION_COLUMNS = parse_column_types("fetched_at:ts")
_SEQUENCED_INGESTION_COLUMNS = parse_column_types("seq:l fetched_at:ts")

_BAR_COLUMNS = "ts_code trade_date open:d high:d low:d close:d pre_close:d change:d pct_chg:d vol:d amount:d"
_PERIOD_BAR_COLUMNS = """ts_code trade_date freq open:d high:d low:d close:d pre_close:d settle:d pre_settle:d vol:d
    amount:d oi:d oi_chg:d exchange change1:d change2:d"""
_MEMBERSHIP_COLUMNS = "l1_code l1_name l2_code l2_name l3_code l3_name ts_code name in_date out_date is_new"


def _dated_table(
    name: str, group: str, first_date: str, columns: str, **overrides
) -> Table:
    date_column = overrides.get("date_column", "trade_date")
    defaults = {
        "load": Load.DATED,
        "period": Period.TRADING_DAY,
        "order": ("ts_code", "trade_date"),
        "kept": _INGESTION_COLUMNS,
        "code_column": "ts_code",
        "date_column": date_column,
        "partition_by": (date_column,),
    }
    return Table(
        name,
        group,
        columns=parse_column_types(columns),
        first_date=first_date,
        **defaults | overrides,
    )


def _panel_table(
    name: str, group: str, first_date: str, columns: str, **overrides
) -> Table:
    """Define a dated table that expects one row per code and date; ``seq`` breaks ties between duplicate keys."""
    return _dated_table(
        name, group, first_date, columns, kept=_SEQUENCED_INGESTION_COLUMNS, **overrides
    )


def _stock_list_table(
    name: str, first_date: str, columns: str, row_filter: str | None = None
) -> Table:
    """Define a small daily stock list. An empty list is a valid result, distinct from a date that was never loaded."""
    return _dated_table(
        name,
        "stock",
        first_date,
        columns,
        accepts=row_filter,
        records_empty_dates=True,
        counts_codes=True,
    )


def _snapshot_table(name: str, group: str, columns: str, **overrides) -> Table:
    defaults = {"load": Load.SNAPSHOT, "order": ("ts_code",), "has_editions": True}
    return Table(
        name, group, columns=parse_column_types(columns), **defaults | overrides
    )


def _membership_table(name: str) -> Table:
    return _snapshot_table(
        name,
        "stock",
        _MEMBERSHIP_COLUMNS,
        load=Load.PULL,
        order=("ts_code", "l1_code"),
        kept=_SEQUENCED_INGESTION_COLUMNS,
        unique_by=("ts_code", "l3_code", "in_date"),
    )


def _period_bar_table(name: str, period: Period) -> Table:
    optional_columns = ("freq", "oi_chg", "change1", "change2")
    return _panel_table(
        name,
        "futures",
        "19950417",
        _PERIOD_BAR_COLUMNS,
        period=period,
        optional=optional_columns,
    )


def _minute_instrument_table(name: str) -> Table:
    columns = "order_book_id symbol type market status"
    return _snapshot_table(
        name, "minute", columns, order=("order_book_id",), open_schema=True
    )


def _minute_bar_table(name: str) -> Table:
    """Define a minute bar table. Request and trade dates can differ, so partition by both to allow pruning on either."""
    return _dated_table(
        name,
        "minute",
        "19901219",
        """order_book_id datetime:ts open:d close:d high:d low:d limit_up:d limit_down:d total_turnover:d
        volume:d num_trades:d prev_close:d trade_date""",
        load=Load.MINUTE,
        order=("order_book_id", "datetime"),
        optional=("limit_up", "limit_down", "prev_close"),
        kept=parse_column_types("req_date fetched_at:ts"),
        code_column="order_book_id",
        date_column="req_date",
        partition_by=("req_date", "trade_date"),
        counts_codes=True,
        open_schema=True,
    )


STOCK_TABLES = (
    Table(
        "trade_cal",
        "stock",
        Load.CALENDAR,
        parse_column_types("exchange cal_date is_open:b pretrade_date"),
        order=("exchange", "cal_date"),
        kept=parse_column_types("seq:l"),
        date_column="cal_date",
        key_column="exchange",
        partition_by=("exchange",),
        unique_by=("exchange", "cal_date"),
        has_slots=True,
        is_small=True,
    ),
    _snapshot_table(
        "basic",
        "stock",
        """ts_code symbol name area industry fullname enname cnspell market exchange curr_type list_status
        list_date delist_date is_hs act_name act_ent_type""",
        optional=(
            "fullname",
            "enname",
            "cnspell",
            "curr_type",
            "act_name",
            "act_ent_type",
            "order_book_id",
        ),
        kept=parse_column_types("order_book_id"),
    ),
    _panel_table("daily_kline", "stock", "19901219", _BAR_COLUMNS),
    _panel_table("adj_factor", "stock", "19901219", "ts_code trade_date adj_factor:d"),
    _panel_table(
        "daily_basic",
        "stock",
        "19901219",
        """ts_code trade_date close:d turnover_rate:d turnover_rate_f:d volume_ratio:d pe:d pe_ttm:d pb:d ps:d
        ps_ttm:d dv_ratio:d dv_ttm:d total_share:d float_share:d free_share:d total_mv:d circ_mv:d
        limit_status:l""",
        optional=(
            "turnover_rate_f",
            "volume_ratio",
            "pe",
            "ps",
            "ps_ttm",
            "dv_ratio",
            "dv_ttm",
            "free_share",
        ),
    ),
    _stock_list_table("stock_st", "20160101", "ts_code name trade_date type type_name"),
    _stock_list_table(
        "suspend_d",
        "20000104",
        "ts_code trade_date suspend_timing suspend_type",
        "suspend_type = 'S'",
    ),
    _panel_table(
        "stk_limit",
        "stock",
        "20070104",
        "trade_date ts_code pre_close:d up_limit:d down_limit:d",
    ),
    _dated_table(
        "stk_holdertrade",
        "stock",
        "20060101",
        """ts_code ann_date holder_name holder_type in_de change_vol:d change_ratio:d after_share:d
        after_ratio:d avg_price:d total_share:d""",
        period=Period.NATURAL_DAY,
        order=("-ann_date", "ts_code", "holder_name", "change_vol"),
        date_column="ann_date",
        records_empty_dates=True,
        drops_repeats=True,
    ),
    _panel_table(
        "index_daily", "stock", "19901219", _BAR_COLUMNS, period=Period.AS_DELIVERED
    ),
    _dated_table(
        "index_weight",
        "stock",
        "20160101",
        "index_code con_code trade_date weight:d",
        period=Period.AS_DELIVERED,
        order=("index_code", "con_code", "trade_date"),
        key_column="index_code",
        code_column="con_code",
        partition_by=("index_code", "trade_date"),
    ),
    _dated_table(
        "idx_anns",
        "stock",
        "20040101",
        "ann_date title url source type",
        period=Period.AS_DELIVERED,
        order=("-ann_date", "source", "title"),
        date_column="ann_date",
        code_column="source",
    ),
    _dated_table(
        "sw_daily",
        "stock",
        "20000104",
        """ts_code trade_date name open:d high:d low:d close:d change:d pct_change:d vol:d amount:d pe:d pb:d
        float_mv:d total_mv:d""",
    ),
    _snapshot_table(
        "sw_classify",
        "stock",
        "index_code industry_name level parent_code industry_code is_pub src",
        load=Load.PULL,
        order=("industry_code",),
        kept=_INGESTION_COLUMNS,
    ),
    _membership_table("sw_member"),
    _membership_table("ci_member"),
)

ETF_TABLES = (
    _snapshot_table(
        "etf_basic",
        "etf",
        """ts_code csname extname cname index_code index_name setup_date list_date list_status exchange mgr_name
        custod_name mgt_fee:d etf_type""",
        optional=(
            *(
                "extname",
                "cname",
                "index_name",
                "setup_date",
                "custod_name",
                "mgt_fee",
                "etf_type",
            ),
            *("symbol", "name", "delist_date", "order_book_id"),
        ),
        kept=parse_column_types("symbol name delist_date order_book_id"),
    ),
    _snapshot_table(
        "etf_index",
        "etf",
        "ts_code indx_name indx_csname pub_party_name pub_date base_date bp:d adj_circle",
    ),
    _panel_table("fund_daily", "etf", "20050223", _BAR_COLUMNS),
    _panel_table(
        "fund_adj", "etf", "20100101", "ts_code trade_date adj_factor:d discount_rate:d"
    ),
    _dated_table(
        "etf_share_size",
        "etf",
        "20100101",
        "trade_date ts_code etf_name total_share:d total_size:d nav:d close:d exchange",
    ),
    _dated_table(
        "etf_sh_cons",
        "etf",
        "20100101",
        "trade_date ts_code con_code con_name qty:l sub_flag cpr rdr sca exchange",
        order=("ts_code", "trade_date", "con_code"),
    ),
)

FUTURES_TABLES = (
    _snapshot_table(
        "fut_basic",
        "futures",
        """ts_code symbol exchange name fut_code multiplier:d trade_unit per_unit:d quote_unit quote_unit_desc
        d_mode_desc list_date delist_date d_month last_ddate trade_time_desc""",
        optional=(
            *(
                "multiplier",
                "trade_unit",
                "per_unit",
                "quote_unit",
                "quote_unit_desc",
                "d_mode_desc",
            ),
            *("d_month", "last_ddate", "trade_time_desc"),
        ),
    ),
    _panel_table(
        "fut_daily",
        "futures",
        "19950417",
        """ts_code trade_date pre_close:d pre_settle:d open:d high:d low:d close:d settle:d change1:d change2:d
        vol:d amount:d oi:d oi_chg:d delv_settle:d""",
        optional=("change1", "change2", "oi_chg", "delv_settle"),
    ),
    _dated_table(
        "fut_holding",
        "futures",
        "20020101",
        "trade_date symbol broker vol:d vol_chg:d long_hld:d long_chg:d short_hld:d short_chg:d exchange",
        order=("trade_date", "symbol", "broker"),
        code_column="symbol",
    ),
    _dated_table(
        "fut_wsr",
        "futures",
        "20070101",
        """trade_date symbol fut_name warehouse wh_id pre_vol:d vol:d vol_chg:d area year grade brand place pd:d
        is_ct unit exchange""",
        order=("trade_date", "symbol", "warehouse"),
        code_column="symbol",
    ),
    _dated_table(
        "fut_settle",
        "futures",
        "20120101",
        """ts_code trade_date settle:d trading_fee_rate:d trading_fee:d delivery_fee:d b_hedging_margin_rate:d
        s_hedging_margin_rate:d long_margin_rate:d short_margin_rate:d offset_today_fee:d exchange""",
    ),
    _dated_table(
        "fut_mapping", "futures", "19950417", "ts_code trade_date mapping_ts_code"
    ),
    _dated_table(
        "ft_limit",
        "futures",
        "20050101",
        "trade_date ts_code name up_limit:d down_limit:d m_ratio:d cont exchange",
    ),
    _period_bar_table("fut_weekly", Period.WEEK_END),
    _period_bar_table("fut_monthly", Period.MONTH_END),
    _dated_table(
        "fut_index_daily",
        "futures",
        "20060101",
        "ts_code trade_date close:d open:d high:d low:d pre_close:d change:d pct_chg:d vol:d amount:d",
    ),
    _dated_table(
        "fut_weekly_detail",
        "futures",
        "20151201",
        """exchange prd name vol:d vol_yoy:d amount:d amout_yoy:d cumvol:d cumvol_yoy:d cumamt:d cumamt_yoy:d
        open_interest:d interest_wow:d mc_close:d close_wow:d week week_date""",
        period=Period.ISO_WEEK,
        order=("week_date", "exchange", "prd"),
        kept=parse_column_types("monday fetched_at:ts"),
        date_column="monday",
        code_column="prd",
    ),
)

OPTION_TABLES = (
    _snapshot_table(
        "opt_basic",
        "options",
        """ts_code symbol exchange name per_unit:d opt_code opt_type call_put exercise_type exercise_price:d
        s_month maturity_date list_price:d list_date delist_date last_edate last_ddate quote_unit min_price_chg""",
        optional=(
            *(
                "per_unit",
                "opt_type",
                "exercise_type",
                "s_month",
                "maturity_date",
                "list_price",
            ),
            *("last_edate", "last_ddate", "quote_unit", "min_price_chg"),
        ),
    ),
    _panel_table(
        "opt_daily",
        "options",
        "20150209",
        "ts_code trade_date exchange pre_settle:d pre_close:d open:d high:d low:d close:d settle:d vol:d amount:d oi:d",
    ),
)

MINUTE_TABLES = (
    _minute_instrument_table("stock_instruments"),
    _minute_instrument_table("etf_instruments"),
    _minute_bar_table("stock_minute"),
    _minute_bar_table("etf_minute"),
)
