from __future__ import annotations

import pytest

from tapehouse import MarketData, TableNotLoaded, Warehouse, build_universes, sync
from tapehouse.functions.dates import shift_day
from tapehouse.jobs.universes import build_research_panel, read_pool_inputs
from tapehouse.operators.indices import get_index_members_asof
from tapehouse.operators.universe import (
    FLAGS,
    POOLS,
    compute_trailing_liquidity,
    build_universe_detail,
)
from tests.builders import (
    NEXT_DAY_FETCHED_AT,
    make_bar,
    make_calendar_rows,
    get_data_file_mtimes,
    deliveries,
    make_factor,
    make_df,
    collect_sorted,
    make_table_df,
    weekdays,
)

DAYS = weekdays("20240101", "20240131")
LAST_DAY = DAYS[-1]


def make_ts_code(stock_id):
    return f"{stock_id:06d}.SZ"


def market(n_stocks=20):
    """Build input tables of eligible, liquid stocks, each with a market value equal to its numeric ID."""
    stock_ids = range(1, n_stocks + 1)
    stock_days = [
        ({"ts_code": make_ts_code(stock_id), "trade_date": day}, stock_id)
        for stock_id in stock_ids
        for day in DAYS
    ]
    return {
        "trade_cal": make_calendar_rows("20240101", "20240229"),
        "basic": [
            {"ts_code": make_ts_code(stock_id), "list_date": "20200101"}
            for stock_id in stock_ids
        ],
        "daily_kline": [
            make_bar(*key.values(), amount=15_000) for key, _ in stock_days
        ],
        "daily_basic": [{**key, "total_mv": stock_id} for key, stock_id in stock_days],
        "stk_limit": [
            {**key, "up_limit": 11, "down_limit": 9} for key, _ in stock_days
        ],
        "stock_st": [],
        "suspend_d": [],
        "index_weight": [
            {
                "index_code": "399300.SZ",
                "con_code": make_ts_code(n),
                "trade_date": "20231229",
            }
            for n in (1, 9, 9)
        ],
    }


def update_last_day_rows(tables, table_name, stock_id, **updates):
    for row in tables[table_name]:
        if (
            row["ts_code"] == make_ts_code(stock_id)
            and row.get("trade_date", LAST_DAY) == LAST_DAY
        ):
            row.update(updates)


def members(store, pool, day=LAST_DAY):
    return [
        int(ts_code[:6])
        for ts_code in collect_sorted(
            MarketData(store).universe(pool, trade_date=day), "ts_code"
        )
    ]


def test_each_eligibility_rule_flags_only_affected_stocks():
    tables = market(50)
    tables["stock_st"] = [{"ts_code": make_ts_code(3), "trade_date": LAST_DAY}] * 2
    tables["suspend_d"] = [
        {"ts_code": make_ts_code(n), "trade_date": LAST_DAY, "suspend_type": t}
        for n, t in ((4, "S"), (5, "R"))
    ]
    update_last_day_rows(tables, "stk_limit", 6, up_limit=10.005)
    update_last_day_rows(tables, "stk_limit", 7, down_limit=10, up_limit=None)
    update_last_day_rows(tables, "daily_kline", 8, amount=None)
    update_last_day_rows(tables, "basic", 9, symbol="200009")
    update_last_day_rows(tables, "basic", 10, market="cdr")
    update_last_day_rows(tables, "basic", 11, delist_date=LAST_DAY)
    update_last_day_rows(tables, "basic", 12, list_date=shift_day(LAST_DAY, -182))
    update_last_day_rows(
        tables, "basic", 13, list_date=shift_day(LAST_DAY, -183), delist_date="20191340"
    )
    update_last_day_rows(tables, "basic", 14, list_date="")
    tables["basic"].append({"ts_code": make_ts_code(51), "list_date": "20200101"})

    detail = build_universe_detail(
        read_pool_inputs(deliveries(**tables)), make_df("trade_date", [(LAST_DAY,)])
    )
    flags = {int(row.ts_code[:6]): row for row in detail.collect()}
    flag_diffs = {
        n: [flag for flag in FLAGS if row[flag] is not flags[50][flag]]
        for n, row in flags.items()
    }
    assert {stock_id: names for stock_id, names in flag_diffs.items() if names} == {
        1: ["passes_research_mv", "passes_trade_mv"],
        2: ["passes_trade_mv"],
        3: ["is_st"],
        4: ["is_suspended"],
        6: ["locked_up"],
        7: ["locked_down"],
        8: ["is_liquid"],
        9: ["is_common"],
        10: ["is_common"],
        11: ["is_listed"],
        12: ["is_old_enough"],
        14: ["is_listed", "is_old_enough"],
        51: ["is_liquid", "passes_research_mv", "passes_trade_mv"],
    }


def test_liquidity_carries_forward_during_suspension_until_oldest_bar_exceeds_lookback():
    bars = make_table_df(
        "daily_kline", [make_bar("A", day, amount=10_000) for day in DAYS[:20]]
    )
    as_of_dates = [DAYS[18], DAYS[19], shift_day(DAYS[0], 90), shift_day(DAYS[0], 91)]
    liquidity = compute_trailing_liquidity(
        bars, make_df("trade_date", [(day,) for day in as_of_dates])
    )
    assert collect_sorted(liquidity) == [
        ("A", day, 10_000, DAYS[0], True) for day in as_of_dates[1:3]
    ]


def test_index_snapshot_fully_replaces_previous_snapshot():
    snapshots = [
        ("X", "A", "2", 1),
        ("X", "B", "2", 1),
        ("X", "B", "4", 2),
        ("X", "B", "4", 3),
        ("X", None, "6", 1),
    ]
    weights = make_df("index_code con_code trade_date weight:d", snapshots)
    constituents = get_index_members_asof(
        weights, make_df("trade_date", [("1",), ("2",), ("5",), ("7",)])
    )
    assert collect_sorted(constituents, "trade_date", "con_code", "weight") == [
        ("2", "A", 1),
        ("2", "B", 1),
        ("5", "B", 3),
    ]


def test_pools_are_nested_and_empty_rebuild_removes_stale_members(store):
    tables = market()
    report = build_universes(store, deliveries(**tables), date=LAST_DAY)
    assert dict(collect_sorted(report.counts, "universe", "n_members")) == dict(
        zip(POOLS, [20, 19, 3, 1, 0, 0], strict=True)
    )
    assert members(store, "univ_trade_smallcap") == [2, 3, 4]
    assert members(store, "univ_trade_hs300") == [9]

    tables["stock_st"] = [{"ts_code": make_ts_code(9), "trade_date": LAST_DAY}]
    build_universes(store, deliveries(**tables), date=LAST_DAY)
    assert members(store, "univ_trade_hs300") == []


def test_incremental_builds_from_warehouse_match_full_build(store, tmp_path):
    tables = market()
    tables["stk_limit"] = [
        row
        for row in tables["stk_limit"]
        if row["trade_date"] not in (DAYS[-3], LAST_DAY)
    ]
    sync(store, deliveries(**tables), start_date="20231201", end_date=LAST_DAY)

    first_run = build_universes(store, start_date=DAYS[-5], end_date=DAYS[-4])
    initial_mtimes = get_data_file_mtimes(store.location("universe"))
    resumed_run = build_universes(store)
    assert resumed_run.end_date == DAYS[-2]
    assert collect_sorted(resumed_run.days) == [
        (DAYS[-3], "lacks_input", ["stk_limit"]),
        (DAYS[-2], "built", []),
    ]
    assert (
        initial_mtimes.items()
        < get_data_file_mtimes(store.location("universe")).items()
    )

    # The first date has too few bars for any stock to qualify, but still counts as built.
    assert collect_sorted(
        first_run.counts.where(first_run.counts.trade_date == DAYS[-5]), "n_members"
    ) == [0] * len(POOLS)
    rerun = build_universes(store, start_date=DAYS[-5])
    assert collect_sorted(rerun.days.where("action = 'skipped'"), "trade_date") == [
        DAYS[-5],
        DAYS[-4],
        DAYS[-2],
    ]

    full_build_store = Warehouse(store.spark, tmp_path / "whole")
    build_universes(full_build_store, store, start_date=DAYS[-5])
    assert collect_sorted(store.read("universe")) == collect_sorted(
        full_build_store.read("universe")
    )


def test_research_panel_has_nulls_for_missing_values(store):
    sw_membership = {
        "ts_code": make_ts_code(1),
        "l1_code": "banks",
        "l3_code": "x",
        "in_date": LAST_DAY,
    }
    extra_tables = {
        "adj_factor": [make_factor(make_ts_code(1), LAST_DAY, 1.5)],
        "sw_member": [sw_membership],
    }
    build_research_panel(store, deliveries(**market(1), **extra_tables))
    panel = collect_sorted(
        store.read("research_panel"), "trade_date", "adj_close", "l1_code"
    )
    assert panel == [(day, None, None) for day in DAYS[19:-1]] + [
        (LAST_DAY, 15, "banks")
    ]


def test_pools_built_from_warehouse_ignore_redeliveries(store):
    tables = market()
    redelivery = {"trade_date": LAST_DAY, "fetched_at": NEXT_DAY_FETCHED_AT}
    tables["stock_st"] = [
        {"ts_code": make_ts_code(3), "trade_date": LAST_DAY},
        {"ts_code": make_ts_code(4), **redelivery},
    ]
    tables["index_weight"].append(
        tables["index_weight"][0]
        | {"con_code": make_ts_code(5), "fetched_at": NEXT_DAY_FETCHED_AT}
    )
    tables["basic"].append({"ts_code": make_ts_code(21), "list_date": "20200101"})
    tables["daily_basic"].append(
        {"ts_code": make_ts_code(21), "total_mv": 0.5, **redelivery}
    )
    sync(store, deliveries(**tables), start_date="20231201", end_date=LAST_DAY)

    assert build_universes(store).end_date == LAST_DAY
    assert members(store, "univ_research_base") == [1, 2, *range(4, 21)]
    assert members(store, "univ_trade_smallcap") == [2, 4, 5]
    assert members(store, "univ_trade_hs300") == [9]
    assert build_universes(store).days.isEmpty()
    with pytest.raises(ValueError, match="after"):
        build_universes(store, start_date=shift_day(LAST_DAY, 1))


def test_build_raises_when_inputs_have_no_common_date(store):
    with pytest.raises(ValueError, match="no date is loaded in all"):
        build_universes(store, deliveries(**market(1) | {"stk_limit": []}))


@pytest.mark.parametrize("absent", ["trade_cal", "basic", "daily_basic"])
def test_build_raises_when_input_table_is_missing(store, absent):
    tables = {name: rows for name, rows in market(1).items() if name != absent}
    with pytest.raises(TableNotLoaded, match=absent):
        build_universes(store, deliveries(**tables))


@pytest.mark.parametrize(
    "request_",
    [
        {"date": LAST_DAY, "start_date": LAST_DAY},
        {"start_date": LAST_DAY, "end_date": DAYS[0]},
        {"pools": ["other"]},
    ],
)
def test_build_rejects_invalid_arguments(store, request_):
    with pytest.raises(ValueError):
        build_universes(store, **request_)
