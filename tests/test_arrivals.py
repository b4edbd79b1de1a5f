from __future__ import annotations

from datetime import date

import pytest

from tapehouse import MissingColumns
from tapehouse.catalog import table_named
from tapehouse.catalog.table import parse_column_types
from tapehouse.operators.arrivals import (
    keep_first_arrivals,
    keep_first_deliveries,
    keep_latest,
    outer_join_first_arrivals,
    union_shards,
)
from tapehouse.operators.conform import cast_columns, conform
from tapehouse.session import create_literal_df
from tests.builders import (
    DEFAULT_FETCHED_AT,
    NEXT_DAY_FETCHED_AT,
    NAN,
    make_bar,
    make_df,
    collect_rows,
    collect_sorted,
    make_table_df,
)


def test_conform_reports_all_missing_columns():
    with pytest.raises(MissingColumns) as exc_info:
        conform(
            make_table_df("daily_kline", [make_bar("A", "20240102")]).drop(
                "vol", "low"
            ),
            table_named("daily_kline"),
        )
    assert exc_info.value.columns == ["low", "vol"]


def test_conform_fills_optional_columns_and_drops_unknown_columns():
    df = (
        make_table_df("fut_daily", [make_bar("A", "20240102", NAN)])
        .drop("oi_chg")
        .selectExpr("*", "1 AS stranger")
    )
    conformed_df = conform(df, table_named("fut_daily"))
    assert dict(conformed_df.dtypes) == table_named("fut_daily").stored_columns
    assert collect_rows(conformed_df, "close", "oi_chg") == [(None, None)]


def test_cast_columns_converts_dates_flags_and_integers(spark):
    df = create_literal_df(
        spark,
        [(date(2024, 1, 2), flag, 3) for flag in ("1", "0", "yes")],
        "d date, f string, n int",
    )
    converted_rows = collect_rows(cast_columns(df, parse_column_types("d f:b n:d")))
    assert converted_rows == [
        ("20240102", True, 3.0),
        ("20240102", False, 3.0),
        ("20240102", None, 3.0),
    ]


def test_keeps_all_rows_of_first_delivery_and_ignores_redeliveries():
    df = make_df(
        "day code fetched_at:ts",
        [
            *[("1", "A", DEFAULT_FETCHED_AT)] * 2,
            ("1", "B", NEXT_DAY_FETCHED_AT),
            ("2", None, NEXT_DAY_FETCHED_AT),
        ],
    )
    assert collect_sorted(keep_first_deliveries(df, ["day"]), "day", "code") == [
        ("1", "A"),
        ("1", "A"),
        ("2", None),
    ]


def test_keeps_first_arrival_even_when_value_is_null():
    df = make_df(
        "seq:l ts_code trade_date x:d",
        [(2, "A", "1", 5), (1, "A", "1", None), (3, None, "1", 7)],
    )
    assert collect_sorted(keep_first_arrivals(df, "x")) == [("A", "1", None)]


def test_keep_latest_returns_entire_row_and_treats_null_keys_as_equal():
    df = make_df("seq:l key x", [(1, None, "old"), (2, None, None), (3, "A", "only")])
    assert collect_sorted(keep_latest(df, ["key"])) == [
        (2, None, None),
        (3, "A", "only"),
    ]


def test_outer_join_first_arrivals_keeps_unmatched_keys():
    left_df = make_df(
        "seq:l ts_code trade_date x:d", [(2, "A", "1", 2), (1, "A", "1", 1)]
    )
    right_df = make_df("ts_code trade_date y:d", [("A", "1", 3), ("B", "1", 4)])
    joined_df = outer_join_first_arrivals(
        {"left": (left_df, ["x"]), "right": (right_df, ["y"])}
    )
    assert collect_sorted(joined_df, "ts_code", "n_left", "x", "n_right", "y") == [
        ("A", 2, 1, 1, 3),
        ("B", 0, None, 1, 4),
    ]


def test_union_shards_matches_columns_by_name_and_keeps_duplicates():
    shards = {
        "SHFE": make_df("a b", [("1", "2"), ("1", "2")]),
        "DCE": make_df("b", [("3",)]),
    }
    assert collect_sorted(union_shards(shards, tag="venue")) == [
        ("DCE", None, "3"),
        ("SHFE", "1", "2"),
        ("SHFE", "1", "2"),
    ]
