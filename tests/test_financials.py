from __future__ import annotations

import random
import shutil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from tapehouse import Deliveries, MarketData, Warehouse, sync
from tapehouse.catalog import table_named
from tapehouse.functions.dates import shift_day
from tapehouse.jobs.financials import (
    compact_mirror,
    load_mirror,
    plan_next_requests,
    stock_cursors,
)
from tapehouse.jobs.report import LoadReport
from tapehouse.operators import financials
from tapehouse.operators.stock_cursors import advance_stock_cursors, compose_steps
from tapehouse.session import create_literal_df
from tapehouse.sources import AsLoaded
from tests.builders import (
    get_data_file_mtimes,
    deliveries,
    crash_on_commit,
    make_df,
    collect_sorted,
    capture_read_paths,
    crash_before_write,
)

STOCK, OTHER = "000001.SZ", "600000.SH"
INCOME = table_named("income")
RESPONSES_SCHEMA = """seq bigint, ts_code string, win_start string, win_end string, error string,
    records array<struct<ts_code: string, ann_date: string, revenue: double,
        extras: array<struct<name: string, value: string>>>>"""


def record(ann_date, revenue=1.0, code=STOCK, extras=()):
    pairs = [{"name": name, "value": value} for name, value in extras]
    return {"ts_code": code, "ann_date": ann_date, "revenue": revenue, "extras": pairs}


def make_response(seq, start, end, records=(), code=STOCK, error=None):
    return seq, code, start, end, error, records if records is None else list(records)


def make_responses_df(*responses):
    return create_literal_df(SparkSession.active(), responses, RESPONSES_SCHEMA)


def load(store, *responses):
    sync(
        store,
        Deliveries(store.spark, datasets={"income": make_responses_df(*responses)}),
    )
    return collect_sorted(MarketData(store).income(fields="revenue"))


def test_first_failed_check_determines_verdict():
    window = ("20240101", "20241231")
    validated_df = financials.validate_window(
        make_responses_df(
            make_response(1, *window, [record(None, code=OTHER)], error="timeout"),
            make_response(2, *window, None),
            make_response(
                3, *window, [record(None), record("20240601", code=STOCK.lower())]
            ),
            make_response(4, *window, [record("20240601"), record(None)]),
            make_response(
                5, *window, [record("20231231"), record("20241231"), record("20241231")]
            ),
            make_response(6, *window),
        ),
        "ann_date",
    )
    assert [
        row[1:]
        for row in collect_sorted(validated_df, "seq", "verdict", "n_records", "n_kept")
    ] == [
        ("failed", 1, 0),
        ("failed", 0, 0),
        ("bad_code", 2, 0),
        ("null_date", 2, 0),
        ("accepted", 3, 2),
        ("accepted", 0, 0),
    ]


def make_random_history(seed):
    """Generate short, overlapping windows near the start of history, with sequence numbers spanning several blocks."""
    rng, seq, history = random.Random(seed), 0, []
    for _ in range(1500):
        seq += rng.choice([1] * 300 + [100_000])
        code, start = f"{rng.randrange(60):06d}.SZ", shift_day(
            "20000101", rng.randrange(-2, 25)
        )
        days = [shift_day(start, rng.randrange(-1, 7)) for _ in range(rng.randrange(3))]
        end = shift_day(start, rng.randrange(-1, 7))
        history.append(
            make_response(
                seq, start, end, [record(day, seq, code) for day in days], code
            )
        )
    return history


def apply_sequentially(history):
    mirror, cursors = [], {}
    for seq, code, start, end, _, records in history:
        mirror = [
            row for row in mirror if not (row[0] == code and start <= row[1] <= end)
        ]
        mirror += [
            (code, row["ann_date"], seq)
            for row in records
            if start <= row["ann_date"] <= end
        ]
        cursor = cursors.setdefault(code, None)
        if start <= "20000101" or (cursor and start <= shift_day(cursor, 1)):
            cursors[code] = max(cursor or end, end)
    return sorted(mirror), sorted(cursors.items())


@pytest.mark.parametrize(("seed", "cut"), [(1, 1500), (2, 700)])
def test_mirror_and_cursors_match_sequential_replay(seed, cut):
    history = make_random_history(seed)
    mirror_df = None
    cursors_df = None
    for batch_df in (
        make_responses_df(*history[:cut]),
        make_responses_df(*history[cut:]),
    ):
        mirror_df = financials.replace_window(mirror_df, batch_df, INCOME)
        cursors_df = advance_stock_cursors(cursors_df, batch_df)
    assert (
        collect_sorted(mirror_df, "ts_code", "ann_date", "response_seq"),
        collect_sorted(cursors_df),
    ) == apply_sequentially(history)


def test_stored_mirror_replaces_windows_evolves_schema_and_can_be_emptied(store):
    history = make_response(
        1,
        "20000101",
        "20241231",
        [record("20220401", 1), record("20230401", 2), record("20240401", 3)],
    )
    extras = [
        ("ebit", "7e2"),
        ("rd_exp", "withheld"),
        ("carbon_cost", "12"),
        ("Odd name", "x"),
        ("feed", "y"),
    ]
    restated = make_response(
        2, "20230101", "20241231", [record("20230401", 20, extras=extras)] * 2
    )
    assert load(store, history) == [1, 2, 3]
    assert (
        load(store, history, restated) == load(store, history, restated) == [1, 20, 20]
    )

    assert MarketData(store).income(ts_code=STOCK).columns == [
        *INCOME.columns,
        "Odd name",
        "carbon_cost",
        "feed",
    ]
    result_df = MarketData(store).income(
        ts_code=STOCK, fields="ebit,rd_exp,carbon_cost,Odd name"
    )
    assert set(collect_sorted(result_df)) == {
        (None, None, None, None),
        (700, None, "12", "x"),
    }
    assert (
        collect_sorted(store.read("unreadable_numbers"), "seq", "column", "text")
        == [(2, "rd_exp", "withheld")] * 2
    )

    assert load(store, make_response(3, "20000101", "20241231", [record(None)])) == [
        1,
        20,
        20,
    ]
    assert collect_sorted(
        store.read("rejected_responses"), "table_name", "seq", "verdict"
    ) == [("income", 3, "null_date")]
    assert load(store, make_response(4, "20000101", "20241231")) == []


def test_preserves_any_number_of_extras_and_populates_declared_columns(store):
    extras = [*((f"a{i}", str(i)) for i in range(1500)), ("rd_exp", "5")]
    load(
        store,
        make_response(
            1,
            "20000101",
            "20241231",
            [record("20240401", extras=extras), record("20240402")],
        ),
    )
    market = MarketData(store)
    assert collect_sorted(market.income(a7="7", fields="rd_exp,a1499")) == [(5, "1499")]
    with pytest.raises(ValueError, match="unknown fields: a1500"):
        market.income(fields="a1500")


def test_extras_are_case_sensitive_and_unknown_fields_are_rejected_without_scan(store):
    extras = [("Revenue", "upper"), ("revenue", "shadowed"), (None, "nameless")]
    load(
        store,
        make_response(
            1, "20000101", "20241231", [record("20240401", 7, extras=extras)]
        ),
    )
    row = MarketData(store).income().first().asDict()
    assert list(row) == [*INCOME.columns, "Revenue"]
    assert (row["revenue"], row["Revenue"]) == (7, "upper")
    for path in get_data_file_mtimes(store.location("income")):
        # Corrupt the file so that any scan would fail.
        path.write_bytes(b"junk")
    with pytest.raises(ValueError, match="unknown fields: REVENUE"):
        MarketData(store).income(fields="REVENUE")


def test_incremental_loads_match_sequential_replay_before_and_after_compaction(store):
    history = make_random_history(3)
    for start, end in ((0, 900), (900, 1480), (1480, 1499), (1499, 1500)):
        load_mirror(store, INCOME, make_responses_df(*history[start:end]))
        if end == 1499:
            compact_mirror(store, "income")
            assert store.scan("income_tombstones").isEmpty()
        mirror = collect_sorted(
            store.read("income"), "ts_code", "ann_date", "response_seq"
        )
        assert (
            mirror,
            collect_sorted(stock_cursors(store, "income")),
        ) == apply_sequentially(history[:end])


def test_incremental_load_reads_only_affected_bucket_and_year_and_rewrites_no_files(
    store,
):
    def make_backfill(seq, code):
        return make_response(
            seq,
            "20000101",
            "20240430",
            [record(day, 1, code) for day in ("20230401", "20240401")],
            code,
        )

    load(store, make_backfill(1, STOCK), make_backfill(2, OTHER))
    mtimes_before = get_data_file_mtimes(store.location("income"))
    load(
        store,
        make_response(3, "20240501", "20240501"),
        make_response(4, "20240501", "20240501", code=OTHER),
    )
    assert get_data_file_mtimes(store.location("income")) == mtimes_before
    assert (
        collect_sorted(stock_cursors(store, "income"), "last_date") == ["20240501"] * 2
    )

    with capture_read_paths() as paths:
        load_mirror(
            store,
            INCOME,
            make_responses_df(
                make_response(5, "20240301", "20240502", [record("20240502", 2)])
            ),
        )
    ((new_file, _),) = (
        get_data_file_mtimes(store.location("income")).items() ^ mtimes_before.items()
    )
    assert [path.split("/")[-2:] for path in paths if "/income/" in path] == [
        list(new_file.parts[-3:-1])
    ]
    assert store.spark.read.parquet(str(new_file)).count() == 1
    assert collect_sorted(store.read("income"), "revenue") == [1, 1, 1, 2]
    changes_df = store.read("mirror_changes").where("load_id = 'after-4'")
    assert collect_sorted(
        changes_df, "ts_code", "n_removed", "n_added", "n_stored"
    ) == [(STOCK, 1, 1, 2)]
    assert all(
        "range_year=2023" in path
        for path in MarketData(store).income(end_date="20231231").inputFiles()
    )


def test_window_replacement_applies_to_records_with_malformed_dates(store):
    malformed_records = [record(day) for day in ("201", "20191340", "202x")]
    assert load(store, make_response(1, "20000101", "20351231", malformed_records)) == [
        1,
        1,
        1,
    ]
    assert load(store, make_response(2, "20090101", "20200101")) == [1]
    assert collect_sorted(
        MarketData(store).income(start_date="20290101", end_date="20310101"), "ann_date"
    ) == ["202x"]


@pytest.mark.parametrize("torn", [False, True])
def test_failed_commit_preserves_existing_records_and_cursors(store, torn):
    load(store, make_response(1, "20000101", "20221231", [record("20220401", 1)]))
    load(store, make_response(2, "20230101", "20231231", [record("20230401", 2)]))
    restated = make_response(3, "20000101", "20241231", [record("20230401", 20)])
    with crash_on_commit(torn):
        load(store, restated)
    assert collect_sorted(store.read("income"), "revenue") == [1, 2]
    assert collect_sorted(stock_cursors(store, "income"), "last_date") == ["20231231"]
    assert load(store, restated) == [20]


def test_strict_load_preserves_existing_data_on_unparseable_number(store):
    load(
        store,
        make_response(
            1, "20000101", "20231231", [record("20230401", extras=[("rd_exp", "5")])]
        ),
    )
    restated = make_response(
        2, "20000101", "20241231", [record("20230401", extras=[("rd_exp", "1,000")])]
    )
    load_mirror(store, INCOME, make_responses_df(restated), strict=["rd_exp"])
    assert collect_sorted(store.read("income"), "rd_exp") == [5]
    assert collect_sorted(store.read("rejected_responses"), "seq", "verdict") == [
        (2, "unreadable")
    ]
    changes_df = (
        store.read("mirror_changes")
        .where("load_id = 'after-1'")
        .drop("table_name", "load_id")
    )
    assert collect_sorted(changes_df) == [(STOCK, 0, 1, 1, 0, 0, 1, "20231231")]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), max_size=12),
    st.integers(-1, 16),
)
def test_composed_steps_are_equivalent_to_original_steps(steps, cursor):
    def apply_steps(cursor_steps):
        position = cursor
        for threshold, target in cursor_steps:
            position = max(position, target) if position >= threshold else position
        return position

    assert apply_steps(reversed(compose_steps(steps))) == apply_steps(steps)


def test_advances_cursor_for_stock_with_many_responses(spark):
    day = "date_format(date_add(DATE '2000-01-01', int(id + IF(id < 150000, 0, id))), 'yyyyMMdd')"
    df = spark.range(200_000).selectExpr(
        "id AS seq", "'A' AS ts_code", f"{day} AS win_start", f"{day} AS win_end"
    )
    assert collect_sorted(advance_stock_cursors(None, df)) == [
        ("A", shift_day("20000101", 149_999))
    ]


def test_refetches_and_retries_are_dropped_before_composing_steps(monkeypatch):
    def compose_with_size_check(steps, compose=compose_steps):
        steps = list(steps)
        assert len(steps) <= 4
        return compose(steps)

    history = ("20000101", "20231231")
    gap = ("20240101", "20240131")
    late = ("20240201", "20240229")
    refetches = [(f"{year}0101", f"{year}1231") for year in range(2001, 2024)]
    # The late window only advances the cursor when it is retried after the preceding gap is filled.
    windows = [history, *refetches, *[late] * 20, *[gap] * 20, *[late] * 20]
    batch_df = make_responses_df(
        *(make_response(seq, *window) for seq, window in enumerate(windows))
    )
    monkeypatch.setattr(
        "tapehouse.operators.stock_cursors.compose_steps", compose_with_size_check
    )
    assert collect_sorted(advance_stock_cursors(None, batch_df)) == [
        (STOCK, "20240229")
    ]
    assert collect_sorted(
        advance_stock_cursors(None, batch_df.where(f"seq < {len(windows) - 20}"))
    ) == [(STOCK, "20240131")]


def test_quarterly_and_ttm_metrics_require_exact_prior_periods():
    periods = {
        "20230630": 20,
        "20231231": 50,
        "20240331": 15,
        "20240630": 35,
        "20241231": 70,
        "20240515": 1,
    }
    statements = [
        (STOCK, end, end, "1", "0", amount, amount) for end, amount in periods.items()
    ]
    superseded = (STOCK, "20240101", "20240630", "1", "1", 999, 999)
    filing_columns = "ts_code ann_date end_date report_type update_flag"
    balance_sheets = [
        (STOCK, "x", "20240630", "1", None, 200, 70),
        (STOCK, "x", "20241231", "1", None, 1, 2),
    ]
    metrics_df = financials.compute_ttm_metrics(
        make_df(f"{filing_columns} revenue:d n_income:d", [*statements, superseded]),
        make_df(f"{filing_columns} total_assets:d total_liab:d", balance_sheets),
    )
    assert collect_sorted(
        metrics_df, "end_date", "q_revenue", "ttm_revenue", "roe_ttm"
    ) == [
        ("20230630", None, None, None),
        ("20231231", None, 50, None),
        ("20240331", 15, None, None),
        ("20240630", 20, 65, 0.5),
        ("20241231", None, 70, None),
    ]


def test_mirror_stays_readable_after_source_column_type_change(store):
    load(store, make_response(1, "20000101", "20241231", [record("20240401", 1.5)]))
    bigint_responses = [
        make_response(2, "20000101", "20241231", [record("20240401", 2, OTHER)], OTHER)
    ]
    responses_df = create_literal_df(
        store.spark, bigint_responses, RESPONSES_SCHEMA.replace("double", "bigint")
    )
    sync(store, Deliveries(store.spark, datasets={"income": responses_df}))
    assert collect_sorted(MarketData(store).income(fields="revenue")) == [1.5, 2]


def test_single_stock_query_reads_one_bucket(store):
    codes = [f"{i:06d}.SZ" for i in range(20)]
    window = ("20000101", "20241231")
    load(
        store,
        *[
            make_response(n, *window, [record("20240401", n, code)], code)
            for n, code in enumerate(codes)
        ],
    )
    result_df = MarketData(store).income(ts_code=codes[7], fields="revenue")
    assert (collect_sorted(result_df), len(result_df.inputFiles())) == ([7], 1)


@pytest.mark.parametrize(
    "stop_at", ["income", "income_tombstones", "income_stocks", "cursors"]
)
def test_interrupted_load_completes_on_retry(store, stop_at):
    sync(store, deliveries(basic=[{"ts_code": STOCK}]))
    load(store, make_response(1, "20000101", "20231231", [record("20230401", 1)]))
    after_gap = make_response(2, "20240701", "20240930")
    increment = make_response(3, "20240101", "20240630", [record("20240401", 2)])
    with crash_before_write(stop_at):
        load(store, after_gap, increment)
    assert load(store, after_gap, increment) == [1, 2]
    assert collect_sorted(
        plan_next_requests(store, "income", "20241231"), "next_start"
    ) == ["20240701"]


def test_missing_files_reset_stock_cursor_but_empty_history_does_not(store, tmp_path):
    sync(store, deliveries(basic=[{"ts_code": STOCK}, {"ts_code": OTHER}]))
    load(
        store,
        make_response(1, "20000101", "20231231"),
        make_response(2, "20200101", "20241231", code=OTHER),
    )
    assert collect_sorted(plan_next_requests(store, "income", "20241231")) == [
        (STOCK, "20231231", "20240101", "20241231"),
        (OTHER, None, "20000101", "20241231"),
    ]
    assert collect_sorted(
        plan_next_requests(store, "income", "20231231"), "ts_code"
    ) == [OTHER]

    load(
        store,
        make_response(
            3, "20000101", "20231231", [record("20230401", code=OTHER)], OTHER
        ),
    )
    root_without_mirror = shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("bucket=*")
    )
    requests_df = plan_next_requests(
        Warehouse(store.spark, root_without_mirror), "income", "20241231"
    )
    assert collect_sorted(requests_df, "ts_code", "next_start") == [
        (STOCK, "20240101"),
        (OTHER, "20000101"),
    ]

    restored_store = Warehouse(store.spark, root_without_mirror)
    load(
        restored_store,
        make_response(
            4, "20000101", "20230630", [record("20230401", code=OTHER)], OTHER
        ),
    )
    assert collect_sorted(stock_cursors(restored_store, "income")) == [
        (STOCK, "20231231"),
        (OTHER, "20230630"),
    ]


def test_unparseable_number_rejects_entire_response():
    valid_extras = [
        ("ebit", "1.5"),
        ("ebit", "only the first entry counts"),
        ("rd_exp", None),
        ("note", "text"),
    ]
    df = make_responses_df(
        make_response(
            1, "20000101", "20241231", [record("20240401", extras=valid_extras)]
        ),
        make_response(
            2,
            "20000101",
            "20241231",
            [record("20240401"), record("20240401", extras=[("rd_exp", "1,000")])],
        ),
    )
    columns = ["ebit", "rd_exp", "note"]
    records_df = financials.parse_records_strict(df, INCOME, columns)
    assert collect_sorted(records_df, "response_seq", "ebit", "note") == [
        (1, 1.5, "text")
    ]
    assert collect_sorted(financials.find_numeric_rejections(df, INCOME, columns)) == [
        (2, STOCK, "rd_exp", "1,000")
    ]


def test_statement_takes_effect_the_day_after_announcement():
    statements_df = make_df(
        "ts_code ann_date end_date report_type update_flag n_income:d revenue:d",
        [
            (STOCK, "20240410", "20231231", "1", None, 1, 1),
            (STOCK, "20240420", "20240331", "1", "0", 2, 2),
            (STOCK, "20240425", "20231231", "1", "1", 3, 3),
            (STOCK, "20240426", "20240630", "4", "0", 4, 4),
        ],
    )
    days_df = make_df(
        "ts_code trade_date total_mv:d",
        [(STOCK, day, 1) for day in ("20240410", "20240411", "20240430")],
    )
    panel_df = financials.attach_latest_statements(days_df, statements_df)
    assert collect_sorted(panel_df, "trade_date", "revenue") == [
        ("20240410", None),
        ("20240411", 1),
        ("20240430", 2),
    ]


def test_column_pruned_read_matches_full_read_and_stores_only_required_columns(spark):
    extras = [
        ("rd_exp", "5"),
        ("rd_exp", "6"),
        ("revenue", "shadowed"),
        ("ebit", "7"),
        (None, "nameless"),
    ]
    responses_df = make_responses_df(
        make_response(
            1,
            "20000101",
            "20241231",
            [record("20240401", 1, extras=extras), record("20240801", 2)],
        ),
        make_response(
            2, "20240701", "20241231", [record("20240901", 3), record("20240901", 3)]
        ),
        make_response(3, "20000101", "20241231", [record("20240401", 4, code=OTHER)]),
    )
    mirror = AsLoaded(Deliveries(spark, datasets={"income": responses_df}))
    columns = ("revenue", "rd_exp", "n_income")
    expected = [(1, 5, None), (3, None, None), (3, None, None)]
    assert (
        collect_sorted(mirror.statements("income", *columns))
        == collect_sorted(mirror.read("income"), *columns)
        == expected
    )

    stored_df = spark.read.parquet(*mirror.statements("income", "revenue").inputFiles())
    assert stored_df.schema["records"].dataType.elementType.names == [
        "ts_code",
        "ann_date",
        "revenue",
    ]


def test_sync_loads_all_mirrors_with_max_concurrency_of_two(store, monkeypatch):
    table_names = ["income", "balancesheet", "cashflow", "express"]
    active_loads, concurrency_samples = set(), []

    def load_with_tracking(warehouse, table, responses_df):
        active_loads.add(table.name)
        concurrency_samples.append(len(active_loads))
        report = load_mirror(warehouse, table, responses_df)
        active_loads.remove(table.name)
        return report

    monkeypatch.setattr("tapehouse.jobs.sync.load_mirror", load_with_tracking)
    datasets = {
        name: make_responses_df(
            make_response(1, "20000101", "20241231", [record("20240401", revenue)])
        )
        for revenue, name in enumerate(table_names)
    }
    reports = sync(store, Deliveries(store.spark, datasets=datasets))
    assert max(concurrency_samples) == 2
    assert reports == [
        LoadReport(name, n_rows=1, last_date="20241231") for name in table_names
    ]
    for revenue, name in enumerate(table_names):
        assert collect_sorted(MarketData(store).query(name, fields="revenue")) == [
            revenue
        ]
