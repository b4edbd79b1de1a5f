from __future__ import annotations

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapehouse import AsLoaded, Deliveries, run_quality, sync
from tapehouse.jobs.quality import select_targets
from tapehouse.operators import quality
from tests.builders import (
    NAN,
    make_bar,
    make_calendar_rows,
    get_data_file_mtimes,
    deliveries,
    make_factor,
    collect_sorted,
    make_table_df,
)

DAYS = ["20240108", "20240109", "20240110", "20240111", "20240112"]
WEEK_OPTIONS = {"mode": "full", "start_date": DAYS[0], "end_date": "20240114"}


def make_stacked_table(table_name, rows):
    return deliveries(**{table_name: rows}).stack([table_name])


def make_factor_pairs(factors, bars=()):
    bars_df = make_stacked_table("daily_kline", bars).replace(
        "daily_kline", "adj_factor"
    )
    return quality.align_factors_with_bars(
        make_stacked_table("adj_factor", factors), bars_df
    )


def collect_findings(violations_df):
    return collect_sorted(
        quality.aggregate_findings(violations_df), "trade_date", "rule", "n_bad"
    )


def test_each_bar_rule_flags_expected_violations():
    cases = {
        "sound": ({}, []),
        "no change": ({"pct_chg": None, "pre_close": 0}, []),
        "no open": ({"open": NAN}, ["positive_prices"]),
        "zero low": ({"low": 0}, ["positive_prices"]),
        "swapped": ({"high": 9, "low": 11}, ["ohlc_relationship"]),
        "idle": ({"vol": 0, "amount": None}, ["positive_amount", "positive_vol"]),
        "wrong change": ({"pct_chg": 0.011}, ["pct_chg_consistency"]),
    }
    bars_df = make_stacked_table(
        "daily_kline",
        [make_bar("A", case, **overrides) for case, (overrides, _) in cases.items()],
    )
    expected = sorted(
        (case, rule, 1) for case, (_, rules) in cases.items() for rule in rules
    )
    assert collect_findings(quality.check_rows(bars_df, quality.BAR_RULES)) == expected


def test_skips_rule_when_its_columns_are_missing():
    bars_df = make_stacked_table(
        "daily_kline", [make_bar("A", DAYS[0], pct_chg=5)]
    ).drop("pct_chg")
    assert quality.check_rows(bars_df, [quality.PCT_CHANGE]).isEmpty()


def test_counts_all_rows_with_duplicate_keys():
    bars_df = make_stacked_table(
        "daily_kline",
        [make_bar(code, DAYS[0]) for code in ("A", "A", "A", "B", None, None)],
    )
    assert collect_findings(quality.check_duplicate_keys(bars_df)) == [
        (DAYS[0], "duplicate_key", 5)
    ]


def test_finding_counts_all_violations_and_samples_five():
    bars_df = make_stacked_table(
        "daily_kline", [make_bar(str(i), DAYS[0], vol=0) for i in range(3000)]
    )
    (finding,) = quality.aggregate_findings(
        quality.check_rows(bars_df, quality.BAR_RULES)
    ).collect()
    assert (finding.n_bad, finding.severity) == (3000, "warn")
    assert [violation["vol"] for violation in json.loads(finding.sample)] == [0] * 5


def test_factor_jump_requires_positive_previous_factor():
    factors = [
        make_factor("A", day, value)
        for day, value in zip(DAYS, [2, 3, 0, 9, 14], strict=True)
    ]
    findings = collect_findings(quality.check_factor_jumps(make_factor_pairs(factors)))
    assert findings == [
        (DAYS[2], "adj_factor_jump", 1),
        (DAYS[4], "adj_factor_jump", 1),
    ]


def test_coverage_is_checked_only_on_dates_with_factors():
    bars = [make_bar(str(code), day) for day in DAYS for code in range(20)]
    factor_codes_by_day = {
        DAYS[0]: range(19),
        DAYS[1]: [*range(18), 98, 99],
        DAYS[2]: [99],
    }
    factors = [
        make_factor(str(code), day, 1)
        for day, codes in factor_codes_by_day.items()
        for code in codes
    ]
    findings = collect_findings(
        quality.check_factor_coverage(
            make_factor_pairs([*factors, make_factor(None, DAYS[3], 1)], bars)
        )
    )
    assert [(day, n_bad) for day, _, n_bad in findings] == [(DAYS[1], 2), (DAYS[2], 20)]


def test_each_run_writes_new_report_and_does_not_fail_on_warnings(tmp_path):
    source = AsLoaded(
        deliveries(
            daily_kline=[make_bar('A,"', DAYS[0], vol=0)],
            adj_factor=[make_factor('A,"', DAYS[0], 1)],
        )
    )
    report, second_report = (
        run_quality(source, str(tmp_path), market="stock", date=DAYS[0])
        for _ in range(2)
    )
    assert report.folder != second_report.folder
    assert not report.failed
    assert collect_sorted(report.summary) == [
        ("adj_factor", "stock", 1, 1, 1, 0, 0),
        ("daily_kline", "stock", 1, 1, 0, 1, 0),
    ]

    part_files = Path(report.folder).glob("findings/*.csv")
    (finding,) = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert json.loads(finding["sample"])[0]["ts_code"] == 'A,"'
    metadata = json.loads(
        "".join(
            path.read_text() for path in Path(report.folder).glob("metadata/*.json")
        )
    )
    assert (metadata["mode"], metadata["tables"]) == (
        "daily",
        ["daily_kline", "adj_factor"],
    )


def test_warehouse_run_reports_corrupt_files_and_checks_remaining_partitions(
    store, tmp_path
):
    sync(store, deliveries(trade_cal=make_calendar_rows("20240101", "20240131")))
    store.write_partitions(
        "daily_kline", make_table_df("daily_kline", [make_bar("A", DAYS[0], vol=0)])
    )
    store.write_partitions(
        "daily_kline",
        make_table_df("daily_kline", [make_bar("A", DAYS[1], low=0)]).drop(
            "vol", "amount"
        ),
    )
    table_dir = Path(store.location("daily_kline"))
    make_table_df("daily_kline", []).drop("trade_date").write.parquet(
        str(table_dir / f"trade_date={DAYS[2]}")
    )
    (table_dir / f"trade_date={DAYS[3]}").mkdir()
    # Deliberately write a corrupt Parquet file.
    (table_dir / f"trade_date={DAYS[3]}" / "part-0.parquet").write_bytes(
        b"not a Parquet file at all"
    )

    report = run_quality(
        store, str(tmp_path / "reports"), market="stock", **WEEK_OPTIONS
    )
    assert report.failed
    assert collect_sorted(
        report.findings, "table_name", "trade_date", "rule", "n_bad"
    ) == [
        ("adj_factor", None, "table_directory_exists", 1),
        ("daily_kline", DAYS[0], "positive_vol", 1),
        ("daily_kline", DAYS[1], "positive_prices", 1),
        ("daily_kline", DAYS[1], "required_columns", 2),
        ("daily_kline", DAYS[2], "empty_partition", 1),
        ("daily_kline", DAYS[3], "readable_parquet", 1),
        ("daily_kline", DAYS[4], "missing_partition", 1),
    ]
    table_counts = collect_sorted(
        report.summary, "table_name", "n_partitions", "n_rows"
    )
    assert table_counts == [("adj_factor", 0, 0), ("daily_kline", 3, 2)]


def test_scan_detects_corrupt_page_in_column_unused_by_rules(store, tmp_path):
    store.write_partitions(
        "daily_kline", make_table_df("daily_kline", [make_bar("A", DAYS[0], vol=0)])
    )
    (path,) = get_data_file_mtimes(store.location("daily_kline"))
    chunk = (
        pq.read_metadata(path)
        .row_group(0)
        .column(pq.read_schema(path).get_field_index("change"))
    )
    # Copy the file to the next day's partition, deliberately corrupting one page header.
    content = bytearray(path.read_bytes())
    content[chunk.data_page_offset : chunk.data_page_offset + 8] = b"\xff" * 8
    (partition_dir := path.parent.with_name(f"trade_date={DAYS[1]}")).mkdir()
    (partition_dir / path.name).write_bytes(content)

    date_options = {"mode": "full", "start_date": DAYS[0], "end_date": DAYS[1]}
    report = run_quality(
        store, str(tmp_path / "reports"), table="daily_kline", **date_options
    )
    assert collect_sorted(report.findings, "trade_date", "rule") == [
        (DAYS[0], "positive_vol"),
        (DAYS[1], "readable_parquet"),
    ]


def test_reports_missing_delivery_column_and_runs_remaining_rules(spark, tmp_path):
    missing_amount_df = make_table_df(
        "daily_kline", [make_bar("A", DAYS[0], vol=0)]
    ).drop("amount")
    source = AsLoaded(Deliveries(spark, datasets={"daily_kline": missing_amount_df}))
    report = run_quality(source, str(tmp_path), market="stock", date=DAYS[0])
    assert collect_sorted(report.findings, "rule") == [
        "positive_vol",
        "required_columns",
        "table_directory_exists",
    ]


def test_checks_factors_when_bar_table_is_missing(store, tmp_path):
    store.write_partitions(
        "adj_factor", make_table_df("adj_factor", [make_factor("A", DAYS[0], -1)])
    )
    report = run_quality(
        store, str(tmp_path / "reports"), table="adj_factor", date=DAYS[0]
    )
    assert collect_sorted(report.findings, "rule") == ["positive_adj_factor"]


@pytest.mark.parametrize(
    "selectors",
    [
        {},
        {"table": "daily_kline", "all_tables": True},
        {"table": "basic"},
        {"market": "bonds"},
    ],
)
def test_requires_exactly_one_valid_selector(selectors):
    with pytest.raises(ValueError):
        select_targets(**selectors)


@pytest.mark.parametrize(
    "dates",
    [
        {"start_date": DAYS[0], "end_date": DAYS[1]},
        {"mode": "full", "start_date": DAYS[0]},
        {"mode": "full", "date": DAYS[0]},
    ],
)
def test_rejects_date_options_incompatible_with_mode(store, dates):
    with pytest.raises(ValueError, match="mode takes"):
        run_quality(store, "unused", all_tables=True, **dates)
