"""End-to-end tests of routine warehouse operations through the CLI."""

from __future__ import annotations

import pytest

from tapehouse.cli import main

FEBRUARY_ARGS = "--start-date 20250201 --end-date 20250228"


@pytest.fixture(scope="module")
def run(tmp_path_factory, data_root):
    """Return a CLI runner for a shared warehouse loaded with January and February 2025 data."""
    warehouse = tmp_path_factory.mktemp("warehouse")

    def run_command(command: str) -> int:
        args = [
            arg.replace("SAMPLES", str(data_root / "sf0.001"))
            for arg in command.split()
        ]
        return main(["--warehouse", str(warehouse), *args])

    assert (
        run_command(
            "sync stock minute income --deliveries SAMPLES --start-date 20250101 --end-date 20250228"
        )
        == 0
    )
    return run_command


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("status", "20250228"),
        (f"pending {FEBRUARY_ARGS}", "after_cursor"),
        ("next-requests income --end-date 20250331", "20250301"),
        (f"backfill stock_minute --deliveries SAMPLES {FEBRUARY_ARGS}", "202502"),
        ("build-universes --start-date 20250220", "univ_trade_base"),
        ("build-panel --start-date 20250220", ""),
        ("validate-factors", "max_diff_pct"),
        ("sync-news --deliveries SAMPLES", "n_revised"),
        ("search-news etf", "n_postings"),
        ("compact", ""),
        ("bucket-prices --buckets 2", ""),
        ("intraday", ""),
        ("audit-redeliveries --deliveries SAMPLES", "fresh_value"),
        ("audit-files daily_kline", "problem"),
        ("query stock_basic fields=ts_code,list_status limit=1", "|L "),
    ],
)
def test_commands_succeed(run, capsys, command, printed):
    assert run(command) == 0
    assert printed in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "quality --table fund_daily --date 20250228",
        "audit-daily --start-date 20240801 --end-date 20250228",
        "audit-minute stock_minute",
    ],
)
def test_failed_checks_exit_with_code_one(run, command):
    assert run(command) == 1


@pytest.mark.parametrize(
    "command",
    [
        "query daily",
        "quality --all",
        "sync bonds --deliveries SAMPLES",
        "query opt_basic",
    ],
)
def test_invalid_requests_exit_with_code_two(run, capsys, command):
    assert run(command) == 2
    assert "tapehouse: " in capsys.readouterr().err


def test_stream_processes_files_in_landing_directory(run, spark, data_root, tmp_path):
    spark.read.parquet(
        str(data_root / "sf0.001" / "minute_bars.parquet")
    ).write.parquet(f"{tmp_path}/landing")
    assert (
        run(
            f"stream minute-sums --landing {tmp_path}/landing --checkpoint {tmp_path}/checkpoint"
        )
        == 0
    )
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()


def test_output_option_writes_full_result_to_parquet(run, spark, tmp_path):
    assert (
        run(f"--output {tmp_path}/answer query pro_bar adj=qfq start_date=20250101")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/answer").count() > 60
