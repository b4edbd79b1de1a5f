"""Test the physical plan of every job a plan triggers, including intermediate writes and checkpoints."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pytest

from tapehouse.plans import checks, financials, news, pools
from tests.builders import override_spark_conf


@pytest.fixture
def plans_of(spark, data_root) -> Iterator[Callable[[Callable], list[str]]]:
    """Yield a function that runs a plan and returns the initial physical plan of each job it triggers.

    Automatic broadcast joins are disabled to mimic planning at scale.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions() -> dict[int, object]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 200, 0), 200
        )
        return {
            (entry := executions.apply(i)).executionId(): entry
            for i in range(executions.size())
        }

    def run(plan: Callable) -> list[str]:
        last_id = max(get_executions(), default=-1)
        plan(spark, str(data_root / "sf0.001")).write.format("noop").mode(
            "overwrite"
        ).save()
        plans = (
            entry.physicalPlanDescription()
            for exec_id, entry in get_executions().items()
            if exec_id > last_id
        )
        return [text.rpartition("\n+- == Initial Plan ==")[2] for text in plans]

    with override_spark_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield run


def get_scan_columns(plans: list[str], folder: str) -> list[list[str]]:
    """Return the columns read by each scan of the folder, grouped by plan."""
    scans = (
        re.findall(rf"FileScan parquet \[([^\]]*)\].*{folder}", plan) for plan in plans
    )
    return [
        [re.sub(r"#\d+L?", "", columns) for columns in matches]
        for matches in scans
        if matches
    ]


def assert_scalable(plans: list[str]) -> None:
    assert not [
        plan
        for plan in plans
        if re.search("CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan)
    ]


def get_plan_below_last_shuffle(plan: str) -> str:
    return plan.rpartition("Exchange hashpartitioning")[2]


def test_all_pools_are_written_from_single_conditions_scan(plans_of):
    plans = plans_of(pools.build_universes)
    assert_scalable(plans)
    assert {len(scans) for scans in get_scan_columns(plans, "pool-conditions")} == {1}
    assert (
        len(
            [
                plan
                for plan in plans
                if "univ_trade_smallcap" in plan and "pool-conditions" in plan
            ]
        )
        == 1
    )


def test_quality_checks_scan_bar_values_once(plans_of):
    plans = plans_of(checks.quality_check_all)
    assert_scalable(plans)
    (scans,) = get_scan_columns(plans, "daily_bars")
    assert ["close" in columns for columns in scans] == [True, False]


def test_mirror_window_matching_is_partitioned_by_stock_and_year(plans_of):
    plans = plans_of(financials.financials_trailing_year)
    assert_scalable(plans)
    assert re.search(r"Exchange hashpartitioning\(pull_code#\d+, pull_year", plans[-1])


def test_news_load_scans_requests_once_for_date_range_and_log(plans_of):
    plans = plans_of(news.sync_news)
    assert_scalable(plans)
    scans = [
        columns
        for plan_scans in get_scan_columns(plans, "news_raw")
        for columns in plan_scans
    ]
    assert (
        len(
            [
                columns
                for columns in scans
                if "win_start" in columns and "content" not in columns
            ]
        )
        == 1
    )


def test_keyword_filter_runs_before_shuffle(plans_of):
    assert "(?iu)" in get_plan_below_last_shuffle(plans_of(news.search_news_titles)[-1])


def test_news_text_is_filtered_by_broadcast_semi_join_before_shuffle(plans_of):
    plan = plans_of(news.news_revisions)[-1]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        get_plan_below_last_shuffle(plan.partition("news_raw")[0]),
    )
