"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import APRIL, FEBRUARY, JANUARY
from trayledger.billing.swipes import filter_by_month
from trayledger.catalog import QUERIES
from trayledger.site import Site


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_charges_query_scans_and_shuffles_log_once(spark, awkward_dir, plan_of):
    plan = plan_of(Site(spark, awkward_dir).charges)
    assert len(re.findall(r"FileScan parquet \[id#", plan)) == 1
    plan_above_scan = plan[: plan.index("FileScan parquet [id#")]
    assert plan_above_scan.count("Exchange") == 1
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan_above_scan
    )


def test_month_filter_is_pushed_down_to_parquet_scan(spark, awkward_dir, plan_of):
    swipes = filter_by_month(
        Site(spark, awkward_dir).swipes, [JANUARY, FEBRUARY, APRIL]
    )
    assert (
        "Or(And(GreaterThanOrEqual(time,2024-01-01T00:00),LessThan(time,2024-03-01T00:00)),"
        "And(GreaterThanOrEqual(time,2024-04-01T00:00),LessThan(time,2024-05-01T00:00)))"
    ) in plan_of(swipes, "formatted")


def test_unused_columns_are_pruned(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["approx_frequent_cards"](spark, awkward_dir), "formatted")
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<card_no:string>"]


@pytest.mark.parametrize(
    "name", ["door_flows", "card_sharing_alerts", "double_tap_charges"]
)
def test_high_volume_cards_are_partitioned_by_slice(spark, awkward_dir, plan_of, name):
    assert "hashpartitioning(_slice" in plan_of(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "identify_members",
        "rate_swipes",
        "swipe_outcomes",
        "billing_control_totals",
        "off_hours_swipes",
        "standing_order_usage",
        "tariff_overlaps",
        "duplicate_member_candidates",
        "misread_card_suggestions",
        "late_uploads",
        "validate_dump_files",
        "account_monthly_trend",
        "approx_returning_cards",
        "card_misuse_scores",
    ],
)
def test_plan_has_no_nested_loop_join_single_partition_or_python_udf(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Python|InArrow|InPandas", plan
    )


@pytest.mark.parametrize(
    "name", ["swipe_outcomes", "billing_control_totals", "recoverable_revenue"]
)
def test_raw_log_is_scanned_only_twice(spark, awkward_dir, name):
    def count_log_scans(plan: str) -> int:
        tree, _, nodes = plan.partition("\n\n")
        final_plan = tree.partition("== Initial Plan ==")[0]
        log_scan_ids = re.findall(
            r"\((\d+)\) Scan parquet.*\n(?:.+\n)*?Location: .*swipe_log", nodes
        )
        return sum(
            bool(re.search(rf"Scan parquet +\({node_id}\)", final_plan))
            for node_id in log_scan_ids
        )

    def get_executed_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList().takeRight(100)
        executions = (recent.apply(i) for i in range(recent.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    last_exec_id = max(get_executed_plans(), default=-1)
    QUERIES[name](spark, awkward_dir).collect()
    assert (
        sum(
            count_log_scans(plan)
            for exec_id, plan in get_executed_plans().items()
            if exec_id > last_exec_id
        )
        == 2
    )
