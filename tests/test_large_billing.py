"""Test that billing stays correct and limits shuffles when members are too large to broadcast."""

import re
from collections.abc import Callable

import pytest

from tests.comparison import assert_same_rows, run_sql
from trayledger.catalog import QUERIES
from trayledger.definitions import load_definition
from trayledger.operators import sizes


@pytest.fixture
def plans_of(
    spark, awkward_dir, monkeypatch, no_broadcast
) -> Callable[[str], list[str]]:
    """Return a function that checks a query against its SQL definition.

    The function returns the physical plan of every DataFrame the query writes or returns.
    """
    monkeypatch.setattr(sizes, "_STORED_BYTES_PER_TASK", 4_000)
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def run(name: str) -> list[str]:
        monkeypatch.setattr(
            dataframe_cls, "write", property(lambda df: original_write(record_plan(df)))
        )
        result = record_plan(QUERIES[name](spark, awkward_dir))
        assert_same_rows(result, run_sql(awkward_dir, load_definition(name)))
        return plans

    return run


def filter_plans(pattern: str, plans: list[str]) -> list[str]:
    return [plan for plan in plans if re.search(pattern, plan)]


def count_credential_shuffles(plans: list[str]) -> int:
    return len(filter_plans(r"hashpartitioning\(pin#\d+, card_no#", plans))


def test_late_swipes_are_shuffled_without_price_or_calendar_columns(plans_of):
    plans = plans_of("rebill_late_swipes")
    charge_plans = filter_plans(r"WindowGroupLimit.*meal#", plans)
    assert len(charge_plans) == count_credential_shuffles(plans) == 2
    for plan in charge_plans:
        shuffle, columns = re.search(
            r"Exchange (hashpartitioning.*)\n(.*)", plan
        ).groups()
        assert "REPARTITION_BY_NUM" in shuffle
        assert not re.search(r"\b(meal|price|hm|device_name)#", columns)


def test_rerun_range_partitions_large_bill_with_explicit_partition_count(plans_of):
    plans = plans_of("rerun_revised_months")
    range_partition_pattern = (
        r"rangepartitioning\(period#\d+ [A-Z ]+, account#.*REPARTITION_BY_NUM"
    )
    assert len(filter_plans(range_partition_pattern, plans)) == 2


def test_backfill_step_joins_credentials_once_for_charges_and_reports(plans_of):
    plans = plans_of("backfill_with_restart")
    assert (
        count_credential_shuffles(plans)
        == len(filter_plans(r"WindowGroupLimit.*meal#", plans))
        > 0
    )


def test_recoverable_revenue_prefilters_candidate_meals_before_shuffle(plans_of):
    plans = plans_of("recoverable_revenue")
    assert count_credential_shuffles(plans) == 1
    assert "bit_or" in plans[-1]


def test_old_and_new_members_share_one_credential_shuffle(plans_of):
    assert count_credential_shuffles(plans_of("member_change_adjustments")) == 1


def test_card_rewrite_prefilters_candidate_swipes_before_shuffle(plans_of):
    rewrite_plans = filter_plans(
        r"coalesce\(final_card#", plans_of("rebill_replaced_cards")
    )
    assert rewrite_plans and all("bit_or" in plan for plan in rewrite_plans)
