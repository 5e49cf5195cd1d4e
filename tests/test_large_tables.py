"""Tests that large-table code paths return the same rows with fewer and smaller shuffles."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import make_df, member, make_swipe
from tests.comparison import assert_same_rows, to_multiset, run_sql, values
from trayledger.billing.members import with_members
from trayledger.billing.reports import find_unknown_swipes
from trayledger.catalog import QUERIES
from trayledger.definitions import load_definition
from trayledger.operators import joins, sizes
from trayledger.operators.ranking import number_rows
from trayledger.site import Site
from trayledger.storage.scratch import materialize
from trayledger.streaming.tables import DeduplicatedLog


@pytest.fixture
def large(monkeypatch) -> None:
    """Lower the bytes-per-task target so that tables of a few kilobytes count as large."""
    monkeypatch.setattr(sizes, "_STORED_BYTES_PER_TASK", 4_000, raising=False)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_fixed_size_shuffle_keys(df: DataFrame) -> set[str]:
    """Return the first key of each shuffle that has an explicit partition count."""
    return set(
        re.findall(
            r"hashpartitioning\((\w+).*REPARTITION_BY_NUM", get_executed_plan(df)
        )
    )


def run_and_check_query(spark, name: str, data_dir: str) -> DataFrame:
    result = QUERIES[name](spark, data_dir)
    assert_same_rows(result, run_sql(data_dir, load_definition(name)))
    return result


@pytest.mark.usefixtures("no_broadcast")
def test_member_join_restores_credentials_after_shuffle(make_site):
    credentials = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("x", "x"),
        (None, None),
    ]
    records = [
        make_swipe(n, 1, "12:00", pin=pin, card_no=card)
        for n, (pin, card) in enumerate(credentials)
    ]
    site = make_site(
        swipe_log=records, members=[member(1, badgenumber="x"), member(2, cardno="x")]
    )
    result = with_members(site.swipes, site.members)
    expected_matches = [(0, 1), (1, 2), (2, 1), (3, 2), (4, 1), (4, 2)]
    assert values(result, "id", "userid", "pin", "card_no", "hm") == [
        (n, userid, *credentials[n], "12:00") for n, userid in expected_matches
    ]
    assert " AS hm#" not in get_executed_plan(result).partition("SortMergeJoin")[2]


@pytest.mark.usefixtures("no_broadcast")
def test_unknown_swipes_report_does_not_shuffle_known_swipes(make_site):
    records = [make_swipe(n, 1 if n else "stranger", "12:00") for n in range(10)]
    site = make_site(swipe_log=records, members=[member(1)])
    report = find_unknown_swipes(site.swipes, site.members)
    assert "bit_or" in get_executed_plan(report)
    assert values(report, "card_no") == ["cstranger"]


def test_misuse_scores_are_independent_of_partition_count(spark, awkward_dir, request):
    expected = QUERIES["card_misuse_scores"](spark, awkward_dir).toArrow()
    request.getfixturevalue("large")
    result = QUERIES["card_misuse_scores"](spark, awkward_dir)
    assert "holder" in get_fixed_size_shuffle_keys(result)
    assert_same_rows(result, expected)


@pytest.mark.usefixtures("no_broadcast")
def test_sparse_join_shuffles_only_candidate_matches(spark):
    facts = make_df(spark, "id int", [(None,), (7,), *((n,) for n in range(2_000))])
    lookup = make_df(
        spark, "id bigint, note string", [(7, "a"), (7, "b"), (None, "c"), (2**40, "d")]
    )
    assert joins.split_by_bloom_filter(facts, lookup, "id")[0].count() < 10
    for how in ("left", "left_anti"):
        expected = to_multiset(facts.join(lookup, "id", how))
        assert to_multiset(joins.join_sparse(facts, lookup, "id", how)) == expected


@pytest.mark.usefixtures("large", "no_broadcast")
def test_large_log_merge_avoids_full_shuffle(spark, awkward_dir):
    assert sizes.estimate_task_count(Site(spark, awkward_dir).swipe_log) > 1
    assert "bit_or" in get_executed_plan(
        run_and_check_query(spark, "merge_log_dump", awkward_dir)
    )


@pytest.mark.usefixtures("large")
def test_companion_pairs_are_shuffled_once_by_ids_only(spark, awkward_dir):
    result = run_and_check_query(spark, "unbooked_account_suggestions", awkward_dir)
    keys = re.findall(
        r"hashpartitioning\((userid#\w+, companion_id.*?), \d+\)",
        get_executed_plan(result),
    )
    assert {re.sub(r"#\w+", "", key) for key in keys} == {"userid, companion_id"}


@pytest.mark.usefixtures("large")
def test_peak_load_partitions_scale_with_log_size(spark, awkward_dir):
    assert get_fixed_size_shuffle_keys(
        run_and_check_query(spark, "reader_peak_load", awkward_dir)
    ) == {"time", "date"}


@pytest.mark.usefixtures("large")
@pytest.mark.parametrize("name", ["site_occupancy", "card_visits"])
def test_visit_partitions_scale_with_log_size(spark, awkward_dir, name):
    assert get_fixed_size_shuffle_keys(
        run_and_check_query(spark, name, awkward_dir)
    ) == {"card_no"}


@pytest.mark.usefixtures("large")
def test_row_numbering_partitions_scale_with_log_size(spark, awkward_dir):
    df = materialize(spark.range(9_999, -1, -1))
    numbered, count = number_rows(df, ["id"])
    assert len(numbered.inputFiles()) == sizes.estimate_task_count(df) > 8
    assert count == numbered.filter("id = row_no").count() == 10_000
    run_and_check_query(spark, "estimate_lost_times", awkward_dir)


@pytest.mark.usefixtures("large")
def test_deduplicated_log_partitions_scale_with_batch_size(spark, tmp_path):
    batch = materialize(spark.range(10_000).selectExpr("id % 9000 AS id"))
    added = DeduplicatedLog(spark, str(tmp_path / "seen"), "id bigint").add_new(
        0, batch
    )
    assert len(added.inputFiles()) == sizes.estimate_task_count(batch) > 8
    assert values(added, "id") == list(range(9_000))


@pytest.mark.usefixtures("large")
def test_control_totals_partitions_scale_with_log_size(spark, awkward_dir):
    assert "id" in get_fixed_size_shuffle_keys(
        run_and_check_query(spark, "billing_control_totals", awkward_dir)
    )


@pytest.mark.usefixtures("large")
def test_all_swipe_outcome_shuffles_scale_with_log_size(spark, awkward_dir):
    result = run_and_check_query(spark, "swipe_outcomes", awkward_dir)
    assert "id" in get_fixed_size_shuffle_keys(result)
    assert not re.search(
        r"hashpartitioning\((id|_w0)#.*ENSURE_REQUIREMENTS", get_executed_plan(result)
    )


def test_cube_grouping_sets_are_not_shuffled_by_account(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["revenue_cube"](spark, awkward_dir))
    plan_above_expand = re.split("Generate inline|Expand", plan)[0]
    shuffles = re.findall("Exchange (.*)", plan_above_expand)
    assert len(shuffles) == 1 and "account" not in shuffles[0]
