"""Compare every query with its reference SQL definition on sample, edge-case and empty data."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.builders import write_tables
from tests.comparison import assert_same_rows, run_sql
from trayledger.catalog import QUERIES
from trayledger.definitions import list_definition_names, load_definition

SITES = ("sample", "awkward", "empty")
_MAX_CONCURRENCY = 6


def check_query(spark, name: str, data_dir: str) -> int:
    """Run a query, compare it with its SQL definition if it has one, and return the row count."""
    result = QUERIES[name](spark, data_dir)
    if name not in list_definition_names():
        return result.toArrow().num_rows
    expected = run_sql(data_dir, load_definition(name))
    assert_same_rows(result, expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def outcomes(
    request, spark, sample_data, awkward_dir, tmp_path_factory
) -> dict[tuple, Future]:
    """Run the selected cases concurrently, because a single case leaves most cores idle."""
    data_dirs = {
        "sample": str(sample_data / "sf0.001"),
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), readers=[]),
    }
    cases = [
        (item.callspec.params["site"], item.callspec.params["name"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        return {
            (site, name): pool.submit(check_query, spark, name, data_dirs[site])
            for site, name in cases
        }


@pytest.mark.parametrize("site", SITES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(outcomes, site, name):
    row_count = outcomes[site, name].result()
    if site == "empty":
        assert row_count == 0
    elif site == "awkward":
        assert row_count > 0


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "identify_members",
        "charge_meals",
        "first_match_lookup",
        "unknown_card_worklist",
        "card_owner_suggestions",
        "member_quality_audit",
        "access_review",
        "stream_meal_charges",
    ],
)
def test_results_do_not_depend_on_broadcast_joins(spark, awkward_dir, name):
    assert check_query(spark, name, awkward_dir) > 0


@pytest.mark.parametrize(
    "name", ["door_flows", "card_sharing_alerts", "stream_queue_waits"]
)
def test_results_do_not_depend_on_skew_threshold(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr("trayledger.operators.sequences._CROWDED_SLICE_ROWS", 1)
    assert check_query(spark, name, awkward_dir) > 0
