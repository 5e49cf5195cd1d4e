"""Tests that bucketed clustering matches brute-force pairwise comparison within each bucket."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import values
from tests.llm.corpus import reference_connected_components
from trayledger.llm import linking
from trayledger.llm.components import find_components
from trayledger.llm.linking import Comparison, TaskSizes, cluster_items
from trayledger.storage.scratch import materialize

ITEM_SCHEMA = "id bigint, origin bigint, buckets array<bigint>, probe bigint"


def make_numeric_comparison(tolerance: int, probe_distance: int = 0) -> Comparison:
    """Build a comparison that matches items whose origins differ by at most `tolerance`."""

    class NumericMatcher:
        def __init__(self, contents):
            self.numbers = [content.as_py() for content in contents]

        def similar_to(self, content):
            return lambda index: abs(self.numbers[index] - content.as_py()) <= tolerance

    return Comparison(
        lambda requested_df: requested_df.toDF("id", "content"),
        NumericMatcher,
        probe_distance,
    )


@pytest.mark.parametrize("links_per_task", [1_000, 10])
def test_single_task_and_distributed_components_match_reference(spark, links_per_task):
    rng = Random(1)
    path = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:]),
        *(tuple(rng.choices(range(50, 150), k=2)) for _ in range(60)),
    ]
    expected = reference_connected_components(range(-30, 150), edges)
    components_df = find_components(
        make_df(spark, "a bigint, b bigint", edges), len(edges), links_per_task
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.usefixtures("no_broadcast")
def test_pivots_tiles_probes_and_batch_boundaries_preserve_connectivity(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rng = Random(2)
    items = [
        (
            item_id,
            origin,
            [rng.randrange(3), rng.randrange(3, 90)],
            rng.randrange(-8, 8),
        )
        for item_id, origin in enumerate(rng.sample(range(1_500), 400))
    ]
    edges = [
        (a[1], b[1])
        for a, b in combinations(items, 2)
        if {*a[2]} & {*b[2]}
        and abs(a[1] - b[1]) <= 25
        and ((a[3] ^ b[3]) % 2**64).bit_count() <= 2
    ]
    components = reference_connected_components((item[1] for item in items), edges)
    items_df = materialize(make_df(spark, ITEM_SCHEMA, items))
    clusters_df = cluster_items(
        items_df, make_numeric_comparison(25, probe_distance=2), TaskSizes(tile_rows=16)
    )
    assert dict(clusters_df.collect()) == {
        i: components[origin] for i, origin, *_ in items if components[origin] != origin
    }


def test_skewed_bucket_is_split_across_tiles_with_linear_work(spark, monkeypatch):
    tile_sizes = []
    original_compare = linking._compare

    def spy_compare(assignments_df, *args):
        tile_sizes.extend(values(assignments_df.groupBy("tile").count(), "count"))
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(linking, "_compare", spy_compare)
    bucket = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    items_df = spark.range(30_000).select(
        "id", "id", F.array(bucket), F.lit(0).cast("bigint")
    )
    items_df = materialize(items_df.toDF("id", "origin", "buckets", "probe"))
    clusters_df = cluster_items(items_df, make_numeric_comparison(30_000), TaskSizes())
    assert values(clusters_df, "id", "first") == [
        (item_id, 0) for item_id in range(3, 30_000, 3)
    ]
    assert sum(tile_sizes) < 10_100
    assert max(tile_sizes) < 2_000


def test_items_with_negative_ids_are_compared_with_their_pivot(spark):
    items_df = materialize(
        make_df(spark, ITEM_SCHEMA, [(-9, 1, [0], 0), (-5, 2, [0], 0)])
    )
    assert values(
        cluster_items(items_df, make_numeric_comparison(1), TaskSizes()), "id", "first"
    ) == [(-5, 1)]
