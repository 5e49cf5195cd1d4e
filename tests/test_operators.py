"""Tests for generic operators: parity with brute force and partition balance under skew."""

from datetime import datetime, timedelta
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import JANUARY, make_df
from tests.comparison import to_multiset, values
from trayledger.audit.charges import find_double_taps
from trayledger.functions.clock import midnight
from trayledger.operators.graphs import (
    connected_components,
    resolve_chains,
    extend_paths,
)
from trayledger.operators.joins import broadcast_if_small, can_broadcast, join_lookup
from trayledger.operators.ranking import number_rows
from trayledger.operators.sequences import (
    skewed_key_predicate,
    with_previous,
    with_running_max,
    with_session,
)
from trayledger.operators.similarity import one_edit_pairs, substitution_join
from trayledger.operators.skew import hot_key_predicate
from trayledger.storage.scratch import materialize

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)

SHORT_WORDS = [
    "".join(letters) for n in (1, 2, 3, 4) for letters in product("aב😀", repeat=n)
]


def timestamp_at(offset_seconds: int) -> datetime:
    return datetime(2024, 3, 10, 1, 59) + timedelta(seconds=offset_seconds)


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", None]), st.integers(0, 200), st.booleans()),
        min_size=40,
    ),
    st.integers(1, 6),
)
def test_previous_value_is_found_across_slices(spark, events, lookback_seconds):
    rows = [
        ((i - 20) * 50_000, key, timestamp_at(second), i if has_value else None)
        for i, (key, second, has_value) in enumerate(events + events[:10])
    ]
    expected = []
    for row_id, key, time, _ in rows:
        candidates = [
            (t, n, value)
            for n, k, t, value in rows
            if k == key and value is not None and (t, n) < (time, row_id)
            if (time - t).total_seconds() <= lookback_seconds
        ]
        prev_time, _, prev_value = max(candidates, default=(None, None, None))
        expected.append(
            (row_id, prev_value, prev_time and (time - prev_time).total_seconds())
        )
    df = make_df(spark, "id bigint, key string, time timestamp_ntz, value int", rows)
    for is_skewed in (None, F.col("key") == "a", F.lit(True)):
        result = with_previous(
            df, ["key"], F.col("value"), lookback_seconds, crowded=is_skewed
        )
        assert values(result, "id", "previous", "gap_seconds") == expected


def test_hot_key_within_one_second_is_split_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    key = F.when(F.col("id") % 300 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 30_000_000, 100).withColumns(
        {"key": key, "time": midnight(JANUARY)}
    )
    result = with_previous(
        df, ["key"], F.col("id"), 60, crowded=skewed_key_predicate(df, ["key"], 60)
    )
    partition_stats = result.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("previous") == F.col("id") - 300).alias("hits"),
    )
    assert sum(values(partition_stats, "hits")) == 100_000 - 1
    assert max(values(partition_stats, "rows")) < 300_000 / 4


@few_examples
@given(
    st.dictionaries(st.integers(-(2**63), 2**63 - 1), st.integers(0, 999), min_size=30)
)
def test_running_max_handles_arbitrary_keys(spark, value_by_key):
    expected = [
        (key, max(v for k, v in value_by_key.items() if k <= key))
        for key in sorted(value_by_key)
    ]
    df = make_df(spark, "key bigint, value int", value_by_key.items())
    assert (
        values(with_running_max(df, "key", "value", "high"), "key", "high") == expected
    )


def test_sessionization_handles_nested_intervals(spark):
    seconds = [(0, 90), (5, 6), (100, 100), (111, 111)]
    intervals = [
        ("a", timestamp_at(start), timestamp_at(end)) for start, end in seconds
    ]
    df = make_df(
        spark,
        "key string, first_time timestamp_ntz, last_time timestamp_ntz",
        intervals,
    )
    assert values(with_session(df, "key", gap=10), "session") == [0, 0, 0, 1]


def test_resolve_chains_handles_long_chains_hubs_and_cycles(spark):
    chain = {node: node + 1 for node in range(700)}
    hub = dict.fromkeys(range(1000, 1300), 0)
    cycles = {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2001, 2004: 2001}
    paths = resolve_chains(
        make_df(spark, "node int, successor int", (chain | hub | cycles).items())
    )
    assert values(paths, "node", "target", "hops") == [
        *((node, 700, 700 - node) for node in chain),
        *((node, 700, 701) for node in hub),
        *((node, None, None) for node in cycles),
    ]


def test_connected_components_of_random_path_and_star(spark):
    path = Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, n) for n in range(500, 600)),
        (7, 7),
    ]
    result = connected_components(
        make_df(spark, "a bigint, b bigint", edges + edges[:9])
    )
    assert values(result, "node", "component") == [
        *((node, 0) for node in range(1, 300)),
        *((node, 500) for node in [*range(501, 600), 999]),
    ]


def single_char_deletions(word: str) -> list[str]:
    return [word[:i] + word[i + 1 :] for i in range(len(word))]


def mismatch_positions(a: str, b: str) -> list[int]:
    return [i + 1 for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []


def test_one_edit_pairs_finds_all_matches_within_blocks_only(spark):
    words = [*SHORT_WORDS, "x" * 2000 + "a", "x" * 2000 + "b"]
    expected = {
        (1, *sorted((a, b))): 1
        for a, b in combinations(words, 2)
        if abs(len(a) - len(b)) <= 1
        if a in single_char_deletions(b)
        or b in single_char_deletions(a)
        or len(mismatch_positions(a, b)) == 1
    }
    df = make_df(
        spark, "block int, text string", [*((1, word) for word in words), (2, "a")]
    )
    assert to_multiset(one_edit_pairs(df, "block")) == expected


def test_substitution_join_returns_mismatch_position(spark):
    expected = {
        (a, b, *positions): 1
        for a, b in product(SHORT_WORDS, SHORT_WORDS)
        if len(positions := mismatch_positions(a, b)) == 1
    }
    left = make_df(spark, "a string", zip(SHORT_WORDS))
    result = substitution_join(left, "a", left.toDF("b"), "b")
    assert to_multiset(result.select("a", "b", "position")) == expected


def largest_partition_share(df) -> float:
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def skewed_facts(spark):
    """Build a fact table where a third of the rows share one key and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 5000)
    return spark.range(0, 120_000, numPartitions=8).select(key.alias("key"))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    facts = skewed_facts(spark)
    lookup = spark.range(6000).withColumn("key", F.col("id") % 4000)
    assert to_multiset(join_lookup(facts, lookup, ["key"], how)) == to_multiset(
        facts.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_has_less_skew_than_plain_join(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    facts = skewed_facts(spark)
    lookup = spark.range(5000).toDF("key")
    assert largest_partition_share(facts.join(lookup, "key", "left")) > 1 / 3
    assert largest_partition_share(join_lookup(facts, lookup, ["key"], "left")) < 1 / 4


def test_only_materialized_tables_within_threshold_are_broadcast(spark, configure):
    lazy_df = spark.range(10_000)
    materialized_df = materialize(lazy_df)
    assert can_broadcast(materialized_df)
    assert not can_broadcast(lazy_df)
    configure("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert not can_broadcast(materialized_df)


@pytest.mark.parametrize("nested", [False, True])
def test_small_file_with_large_uncompressed_size_is_not_broadcast(
    spark, capsys, nested
):
    name = F.lit("x" * 20_000)
    lookup = materialize(
        spark.range(3_000).withColumn(
            "name", F.array(F.struct(name)) if nested else name
        )
    )
    facts = spark.range(10**9)
    assert not can_broadcast(lookup)
    assert can_broadcast(lookup.select("id"))
    facts.join(broadcast_if_small(lookup), "id").explain()
    join_lookup(
        facts, lookup, ["id"], key_counts=lookup.groupBy("id").count()
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_hot_key_predicate_flags_all_keys_that_would_skew_a_partition(spark, configure):
    configure("spark.sql.shuffle.partitions", "2000")
    counts = spark.range(5_000).withColumn(
        "count", F.when(F.col("id") < 3_000, 10**6).otherwise(2_000)
    )
    assert counts.filter(hot_key_predicate(counts, ["id"], 1_000)).count() == 3_000


@pytest.mark.usefixtures("no_broadcast")
def test_paths_to_hub_node_are_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    paths = spark.range(1, 50_000, numPartitions=32).selectExpr(
        "id AS node", "0L AS target", "1L AS hops", "false AS ended"
    )
    assert largest_partition_share(extend_paths(paths, paths)) < 1 / 3


def test_burst_from_one_payer_and_reader_is_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    string_cols = [
        "meal",
        "device_name",
        "event_point_name",
        "name",
        "lastname",
        "ophone",
    ]
    burst = spark.range(80_000).selectExpr(
        "id",
        "timestampadd(SECOND, id DIV 1000, TIMESTAMP_NTZ '2024-01-01 12:00:00') AS time",
        "DATE '2024-01-01' AS date",
        "true AS p2",
        "1 AS amount",
        *(f"'same' AS {name}" for name in string_cols),
    )
    double_taps = find_double_taps(burst)
    assert double_taps.filter("previous_id = id - 1").count() == 79_999
    assert largest_partition_share(double_taps) < 1 / 3


def test_rows_are_numbered_consecutively_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered, count = number_rows(spark.range(5_000).repartition(3), [F.desc("id")])
    assert count == numbered.filter("row_no = 4999 - id").count() == 5_000
