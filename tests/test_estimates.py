"""Compare sketch-based and sample-based estimates with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.builders import FEBRUARY, JANUARY, MARCH
from tests.comparison import to_multiset, run_sql, values
from trayledger.analytics import queries, revenue, sketches
from trayledger.audit.log import estimate_lost_times
from trayledger.functions.clock import wall_seconds
from trayledger.site import Site


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.1")


def test_approx_distinct_cards_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT period, device_name, count(*), count(DISTINCT card_no)
           FROM {load_swipes} WHERE card_no <> '' GROUP BY CUBE (period, device_name)""",
    )
    expected = {row[:3]: row[3] for row in to_multiset(exact)}
    actual = {
        row[:3]: row[3]
        for row in to_multiset(queries.approx_distinct_cards(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_month_overlap_estimates_when_cardinality_exceeds_sketch_capacity(spark):
    cards_by_period = {
        JANUARY: range(300_000),
        FEBRUARY: range(200_000, 450_000),
        MARCH: range(3),
    }
    january, february, march = (
        spark.range(ids.start, ids.stop).select(
            F.lit(period).alias("period"), F.col("id").cast("string").alias("card_no")
        )
        for period, ids in cards_by_period.items()
    )
    rows = sketches.estimate_returning_cards(
        january.union(february).union(march).union(march)
    ).collect()
    assert len(rows) == 3
    for period_a, period_b, *estimates in rows:
        a = set(cards_by_period[period_a])
        b = set(cards_by_period[period_b])
        assert period_a < period_b
        assert estimates == pytest.approx(
            [len(a | b), len(a & b), len(a - b)], abs=len(a | b) / 20
        )


def test_arrival_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT meal, dow, list(epoch(time::TIME)::INTEGER ORDER BY time::TIME)
           FROM (SELECT DISTINCT id, meal, dow, time
                 FROM {timed_swipes} JOIN {swipe_tariffs} USING (id))
           GROUP BY ALL""",
    )
    expected = {row[:2]: row[2] for row in to_multiset(exact)}
    rows = queries.approx_arrival_quantiles(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for meal, dow, count, *estimates in rows:
        arrivals = expected[meal, dow]
        tolerance = 0.005 * count + 1
        assert count == len(arrivals)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(arrivals, estimate) + 1
            max_rank = bisect_right(arrivals, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_frequent_cards_respect_both_thresholds(spark, sample_data, size):
    sample_dir = str(sample_data / size)
    card_counts_sql = (
        "SELECT card_no, count(*) FROM swipe_log WHERE card_no <> '' GROUP BY card_no"
    )
    counts = dict(to_multiset(run_sql(sample_dir, card_counts_sql)).keys())
    total = sum(counts.values())
    rows = queries.approx_frequent_cards(spark, sample_dir).collect()
    assert {card for card in counts if counts[card] >= total * 0.002} <= {
        r.card_no for r in rows
    }
    for row in rows:
        assert row.total == total
        assert (
            counts[row.card_no]
            >= total * 0.001
            >= abs(row.estimate - counts[row.card_no])
        )


def test_audit_sample_is_unbiased_and_deterministic(spark, sample_data):
    site = Site(spark, str(sample_data / "sf0.01"))
    sample = revenue.sample_charges(site.charges)
    assert to_multiset(sample) == to_multiset(
        revenue.sample_charges(site.charges.repartition(3, "hm"))
    )
    charges = run_sql(
        site.data_dir,
        "SELECT period, income, id, date, meal, ophone, amount FROM {charge_meals}",
    )
    assert to_multiset(sample.drop("stratum_size", "weight")) <= to_multiset(charges)

    strata = (
        charges.to_pandas()
        .groupby(["period", "income"])["amount"]
        .agg(["size", "var", "sum"])
    )
    sample_sizes = strata["size"].clip(upper=50)
    actual_sizes = sample.groupBy("period", "income", "stratum_size").count()
    assert values(actual_sizes, *actual_sizes.columns) == [
        (*stratum, size, sample_sizes[stratum])
        for stratum, size in strata["size"].items()
    ]
    variance = (
        strata["size"] * (strata["size"] - sample_sizes) * strata["var"] / sample_sizes
    ).sum()
    (estimate,) = sample.agg(F.sum(F.col("weight") * F.col("amount"))).first()
    assert abs(estimate - strata["sum"].sum()) <= 5 * math.sqrt(variance)


def test_most_held_out_times_are_imputed_within_ten_minutes(spark, data_dir):
    swipe_log = Site(spark, data_dir).swipe_log
    is_held_out = F.pmod(F.xxhash64("id"), F.lit(100)) == 0
    imputed = estimate_lost_times(
        swipe_log.withColumn("time", F.when(~is_held_out, F.col("time")))
    )
    ground_truth = swipe_log.filter(is_held_out & (F.year("time") > 2000))
    error_seconds = F.abs(wall_seconds("estimated_time") - wall_seconds("time"))
    joined = ground_truth.join(imputed.select("id", "estimated_time"), "id", "left")
    assert joined.agg(F.count_if(error_seconds <= 600) / F.count("*")).first()[0] > 0.9
