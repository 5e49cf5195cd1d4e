"""Model tests using held-out months and synthetic logs with known patterns."""

from datetime import datetime, timedelta
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    ANNEX,
    APRIL,
    JANUARY,
    make_df,
    member,
    number_sheet_rows,
    offer,
    make_swipe,
)
from tests.comparison import to_multiset, run_sql, values
from trayledger.analytics.attendance import meal_attendance
from trayledger.functions.clock import midnight
from trayledger.models.affinity import affinity_rules
from trayledger.models.demand import forecast_demand
from trayledger.models.hours import infer_meal_hours
from trayledger.models.lapse import predict_lapses
from trayledger.models.misuse import misuse_scores
from trayledger.models.queries import card_misuse_scores
from trayledger.models.segments import MEAL_TIMES, diner_segments
from trayledger.site import Site
from trayledger.storage.scratch import materialize


@pytest.fixture(scope="module")
def site(spark, sample_data) -> Site:
    return Site(spark, str(sample_data / "sf0.1"))


@pytest.fixture(scope="module")
def attendance(site):
    return materialize(meal_attendance(site.swipes, site.members, site.tariffs))


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_forecast_beats_meal_mean_baseline_without_leakage(site):
    forecast = forecast_demand(site.swipes, site.members, site.tariffs, APRIL)
    counts = run_sql(site.data_dir, "SELECT date, meal, diners FROM {meal_headcounts}")
    assert set(to_multiset(forecast.drop("predicted"))) == {
        row for row in to_multiset(counts) if row[0] >= APRIL
    }
    train = counts.to_pandas().query("date < @APRIL")
    holdout = forecast.toPandas()
    baseline = holdout.meal.map(train.groupby("meal").diners.mean()).fillna(
        train.diners.mean()
    )
    assert (holdout.predicted - holdout.diners).abs().sum() < (
        baseline - holdout.diners
    ).abs().sum()

    train_swipes = site.swipes.filter(F.col("time") < midnight(APRIL))
    train_only_forecast = forecast_demand(
        train_swipes, site.members, site.tariffs, APRIL
    )
    assert to_multiset(train_only_forecast.drop("diners")) == to_multiset(
        forecast.drop("diners")
    )


def test_new_meal_is_forecast_from_serving_hours(make_site):
    site = make_site(
        members=[member(userid) for userid in range(6)],
        swipe_log=[
            make_swipe(userid, userid, f"2024-03-25 12:0{userid}")
            for userid in range(6)
        ],
        tariff_sheet=number_sheet_rows(
            offer("2024-03-25"),
            offer("2024-04-01", meal="feast", hours="12.00-12.01"),
            offer("2024-04-01", meal="garden party", reader_list="annex"),
            offer("2024-04-01", meal="night bite", hours="22.00-01.00"),
        ),
    )
    forecast = forecast_demand(site.swipes, site.members, site.tariffs, APRIL)
    assert values(forecast, "meal", "predicted") == [
        ("feast", 2.0),
        ("garden party", 6.0),
        ("night bite", 0.0),
    ]


def test_lapse_risk_beats_meal_count_baseline_without_leakage(attendance):
    predictions = predict_lapses(attendance, APRIL)
    march = predictions.toPandas()
    active_by_month = {
        n: set(values(attendance.filter(F.month("date") == n), "userid"))
        for n in (3, 4)
    }
    assert set(march.userid) == active_by_month[3]
    assert set(march.userid[march.lapsed]) == active_by_month[3] - active_by_month[4]
    assert march.risk.mean() == pytest.approx(march.lapsed.mean(), abs=0.03)
    assert area_under_roc(march.risk, march.lapsed) > area_under_roc(
        -march.meals, march.lapsed
    )

    train_only_predictions = predict_lapses(
        attendance.filter(F.col("date") < APRIL).repartition(3), APRIL
    )
    assert values(train_only_predictions, "userid", "risk") == values(
        predictions, "userid", "risk"
    )


def test_segment_inertia_does_not_exceed_largest_share_baseline(attendance):
    segments = diner_segments(attendance)
    diners = segments.toPandas()
    shares = diners[list(MEAL_TIMES)]

    def compute_inertia(groups: pd.Series) -> float:
        return (
            ((shares - shares.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    assert set(diners.segment) == {0, 1, 2, 3}
    assert compute_inertia(diners.segment) <= compute_inertia(
        shares.idxmax(axis="columns")
    )
    assert diners.groupby(list(MEAL_TIMES)).segment.nunique().max() == 1
    assert to_multiset(diner_segments(attendance.repartition(5))) == to_multiset(
        segments
    )


def test_meal_shares_are_bucketed_by_time_of_day_and_weekend(spark):
    times = ["01 10:59:59", "01 11:00", "01 16:59:59", "07 17:00", "05 08:00"]
    timestamps = [datetime.fromisoformat(f"2024-01-{time}") for time in times]
    rows = [(1, ts.date(), ts) for ts in timestamps] + [(2, JANUARY, timestamps[0])]
    attendance = make_df(
        spark, "userid bigint, date date, first_time timestamp_ntz", rows
    )
    assert to_multiset(diner_segments(attendance).drop("segment")) == {
        (1, 5, 0.2, 0.4, 0.2, 0.2): 1
    }


def test_affinity_rule_thresholds_are_inclusive(spark):
    diners_by_meal = {"soup": range(7), "tea": range(14), "lunch": range(14, 700)}
    rows = [
        (userid, JANUARY, meal)
        for meal, diners in diners_by_meal.items()
        for userid in diners
    ]
    rules = affinity_rules(
        make_df(spark, "userid bigint, date date, meal string", rows)
    )
    assert to_multiset(rules) == {
        (("soup",), "tea", 7, 0.01, 1.0, 50.0): 1,
        (("tea",), "soup", 7, 0.01, 0.5, 50.0): 1,
    }


def test_infers_meal_hours_and_classifies_sheet_errors(make_site):
    mondays = [str(JANUARY + timedelta(weeks=week)) for week in range(6)]
    minutes = [*range(12 * 60, 13 * 60, 2), 3 * 60]
    times = [
        f"{day} {minute // 60:02d}:{minute % 60:02d}"
        for day in mondays
        for minute in minutes
    ]
    site = make_site(
        swipe_log=[make_swipe(n, n, time) for n, time in enumerate(times)],
        tariff_sheet=number_sheet_rows(
            offer(mondays[0]),
            offer(mondays[1]),
            offer(mondays[2], hours="2.00-13.00"),
            offer("2024-01-23", day="22"),
        ),
    )
    result = (
        infer_meal_hours(site.swipes, site.tariffs, site.readers)
        .orderBy("date")
        .collect()
    )
    assert [row.finding for row in result] == (
        [
            "covered",
            "covered",
            "wrong_hours",
            "wrong_weekday",
            "missing_row",
            "no_sheet",
        ]
    )
    assert {(row.hours, row.meal, row.price, row.reader_alias) for row in result} == {
        ("12:00-12:59", "lunch", 30, "hall")
    }


def test_inferred_meals_reconstruct_held_out_tariff_sheet(site):
    without_april = materialize(site.tariffs.filter(F.col("period") != APRIL))
    inferred = infer_meal_hours(site.swipes, without_april, site.readers)
    april = inferred.filter(F.col("period") == APRIL).toPandas()
    join_keys = ["day", "device_name", "event_point_name", "meal"]
    expected = (
        site.tariffs.filter(F.col("period") == APRIL)
        .select(*join_keys)
        .distinct()
        .toPandas()
    )
    swipe_count = (
        site.swipes.filter(F.col("period") == APRIL).select("id").distinct().count()
    )
    assert set(april.finding) == {"no_sheet"}
    assert april.swipes.sum() > 0.9 * swipe_count
    assert april.merge(expected).swipes.sum() > 0.8 * swipe_count


def test_misuse_scores_rank_anomalous_days_above_busy_shared_card(make_site):
    rng = Random(3)
    days = [JANUARY + timedelta(days=offset) for offset in range(30)]
    usage_patterns = {1: ("07:30", {}), 2: ("19:00", ANNEX), 3: ("12:00", {})}
    events = [
        (userid, f"{day} {time}", reader)
        for day in days
        for userid, (time, reader) in usage_patterns.items()
    ]
    for day in days:
        for time, reader in rng.choices(
            list(usage_patterns.values()), k=rng.randint(20, 60)
        ):
            events.append((4, f"{day} {time}", reader))
    events += [(1, "2024-02-10 19:00", ANNEX), *[(3, "2024-02-11 12:00", {})] * 9]
    site = make_site(
        members=[member(userid) for userid in (1, 2, 3, 4)],
        swipe_log=[
            make_swipe(n, userid, ts, **reader)
            for n, (userid, ts, reader) in enumerate(events)
        ],
    )
    scores = misuse_scores(site.swipes, site.members).orderBy(F.desc("score")).collect()
    borrowed, overused = sorted(scores[:2], key=lambda row: row.userid)
    assert (borrowed.userid, borrowed.date.day, overused.userid, overused.date.day) == (
        1,
        10,
        3,
        11,
    )
    assert (
        min(borrowed.time_score, borrowed.place_score) > 0 == borrowed.frequency_score
    )
    assert overused.frequency_score > 0 > overused.time_score
    assert scores[2].score < borrowed.score / 2
    assert overused.suspicious and not scores[2].suspicious


def test_tariff_ending_an_hour_early_is_flagged_as_wrong_hours(make_site):
    minutes = [
        f"{minute // 60}:{minute % 60:02d}" for minute in range(12 * 60, 14 * 60)
    ]
    events = [(f"2024-01-{day} {time}", {}) for day in ("01", "08") for time in minutes]
    events += [(time, ANNEX) for time in minutes]
    site = make_site(
        swipe_log=[
            make_swipe(n, n, ts, **reader) for n, (ts, reader) in enumerate(events)
        ],
        tariff_sheet=number_sheet_rows(
            offer(hours="12.00-13.00"), offer("2024-01-08", hours="12.01-13.57")
        ),
    )
    result = infer_meal_hours(site.swipes, site.tariffs, site.readers)
    assert values(result, "unbilled_swipes", "finding", "hours", "complete") == [
        (3, "covered", "12:00-13:59", True),
        (59, "wrong_hours", "12:00-13:59", True),
        (120, "missing_row", "12:00-13:59", False),
    ]


@pytest.mark.parametrize(
    "earlier",
    [{"card_no": None}, {"card_no": "worn"}, {"card_no": "retired", "pin": None}],
)
def test_new_card_is_scored_against_holder_history(spark, make_site, earlier):
    days = [JANUARY + timedelta(days=offset) for offset in range(30)]
    events = [(1, f"{day} 07:30", earlier) for day in days]
    events += [
        *((2, f"{day} 19:00", ANNEX) for day in days),
        (1, "2024-02-10 19:00", ANNEX),
    ]
    site = make_site(
        members=[member(1), member(2)],
        card_register=number_sheet_rows({"card_no": "retired", "replaced_by": "c1"}),
        swipe_log=[
            make_swipe(n, userid, ts, **fields)
            for n, (userid, ts, fields) in enumerate(events)
        ],
    )
    top_anomaly = (
        card_misuse_scores(spark, site.data_dir).orderBy(F.desc("score")).first()
    )
    assert (top_anomaly.card_no, top_anomaly.userid, top_anomaly.other_days) == (
        "c1",
        1,
        30,
    )
    assert top_anomaly.score > 3
