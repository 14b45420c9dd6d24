"""County feed: validation, current rows, incremental merge, county algorithms."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstats.operators import feed as feed_ops
from panelstats.plans import county_analyses as ca
from panelstats.plans import county_jobs as cj
from panelstats.sources import tables

from .conftest import as_bag

D = dt.date
UTC = dt.timezone.utc
FEED_SCHEMA = tables.SCHEMAS[tables.COUNTY_DAILY]


def ts(day: dt.date, hour: int = 10) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def row(geo, day, cases, deaths=0, loaded=None, state="S1", county="One County"):
    loaded = loaded or ts(day + dt.timedelta(days=1))
    return (day, county, state, geo, cases, deaths, loaded)


def odd_feed():
    """A feed with the feed's known faults, made up for the test."""
    d1, d2, d3, d4 = (D(2021, 3, i) for i in (1, 2, 3, 5))
    return [
        row(1, d1, 10),
        row(1, d2, 12),
        row(1, d2, 12),  # exact repeat
        row(1, d3, 11, loaded=ts(D(2021, 3, 20))),  # late revision, lower count, wins
        row(1, d3, 15),
        row(1, d4, 20, deaths=None),
        row(1, d4, 20, deaths=1, loaded=ts(D(2021, 3, 6))),  # same time: larger deaths wins
        row(2, d1, 5, state="S2"),
        row(2, d2, -1, state="S2"),  # placeholder
        row(2, d3, None, state="S2"),  # missing cases
        row(2, D(2022, 3, 3), 9, state="S2", loaded=ts(D(2021, 3, 4))),  # date typed a year late
        row(None, d2, 3, county="Unknown"),
        row(3, d2, 7, deaths=-2, state="S2"),
    ]


@pytest.fixture
def feed(spark):
    return spark.createDataFrame(odd_feed(), FEED_SCHEMA)


def test_rejections_take_the_first_reason_and_partition_the_feed(feed):
    rejected = feed_ops.rejected_rows(feed)
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["future_date", "missing_cases", "missing_geo_id", "negative_count", "negative_count"]
    assert rejected.count() + feed_ops.accepted_rows(feed).count() == feed.count()


def test_latest_delivery_wins(feed):
    cur = {(r["geo_id"], r["date"]): r for r in feed_ops.current_rows(feed).collect()}
    assert set(cur) == {(1, D(2021, 3, 1)), (1, D(2021, 3, 2)), (1, D(2021, 3, 3)), (1, D(2021, 3, 5)), (2, D(2021, 3, 1))}
    assert cur[(1, D(2021, 3, 3))]["confirmed_cases"] == 11
    assert cur[(1, D(2021, 3, 5))]["deaths"] == 1


def test_current_rows_ignore_arrival_order(spark):
    rows = odd_feed()
    a = feed_ops.current_rows(spark.createDataFrame(rows, FEED_SCHEMA))
    b = feed_ops.current_rows(spark.createDataFrame(list(reversed(rows)), FEED_SCHEMA).repartition(3))
    assert as_bag(a.collect()) == as_bag(b.collect())


def test_incremental_merge_resumes_and_reruns_unchanged(spark, feed, scratch_dir):
    out = os.path.join(scratch_dir, "merge")
    cj.merge_delivery_days(spark, feed, out, days_per_commit=1, stop_after_commits=2)
    committed = spark.read.parquet(os.path.join(out, "commits")).count()
    assert committed == 2
    final = cj.merge_delivery_days(spark, feed, out, days_per_commit=1)
    want = as_bag(feed_ops.current_rows(feed).select(*feed_ops.CURRENT_COLUMNS).collect())
    assert as_bag(final.collect()) == want
    again = cj.merge_delivery_days(spark, feed, out, days_per_commit=1)
    assert as_bag(again.collect()) == want
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert quarantined == feed_ops.rejected_rows(feed).count()


def test_upsert_replay_changes_nothing(spark, feed, scratch_dir):
    path = os.path.join(scratch_dir, "current")
    cur = feed_ops.current_rows(feed)
    first = as_bag(cj.upsert_current(cur, path).collect())
    assert as_bag(cj.upsert_current(cur, path).collect()) == first


def test_rollup_carries_counties_forward(spark):
    # Made-up counties: 1 reports on days 1 and 3, 2 only on day 2.
    rows = [row(1, D(2021, 1, 1), 10), row(2, D(2021, 1, 2), 5, deaths=None), row(1, D(2021, 1, 3), 12, deaths=2)]
    cur = feed_ops.current_rows(spark.createDataFrame(rows, FEED_SCHEMA))
    got = {r["date"]: (r["confirmed_cases"], r["deaths"], r["counties_reporting"]) for r in ca.state_rollup_from_counties(cur).collect()}
    assert got == {D(2021, 1, 1): (10, 0, 1), D(2021, 1, 2): (15, 0, 1), D(2021, 1, 3): (17, 2, 1)}


def test_seven_day_average_spans_calendar_days(spark):
    rows = [row(1, D(2021, 1, 1), 0), row(1, D(2021, 1, 5), 14), row(1, D(2021, 1, 9), 28)]
    cur = feed_ops.current_rows(spark.createDataFrame(rows, FEED_SCHEMA))
    out = {r["date"]: (r["confirmed_cases"], r["new_cases_7d_avg"]) for r in ca.county_seven_day_average(cur).collect()}
    assert len(out) == 9
    assert out[D(2021, 1, 4)] == (0, None)
    assert out[D(2021, 1, 8)] == (14, pytest.approx(2.0))
    assert out[D(2021, 1, 9)] == (28, pytest.approx(4.0))


def _isotonic_brute(y):
    n = len(y)
    return [max(min(np.mean(y[j : k + 1]) for k in range(i, n)) for j in range(0, i + 1)) for i in range(n)]


def test_monotone_repair_matches_the_closed_form(spark):
    rng = np.random.default_rng(7)
    rows = []
    for geo in (1, 2, 3):
        values = np.cumsum(rng.integers(-5, 10, size=15))
        values = values - min(values.min(), 0)
        rows += [row(geo, D(2021, 1, 1) + dt.timedelta(days=i), int(v)) for i, v in enumerate(values)]
    cur = feed_ops.current_rows(spark.createDataFrame(rows, FEED_SCHEMA))
    got = ca.monotone_repair(cur).collect()
    for geo in (1, 2, 3):
        series = sorted((r for r in got if r["geo_id"] == geo), key=lambda r: r["date"])
        y = [r["confirmed_cases"] for r in series]
        fit = [r["repaired_cases"] for r in series]
        assert fit == pytest.approx(_isotonic_brute(y))
        assert sum(fit) == pytest.approx(sum(y))
        assert all(a <= b + 1e-9 for a, b in zip(fit, fit[1:]))


def _trim_brute(deltas):
    alive = list(range(len(deltas)))
    out = {}
    rnd = 0
    while len(alive) > 1:
        rnd += 1
        vals = [deltas[i] for i in alive]
        mean = sum(vals) / len(vals)
        sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))
        if sd == 0:
            break
        gone = [i for i in alive if abs((deltas[i] - mean) / sd) > 3]
        if not gone:
            break
        for i in gone:
            out[i] = (rnd, (deltas[i] - mean) / sd)
        alive = [i for i in alive if i not in gone]
    return out


def test_iterative_trim_matches_a_plain_loop(spark):
    deltas = [1] * 30 + [50, 2, 1, 9, 1, 1, 300, 1, 0, 2] + [1] * 10
    counts = np.concatenate([[100], 100 + np.cumsum(deltas)])
    rows = [row(1, D(2021, 1, 1) + dt.timedelta(days=i), int(v)) for i, v in enumerate(counts)]
    cur = feed_ops.current_rows(spark.createDataFrame(rows, FEED_SCHEMA))
    got = {(r["date"] - D(2021, 1, 2)).days: (r["round"], r["zscore"]) for r in ca.iterative_outlier_trim(cur).collect()}
    want = _trim_brute(deltas)
    assert set(got) == set(want) and len(want) >= 2
    for i, (rnd, z) in want.items():
        assert got[i][0] == rnd and got[i][1] == pytest.approx(z)


def _rank_ok(values, v, q, tol):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    first = s.index(v) + 1
    last = n - s[::-1].index(v)
    return first - tol * n <= target <= last + tol * n


def test_approx_quantiles_are_within_rank_error(spark, small_dir):
    cur = feed_ops.current_rows(tables.county_daily(spark, small_dir))
    deltas = {}
    for r in ca.county_changes(cur).where("confirmed_cases_day IS NOT NULL").collect():
        deltas.setdefault(r["geo_id"], []).append(r["confirmed_cases_day"])
    for r in ca.approx_delta_quantiles(cur).collect():
        vals = deltas[r["geo_id"]]
        assert r["n"] == len(vals)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert _rank_ok(vals, v, q, 0.01)


def test_approx_distinct_is_within_five_percent(spark, small_dir):
    feed = tables.county_daily(spark, small_dir)
    exact = {r["state_name"]: r["n"] for r in feed.groupBy("state_name").agg(F.countDistinct("geo_id").alias("n")).collect()}
    for r in ca.approx_distinct_counties(feed).collect():
        n = exact[r["state_name"]]
        assert abs(r["counties_estimate"] - n) <= 0.05 * n


def test_learned_expectations_beat_a_flat_mean_on_held_out_days(spark):
    # A made-up county that reports weekends on Mondays, with one planted spike.
    rng = np.random.default_rng(3)
    start = D(2021, 1, 4)  # a Monday
    days = [start + dt.timedelta(days=i) for i in range(140)]
    weekday_level = [30, 10, 10, 10, 10, 0, 0]
    changes = [weekday_level[d.weekday()] + int(rng.integers(-2, 3)) for d in days]
    spike_day = 120
    changes[spike_day] += 200
    counts = np.cumsum(changes)
    rows = [row(1, d, int(c)) for d, c in zip(days, counts)]
    cur = feed_ops.current_rows(spark.createDataFrame(rows, FEED_SCHEMA))
    out = sorted(ca.learned_expected_changes(cur).collect(), key=lambda r: r["date"])
    held_out = [r for i, r in enumerate(out) if i >= 70 and i != spike_day and r["expected_change"] is not None]
    model_err = np.mean([abs(r["confirmed_cases_day"] - r["expected_change"]) for r in held_out])
    flat = np.mean(changes[:70])
    flat_err = np.mean([abs(r["confirmed_cases_day"] - flat) for r in held_out])
    assert model_err < 0.3 * flat_err
    flagged = [i for i, r in enumerate(out) if r["is_unexpected"]]
    assert spike_day in flagged
    assert len(flagged) <= 3


def test_reporting_lag_counts_first_arrivals_only(spark):
    def d(day):
        return D(2021, 3, day)

    rows = [
        row(7, d(1), 1, loaded=ts(d(2))),
        row(7, d(2), 2, loaded=ts(d(4))),
        row(7, d(2), 3, loaded=ts(d(10))),  # revision: its delay does not count
        row(7, d(3), 4, loaded=ts(d(4))),
        row(7, d(3), 4, loaded=ts(d(4))),  # exact repeat
        row(7, d(8), 5, loaded=ts(d(12))),
        row(7, d(9), 6, loaded=ts(d(14)), state="S2"),
        row(7, d(10), 7, loaded=ts(d(9))),  # dated after its delivery: rejected
        row(7, d(11), -1, loaded=ts(d(30))),  # placeholder: rejected
    ]
    out = ca.county_reporting_lag(spark.createDataFrame(rows, FEED_SCHEMA), recent_days=3).collect()
    assert len(out) == 1
    r = out[0].asDict()
    assert (r["state_name"], r["days_reported"], r["max_lag_days"]) == ("S2", 5, 5)
    assert r["median_lag_days"] == 2.0
    assert math.isclose(r["p90_lag_days"], 4.6)
    assert (r["recent_median_lag_days"], r["earlier_median_lag_days"], r["lag_trend_days"]) == (4.5, 1.0, 3.5)
