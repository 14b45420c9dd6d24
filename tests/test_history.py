"""Versions of counts, and totals as they were known, whatever order files arrive in."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelstats.operators import feed as feed_ops
from panelstats.plans import feed_history as fh
from panelstats.sources import tables

from .conftest import as_bag

FEED = tables.SCHEMAS[tables.COUNTY_DAILY]
DAY = dt.date(2021, 5, 1)


def loaded(hours: int) -> dt.datetime:
    return dt.datetime(2021, 5, 2, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def row(hours: int, cases, deaths=0, geo=1, day=DAY, state="S1"):
    return (day, "One", state, geo, cases, deaths, loaded(hours))


def merged(spark, files, path):
    for rows in files:
        found = fh.merge_history(spark.createDataFrame(rows, FEED), path)
    return found


def test_a_late_delivery_splits_a_version(spark, scratch_dir):
    """10 is confirmed at hour 5; a file that arrives last says 12 at hour 3."""
    path = os.path.join(scratch_dir, "history")
    merged(spark, [[row(1, 10), row(5, 10), row(8, 15)]], path)
    found = merged(spark, [[row(3, 12)]], path).orderBy("version").collect()
    assert [(r.version, r.confirmed_cases) for r in found] == [(1, 10), (2, 12), (3, 10), (4, 15)]
    assert [r.valid_from for r in found][1:] == [r.valid_to for r in found][:-1]
    assert found[-1].valid_to is None


def test_files_in_any_order_give_the_same_history(spark, scratch_dir):
    files = [
        [row(1, 10), row(2, 10), row(2, 9)],
        [row(4, 10), row(3, 12, None), row(3, 12)],
        [row(6, 12), row(5, 12, None), row(5, -1), row(7, None), row(9, 4, day=dt.date(2021, 4, 30))],
    ]
    orders = [(0, 1, 2), (2, 1, 0), (1, 2, 0, 1)]
    found = [as_bag(merged(spark, [files[i] for i in order], os.path.join(scratch_dir, str(n))).collect()) for n, order in enumerate(orders)]
    assert found[0] == found[1] == found[2]
    assert [(v[2], v[3], v[4]) for v in found[0] if v[1] == DAY] == [(1, 10, 0), (2, 12, 0), (3, 10, 0), (4, 12, None), (5, 12, 0)]


def test_history_gives_back_any_past_snapshot(spark, small_dir, scratch_dir):
    feed = tables.county_daily(spark, small_dir)
    history = fh.merge_history(feed, os.path.join(scratch_dir, "history"))
    for moment in ("2021-03-14 05:06:07", "2022-01-01 00:00:00"):
        t = F.lit(moment).cast("timestamp")
        then = feed_ops.current_rows(feed.where(F.col("loaded_at") <= t), labels=()).drop("loaded_at")
        assert as_bag(fh.counts_as_of(history, t).collect()) == as_bag(then.collect())


MONTHS = [(2020 + m // 12, m % 12 + 1) for m in range(4)]
DELIVERIES = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(MONTHS), st.integers(1, 28), st.integers(0, 3), st.integers(0, 9), st.none() | st.integers(0, 3), st.sampled_from("AB")),
    min_size=1,
    max_size=12,
)


def as_known_by_hand(rows) -> list[tuple]:
    """Every month end's snapshot, built from all rows."""
    key = lambda d: d.year * 12 + d.month - 1
    first = lambda n: dt.date(n // 12, n % 12 + 1, 1)
    out = []
    last = max(key(r[6]) for r in rows)
    for known in range(min(key(r[0]) for r in rows), last + 1):
        for report in range(min(key(r[0]) for r in rows), known + 1):
            best = {}
            for day, _, state, geo, cases, deaths, at in rows:
                if key(at) <= known and key(day) <= report:
                    rank = (day, at, cases, -1 if deaths is None else deaths, state)
                    best[geo] = max(best.get(geo, rank), rank)
            for state in {b[4] for b in best.values()}:
                own = [b for b in best.values() if b[4] == state]
                out.append((state, first(report), first(known), sum(b[2] for b in own), sum(max(b[3], 0) for b in own), len(own)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(DELIVERIES)
def test_totals_as_known_match_a_snapshot_for_every_month(spark, deliveries):
    rows = []
    for geo, (year, month), day, late, cases, deaths, state in deliveries:
        date = dt.date(year, month, day)
        at = dt.datetime(year, month, day, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=31 * late)
        rows.append((date, "c", state, geo, cases, deaths, at))
    feed = spark.createDataFrame(rows, FEED)
    assert as_bag(fh.totals_as_known(fh.month_end_rows(feed)).collect()) == as_bag(as_known_by_hand(rows))
