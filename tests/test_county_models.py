"""Reproduction numbers and seasons against plain versions; shares of unassigned counts."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from panelstats.operators import feed as feed_ops
from panelstats.plans import county_models as cm
from panelstats.plans import state_analyses as sa
from panelstats.sources import tables


def chance_below(shape: int, x: float) -> float:
    """Gamma distribution function, summed from the smallest terms on in logarithms."""
    return 1 - math.fsum(math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in range(shape))


@pytest.mark.parametrize("cases", [0, 1, 7, 148, 149, 150, 2_000, 60_000])
def test_interval_ends_are_exact_to_a_thousandth(spark, cases):
    ends = spark.range(1).select(cm._quantile(cm.F.lit(cases + 1), 0.025, -1.959963984540054), cm._quantile(cm.F.lit(cases + 1), 0.975, 1.959963984540054)).first()
    for end, part in zip(ends, (0.025, 0.975), strict=True):
        assert chance_below(cases + 1, end * 0.999) < part < chance_below(cases + 1, end * 1.001)


def test_reproduction_numbers_by_hand(spark):
    """A gap, a correction and a steady doubling every week."""
    first, days = dt.date(2021, 1, 1), 40
    counts = np.cumsum([round(3 * 2 ** (i / 7)) for i in range(days)])
    counts[20] -= 30
    rows = [(1, first + dt.timedelta(days=i), int(counts[i])) for i in range(days) if i not in (11, 12)]
    found = {r.date: r for r in cm.reproduction_numbers(spark.createDataFrame(rows, "geo_id bigint, date date, confirmed_cases bigint")).collect()}
    counts[11:13] = counts[10]
    new = np.maximum(np.diff(counts, prepend=counts[0]), 0)
    pressure = [sum(p * new[i - back] for back, p in enumerate(cm.INFECTIVITY, 1) if i >= back) for i in range(days)]
    assert sorted(found) == [first + dt.timedelta(days=i) for i in range(17, days)]
    for i in range(17, days):
        r = found[first + dt.timedelta(days=i)]
        cases, load = int(new[i - 6 : i + 1].sum()), sum(pressure[i - 6 : i + 1])
        assert r.cases == cases and r.pressure == pytest.approx(load)
        assert r.reproduction == pytest.approx((1 + cases) / (0.2 + load)) and r.lower < r.reproduction < r.upper


def test_seasons_of_a_winter_epidemic(spark):
    """Deaths of four years: 31 a month, twice as many each January; one month is missing."""
    rows, total = [("A", dt.date(2017, 12, 31), 0)], 0
    for month in range(48):
        total += 62 if month % 12 == 0 else 31
        if month != 40:
            rows.append(("A", dt.date(2018 + month // 12, month % 12 + 1, 5), total))
    panel = spark.createDataFrame(rows, "state_name string, date date, deaths bigint")
    found = {r.month: r for r in sa.death_seasons(panel).collect()}
    assert found["2019-01"].trend == pytest.approx(31 * 13 / 12) and found["2018-06"].trend == pytest.approx((31 * 12 + 31 / 2) / 12, rel=0.1)
    assert found["2019-01"].season == pytest.approx(24 / 13) and found["2019-01"].remainder == pytest.approx(1)
    assert found["2020-12"].trend is None and found["2017-12"].trend is None
    twice = {r.month: r for r in sa.death_seasons(panel.withColumn("deaths", cm.F.col("deaths") * 2)).collect()}
    assert all(twice[m].season == pytest.approx(r.season) and twice[m].remainder == pytest.approx(r.remainder) for m, r in found.items() if r.remainder)


def test_unassigned_counts_are_dealt_out_whole(spark, small_dir):
    feed = tables.county_daily(spark, small_dir)
    parts = cm.unassigned_split(feed).groupBy("state_name", "month", "measure").sum("assigned", "added").collect()
    assert all(r["sum(added)"] >= 0 for r in parts)
    at = dt.datetime(2021, 3, 9, tzinfo=dt.timezone.utc)
    made = [(dt.date(2021, 2, 3), "c", "S", geo, cases, deaths, at) for geo, cases, deaths in ((1, 10, 0), (2, 10, None), (3, 13, 0), (None, 5, 4))]
    found = {(r.geo_id, r.measure): r.added for r in cm.unassigned_split(spark.createDataFrame(made, tables.SCHEMAS[tables.COUNTY_DAILY])).collect()}
    # 5 * 10 / 33 leaves 17 twice, 5 * 13 / 33 leaves 32: one more for the third county and the first
    assert found == {(1, "confirmed_cases"): 2, (2, "confirmed_cases"): 1, (3, "confirmed_cases"): 2, (1, "deaths"): 0, (2, "deaths"): 0, (3, "deaths"): 0}


def test_large_counties_keep_their_rates(spark, small_dir):
    current = feed_ops.current_rows(tables.county_daily(spark, small_dir), labels=("state_name",))
    population = spark.createDataFrame([(r.geo_id, 2021, 1000 * 10**i) for i, r in enumerate(current.select("geo_id").distinct().orderBy("geo_id").limit(5).collect())], "geo_id bigint, year int, population bigint")
    for r in cm.smoothed_death_rates(current, population).collect():
        assert r.deaths_per_100k == pytest.approx(r.deaths / r.population * 1e5)
