"""Groups of similar epidemics, single waves, forecasts and lags, on made-up series."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from panelstats.operators import feed as feed_ops
from panelstats.plans import courses, dashboard, forecasts
from panelstats.plans import state_analyses as sa
from panelstats.sources import tables

START = dt.date(2020, 3, 1)


def series(spark, counties: dict[int, np.ndarray]):
    """Current rows of counties from their new cases per day."""
    rows = [(geo, START + dt.timedelta(days=i), int(c)) for geo, new in counties.items() for i, c in enumerate(np.cumsum(new))]
    return spark.createDataFrame(rows, "geo_id bigint, date date, confirmed_cases bigint")


def hills(days: int, *hills: tuple[int, float, float]) -> np.ndarray:
    at = np.arange(days)
    return sum((height * np.exp(-(((at - middle) / width) ** 2)) for middle, height, width in hills), np.zeros(days))


def test_planted_waves_are_found_and_chance_is_not(spark):
    random = np.random.default_rng(4)
    new = {
        1: random.poisson(hills(500, (100, 40, 25), (300, 90, 30))),
        2: random.poisson(np.full(500, 6.0)),
        3: random.poisson(hills(500, (480, 50, 30))),  # still rising or just past its peak
        4: random.poisson(hills(500, (0, 60, 30))),  # under way when the series starts
        5: np.zeros(500),
    }
    new[1][200] = 2500  # a backlog
    found = {}
    for r in courses.waves(series(spark, new)).orderBy("geo_id", "wave").collect():
        found.setdefault(r.geo_id, []).append(r)
    assert set(found) == {1, 3, 4}
    assert [abs((r.peak_date - START).days - middle) <= 12 for r, middle in zip(found[1], (100, 300), strict=True)] == [True, True]
    assert all(a.end_date <= b.start_date for a, b in zip(found[1], found[1][1:]))
    assert abs(found[1][1].new_cases - 90 * 30 * np.pi**0.5) < 500
    assert [r.end_date for r in found[3]] == [None] and len(found[4]) == 1


@pytest.mark.parametrize("k", [2, 4])
def test_groups_are_settled_around_their_means(spark, scratch_dir, k):
    random = np.random.default_rng(7)
    counties = {i: random.poisson(hills(360, (60 + 80 * (i % 4) + random.integers(20), 5 * (i + 1), 20))) for i in range(40)}
    monthly = courses.monthly_cases(series(spark, counties))
    months = [r[0] for r in monthly.select("month").distinct().orderBy("month").collect()]
    curves = courses.monthly_curves(monthly, months).checkpoint()
    members, centres = courses.settled_groups(curves, k)
    rows = members.collect()
    assert {r.group_id for r in rows} == set(range(1, k + 1)) and len(rows) == 40
    for g in range(1, k + 1):
        np.testing.assert_allclose(np.mean([r.curve for r in rows if r.group_id == g], axis=0), centres[g - 1], atol=1e-12)
    for r in rows:
        off = np.linalg.norm(np.array(centres) - r.curve, axis=1)
        assert abs(off[r.group_id - 1] - r.distance) < 1e-9 and off.min() >= 0.99 * r.distance
    if k == 4:
        assert len({(r.geo_id % 4, r.group_id) for r in rows}) == 4


def test_fewer_curves_than_groups(spark):
    same = hills(60, (20, 50, 5)).round()
    monthly = courses.monthly_cases(series(spark, {1: same, 2: 3 * same, 3: same[::-1], 4: np.zeros(60)}))
    months = [r[0] for r in monthly.select("month").distinct().collect()]
    members, centres = courses.settled_groups(courses.monthly_curves(monthly, months), 4)
    rows = {r.geo_id: r for r in members.collect()}
    assert set(rows) == {1, 2, 3} and len(centres) == 2
    assert rows[1].group_id == rows[2].group_id != rows[3].group_id
    none, centres = courses.settled_groups(courses.monthly_curves(monthly.where("false"), months), 4)
    assert none.collect() == [] == centres


def test_forecasts_beat_repeating_and_ignore_later_deliveries(spark, small_dir):
    feed = tables.county_daily(spark, small_dir)
    levels = forecasts.month_levels(forecasts.month_counts(feed_ops.current_rows(feed, labels=())))
    weekly = forecasts.weekly_cases_as_known(feed)
    tested = forecasts.backtest(levels, forecasts.forecast_cases(weekly))
    error, repeated = forecasts.forecast_errors(tested).groupBy().sum("absolute_error", "repeated_error").first()
    assert error < 0.9 * repeated
    assert tested.where("predicted_new_cases IS NULL OR predicted_new_cases < 0").isEmpty()
    before = feed.where("loaded_at < '2021-06-01'")
    then = forecasts.forecast_cases(forecasts.weekly_cases_as_known(before)).where("origin = '2021-06-01'")
    now = forecasts.forecast_cases(weekly).where("origin = '2021-06-01'")
    assert sorted(then.collect()) == sorted(now.collect())


def test_deaths_ten_days_after_cases(spark):
    """Deaths are a tenth of the cases ten days before; one day is missing."""
    random = np.random.default_rng(1)
    new = 10 * random.integers(1, 100, 120)
    deaths = np.concatenate([np.zeros(10, int), new[:-10] // 10])
    days = [START + dt.timedelta(days=i) for i in range(120)]
    rows = [("A", d, int(c), int(x)) for d, c, x in zip(days, np.cumsum(new), np.cumsum(deaths), strict=True)]
    rows += [("B", d, 7, None) for d in days[:3]]
    panel = spark.createDataFrame([r for r in rows if r[1] != days[50]], "state_name string, date date, confirmed_cases bigint, deaths bigint")
    found = {(r.state_name, r.lag_days): r for r in sa.case_death_lag(panel).collect()}
    assert len(found) == 86 and [k for k, r in found.items() if r.is_best] == [("A", 10)]
    assert found["A", 10].pairs == 107 and found["A", 10].correlation > 0.95
    assert found["B", 0].pairs == 0 and found["B", 0].correlation is None


def test_levels_and_periods_add_up(spark, small_dir):
    current = feed_ops.current_rows(tables.county_daily(spark, small_dir), labels=("state_name",))
    rows = dashboard.dashboard_figures(current).collect()
    sums = {}
    for r in rows:
        sums.setdefault((r.area_level, len(r.period)), [0, 0])
        sums[r.area_level, len(r.period)][0] += r.new_cases
        sums[r.area_level, len(r.period)][1] += r.new_deaths
    assert len(sums) == 9 and len({tuple(s) for s in sums.values()}) == 1
    assert len({(r.area_level, r.area, r.period) for r in rows}) == len(rows)


def test_dashboard_reads_only_the_areas_asked_for(spark, small_dir, scratch_dir):
    spark.conf.set("spark.panelstats.outputDir", scratch_dir)
    try:
        found = dashboard.dashboard_cube(spark, small_dir)
    finally:
        spark.conf.unset("spark.panelstats.outputDir")
    folders = {name for _, names, _ in os.walk(scratch_dir) for name in names if "=" in name}
    assert folders == {"area_level=nation", "area_level=state", "area_level=county"}
    assert found.where("area_level = 'nation' AND period = 'all'").count() == 1
