"""Hand-computed cases for the state analyses.

The small panel has a state ``A`` with a one-row first month, a correction
and a gap; ``B`` with a single row; ``C`` with constant changes, no deaths
and the same month in two years.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelstats.functions.columns import format_thousands, outside_band
from panelstats.operators.series import extremes, to_measure_rows
from panelstats.plans import state_analyses as sa
from panelstats.plans import state_jobs
from panelstats.sources import tables

from .conftest import as_bag

D = dt.date
PANEL = [
    ("A", D(2020, 12, 31), 10, 0),
    ("A", D(2021, 1, 1), 20, 2),
    ("A", D(2021, 1, 2), 15, 1),
    ("A", D(2021, 1, 5), 40, 6),
    ("B", D(2021, 1, 1), 7, 1),
    ("C", D(2021, 1, 1), 5, 0),
    ("C", D(2021, 1, 2), 10, 0),
    ("C", D(2022, 1, 3), 15, 0),
]
SCHEMA = "state_name string, date date, confirmed_cases bigint, deaths bigint"


@pytest.fixture
def panel(spark):
    # A repeated row checks that exact copies count once.
    return sa.clean_panel(spark.createDataFrame(PANEL + [PANEL[0]], SCHEMA))


@pytest.fixture
def population(spark):
    rows = [("A", 2020, 100), ("A", 2021, 200), ("C", 2021, 50)]
    return spark.createDataFrame(rows, "state_name string, year bigint, population bigint")


def by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def approx(x):
    return None if x is None else pytest.approx(x, abs=1e-6)


def test_daily_zscores(panel):
    rows = by_key(sa.daily_zscores(panel), "state_name", "date")
    a = [rows[("A", d)] for d in (D(2020, 12, 31), D(2021, 1, 1), D(2021, 1, 2), D(2021, 1, 5))]
    assert [r["confirmed_cases_day"] for r in a] == [None, 10, -5, 25]
    assert [r["deaths_day"] for r in a] == [None, 2, -1, 5]
    assert [r["confirmed_cases_day_zscore"] for r in a] == [None, approx(0), approx(-1), approx(1)]
    assert [r["deaths_day_zscore"] for r in a] == [None, approx(0), approx(-1), approx(1)]
    assert rows[("B", D(2021, 1, 1))]["confirmed_cases_day"] is None
    c = [rows[("C", d)] for d in (D(2021, 1, 2), D(2022, 1, 3))]
    assert [r["confirmed_cases_day"] for r in c] == [5, 5]
    assert all(r["confirmed_cases_day_zscore"] is None for r in c)
    assert len(rows) == 8


def test_cases_per_death(panel):
    rows = by_key(sa.cases_per_death(panel), "state_name", "date")
    assert rows[("A", D(2020, 12, 31))]["confirmed_cases_per_death"] is None
    assert rows[("A", D(2021, 1, 5))]["confirmed_cases_per_death"] == approx(40 / 6)
    assert rows[("B", D(2021, 1, 1))]["confirmed_cases_per_death"] == approx(7)
    assert rows[("C", D(2021, 1, 2))]["confirmed_cases_per_death"] is None


def test_zscore_by_entity(panel):
    rows = by_key(sa.zscore_by_entity(panel), "state_name", "date")
    assert rows[("B", D(2021, 1, 1))]["confirmed_cases_zscore_state"] is None
    c = [rows[("C", d)]["confirmed_cases_zscore_state"] for d in (D(2021, 1, 1), D(2021, 1, 2), D(2022, 1, 3))]
    assert c == [approx(-1), approx(0), approx(1)]


def test_clean_series_scores_before_clipping(panel):
    series = sa.clean_series(panel.where("state_name = 'A'")).orderBy("date").collect()
    assert [r["deaths_day"] for r in series] == [None, 2, 0, 5]
    assert [r["deaths_day_zscore"] for r in series] == [None, approx(0), approx(-1), approx(1)]
    assert series[0]["month"] == D(2020, 12, 1)


def test_monthly_deaths_keeps_all_null_month_as_zero(panel):
    rows = by_key(sa.monthly_deaths(panel.where("state_name = 'A'")), "month")
    assert {k[0]: r["deaths_day"] for k, r in rows.items()} == {"2020-12": 0, "2021-01": 7}


def test_monthly_deaths_of_every_state(panel, population):
    """Corrections count as 0 before they are summed; January 2022 takes the population of 2021."""
    found = {tuple(r) for r in sa.monthly_deaths_all_states(panel).collect()}
    assert found == {("A", "2020-12", 0), ("A", "2021-01", 7), ("B", "2021-01", 0), ("C", "2021-01", 0), ("C", "2022-01", 0)}
    rates = {tuple(r)[:2]: tuple(r)[2:] for r in sa.monthly_deaths_per_capita(panel, population).collect()}
    assert rates == {
        ("A", "2020-12"): (0, 100, 0.0),
        ("A", "2021-01"): (7, 200, 3500.0),
        ("B", "2021-01"): (0, None, None),
        ("C", "2021-01"): (0, 50, 0.0),
        ("C", "2022-01"): (0, 50, 0.0),
    }


def test_weekly_new_counts_start_on_mondays(panel):
    found = {tuple(r) for r in sa.weekly_new_counts(panel).collect()}
    week = D(2020, 12, 28)
    assert found == {("A", week, 10, 2), ("A", D(2021, 1, 4), 25, 5), ("B", week, 0, 0), ("C", week, 5, 0), ("C", D(2022, 1, 3), 5, 0)}


def test_negative_changes_are_reported(panel):
    found = {tuple(r) for r in sa.expect_non_negative(panel).collect()}
    assert found == {("confirmed_cases_day", -5, 1, False), ("deaths_day", -1, 1, False)}
    assert all(r["passed"] for r in sa.expect_non_negative(panel.where("state_name = 'C'")).collect())


def test_exported_report_is_read_back_whole(spark, small_dir, scratch_dir):
    got = state_jobs.result_export(spark, small_dir, f"{scratch_dir}/report")
    want = sa.monthly_deaths_all_states(sa.clean_panel(tables.state_daily(spark, small_dir)))
    assert as_bag(got.collect()) == as_bag(want.collect()) == as_bag(spark.read.parquet(f"{scratch_dir}/report").collect())


def test_monthly_deaths_all_states_equals_one_state_at_a_time(panel):
    every = {(r["state_name"], r["month"]): r["deaths_day"] for r in sa.monthly_deaths_all_states(panel).collect()}
    for state in ("A", "B", "C"):
        one = {(state, r["month"]): r["deaths_day"] for r in sa.monthly_deaths(panel.where(F.col("state_name") == state)).collect()}
        assert one == {k: v for k, v in every.items() if k[0] == state}


def test_lowest_score_is_not_the_null_first_day(panel):
    series = sa.clean_series(panel.where("state_name = 'A'"))
    long = to_measure_rows(series, ["state_name", "date"], sa.MEASURES).where("measure = 'confirmed_cases'")
    low = extremes(long, ["state_name", "measure"], k=1).where("direction = 'low'").collect()
    assert [r["date"] for r in low] == [D(2021, 1, 2)]


def test_monthly_high_is_a_level_dated_by_the_last_day(panel, spark):
    rows = by_key(sa.monthly_high(panel), "state_name", "year", "month")
    assert rows[("A", 2020, 12)]["highest_monthly_confirmed_cases"] == 10
    assert rows[("A", 2021, 1)]["highest_monthly_confirmed_cases"] == 40
    assert rows[("B", 2021, 1)]["highest_monthly_confirmed_cases"] == 7
    assert rows[("C", 2022, 1)]["highest_monthly_confirmed_cases"] == 15
    one = spark.createDataFrame([("X", D(2021, 3, 1), 9, 0), ("X", D(2021, 3, 2), 8, 0)], SCHEMA)
    r = sa.monthly_high(one).collect()[0]
    assert (r["highest_monthly_confirmed_cases"], r["date"]) == (9, D(2021, 3, 2))


def test_monthly_high_equals_collapsed_rows(panel):
    collapsed = (
        sa.monthly_high_rows(panel)
        .groupBy("state_name", "year", "month")
        .agg(F.max("date").alias("date"), F.max("highest_monthly_confirmed_cases").alias("h"))
    )
    a = sorted(tuple(r) for r in collapsed.select("state_name", "year", "month", "date", "h").collect())
    b = sorted(tuple(r) for r in sa.monthly_high(panel).collect())
    assert a == b


def test_state_peak_scale(panel):
    rows = sa.state_peak(panel).collect()
    assert [r["state_name"] for r in rows] == ["A", "C", "B"]
    assert [r["normalized_value"] for r in rows] == [approx(1), approx(8 / 33), approx(0)]


def test_per_capita_family(panel, population):
    rates = sa.monthly_high_per_capita(panel, population).collect()
    assert len(rates) == 7
    got = sorted((r["state_name"], r["highest_monthly_confirmed_cases_per_capita"]) for r in rates if r["population"])
    assert got == [("A", approx(0.05)), ("A", approx(0.1)), ("A", approx(0.2)), ("A", approx(0.4)), ("C", approx(0.2)), ("C", approx(0.3))]
    means = sa.per_capita_mean(panel, population).collect()
    assert [r["state_name"] for r in means] == ["A", "C", "B"]
    assert [r["mean_per_capita"] for r in means] == [approx(0.1875), approx(0.25), None]
    peaks = by_key(sa.peak_per_capita(panel, population), "state_name")
    assert peaks[("A",)]["peak_per_capita"] == approx(0.2)
    assert peaks[("B",)]["peak_per_capita"] is None
    assert peaks[("C",)]["peak_per_capita"] == approx(0.3)


def test_null_key_stays_unmatched(spark):
    left = spark.createDataFrame([(None, D(2021, 1, 1), 1, 0), ("A", D(2021, 1, 1), 2, 0)], SCHEMA)
    dim = spark.createDataFrame([(None, 2021, 5), ("A", 2021, 9)], "state_name string, year bigint, population bigint")
    rows = sorted(sa.left_join_dimension(left, dim).collect(), key=lambda r: r["confirmed_cases"])
    assert [(r["state_name"], r["population"]) for r in rows] == [(None, None), ("A", 9)]


def test_single_spike_scores_just_above_three(spark):
    values = [0] * 11 + [11]
    rows = [("S", D(2021, 1, 1) + dt.timedelta(days=i), v, 0) for i, v in enumerate(values)]
    series = sa.clean_series(spark.createDataFrame(rows, SCHEMA))
    out = sa.zscore_outliers(series).collect()
    assert len(out) == 1 and out[0]["zscore"] == approx(3.015113)


def test_band_is_strict_and_ignores_missing(spark):
    df = spark.createDataFrame([(3.0,), (-3.0,), (3.01,), (-3.01,), (None,), (float("nan"),)], "z double")
    kept = sorted(r["z"] for r in df.where(outside_band("z")).collect())
    assert kept == [-3.01, 3.01]


def test_min_max_scale_all_equal_is_null(spark):
    same = spark.createDataFrame([("A", D(2021, 1, i), 5, 0) for i in range(1, 4)], SCHEMA)
    assert all(r["scaled_cases"] is None for r in sa.min_max_scale(same).collect())


def test_format_thousands_truncates(spark):
    df = spark.createDataFrame([(1234.7,), (999.9,), (None,), (1234567.0,)], "x double")
    assert [r[0] for r in df.select(format_thousands("x")).collect()] == ["1,234", "999", None, "1,234,567"]


def _payloads(spark, docs):
    rows = [(i, dt.datetime(2022, 1, i + 1), "https://population.invalid/", 200, d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "fetch_id bigint, fetched_at timestamp, url string, http_status int, payload string")


A_DAYS = [D(2020, 12, 31), D(2021, 1, 1), D(2021, 1, 2), D(2021, 1, 5)]


def rows_of_a(frame) -> list[tuple]:
    return [tuple(r) for r in frame.where("state_name = 'A'").orderBy("date").collect()]


def test_changes_and_scores_of_one_state(panel):
    """A's case changes 10, -5, 25 have mean 10 and deviation 15; deaths 2, -1, 5 have 2 and 3."""
    scored = [(None, None, None, None), (10, 2, 0.0, 0.0), (-5, -1, -1.0, -1.0), (25, 5, 1.0, 1.0)]
    assert rows_of_a(sa.daily_zscores(panel)) == [(d, "A", *s) for d, s in zip(A_DAYS, scored)]
    filled = [(0, 0, 0.0, 0.0), *scored[1:]]
    assert rows_of_a(sa.fill_nulls(panel)) == [(d, "A", *s) for d, s in zip(A_DAYS, filled)]
    counters = [(10, 0), (20, 2), (15, 1), (40, 6)]
    assert rows_of_a(sa.entity_daily_zscore(panel)) == [(d, "A", *c, *s[:3]) for d, c, s in zip(A_DAYS, counters, scored)]


def test_outliers_timeline_and_extremes_of_one_state(panel):
    series = sa.clean_series(panel.where("state_name = 'A'"))
    found = sorted(tuple(r) for r in sa.zscore_outliers(series, -0.5, 1.0).collect())
    assert found == [("A", A_DAYS[2], "confirmed_cases", 0, -1.0), ("A", A_DAYS[2], "deaths", 0, -1.0)]
    flags = [(r.is_case_anomaly, r.is_death_anomaly) for r in sa.anomaly_timeline(series, -0.5, 1.0).orderBy("date").collect()]
    assert flags == [(False, False), (False, False), (True, True), (False, False)]
    ranked = {(r.measure, r.direction, r["rank"]): (r.date, r.value, r.zscore) for r in sa.extreme_days(series, 2).collect()}
    assert len(ranked) == 8
    assert ranked["confirmed_cases", "high", 1] == (A_DAYS[3], 25, 1.0)
    assert ranked["deaths", "low", 1] == (A_DAYS[2], 0, -1.0)
    assert ranked["deaths", "low", 2] == (A_DAYS[1], 2, 0.0)
