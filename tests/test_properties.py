"""Laws the state analyses obey on generated panels."""

from __future__ import annotations

import datetime as dt
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelstats.functions.columns import clip_lower
from panelstats.plans import state_analyses as sa

SCHEMA = "state_name string, date date, confirmed_cases bigint, deaths bigint"
START = dt.date(2021, 1, 1)


@st.composite
def panels(draw):
    rows = []
    for state in draw(st.lists(st.sampled_from(["A", "B", "C"]), min_size=1, max_size=3, unique=True)):
        days = draw(st.lists(st.integers(0, 60), min_size=1, max_size=12, unique=True))
        for d in sorted(days):
            cases = draw(st.integers(0, 1000))
            deaths = draw(st.one_of(st.none(), st.integers(0, 50)))
            rows.append((state, START + dt.timedelta(days=d), cases, deaths))
    return rows


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=panels())
def test_changes_add_up_and_scores_are_standardised(spark, rows):
    out = sa.daily_zscores(sa.clean_panel(spark.createDataFrame(rows, SCHEMA))).collect()
    for state in {r[0] for r in rows}:
        series = sorted((r for r in rows if r[0] == state), key=lambda r: r[1])
        got = sorted((r for r in out if r["state_name"] == state), key=lambda r: r["date"])
        changes = [r["confirmed_cases_day"] for r in got[1:]]
        assert sum(changes) == series[-1][2] - series[0][2]
        z = [r["confirmed_cases_day_zscore"] for r in got if r["confirmed_cases_day_zscore"] is not None]
        if len(z) >= 2:
            assert abs(statistics.fmean(z)) < 1e-9
            assert abs(statistics.stdev(z) - 1) < 1e-9


@SETTINGS
@given(rows=panels())
def test_clipping_twice_changes_nothing(spark, rows):
    series = sa.clean_series(sa.clean_panel(spark.createDataFrame(rows, SCHEMA)))
    twice = series.withColumn("deaths_day", clip_lower("deaths_day"))
    assert sorted(map(tuple, series.collect())) == sorted(map(tuple, twice.collect()))


@SETTINGS
@given(rows=panels())
def test_results_ignore_input_order_and_partitioning(spark, rows):
    a = sa.monthly_deaths_all_states(sa.clean_panel(spark.createDataFrame(rows, SCHEMA))).collect()
    shuffled = spark.createDataFrame(list(reversed(rows)) + rows[:1], SCHEMA).repartition(5)
    b = sa.monthly_deaths_all_states(sa.clean_panel(shuffled)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@SETTINGS
@given(rows=panels(), days=st.integers(1, 20), min_history=st.integers(1, 4))
def test_trailing_scores_use_only_earlier_days_in_the_frame(spark, rows, days, min_history):
    out = sa.rolling_zscores(sa.clean_panel(spark.createDataFrame(rows, SCHEMA)), days, min_history).collect()
    assert len(out) == len(rows)
    for state in {r[0] for r in rows}:
        got = sorted((r for r in out if r["state_name"] == state), key=lambda r: r["date"])
        for r in got:
            past = [
                p["confirmed_cases_day"]
                for p in got
                if 1 <= (r["date"] - p["date"]).days <= days and p["confirmed_cases_day"] is not None
            ]
            if len(past) < min_history:
                assert (r["rolling_mean"], r["rolling_sd"], r["rolling_zscore"]) == (None, None, None)
                continue
            assert abs(r["rolling_mean"] - statistics.fmean(past)) < 1e-6
            sd = statistics.stdev(past) if len(past) > 1 else None
            if sd is None:
                assert r["rolling_sd"] is None
            else:
                assert abs(r["rolling_sd"] - sd) < 1e-6
            if not sd or r["confirmed_cases_day"] is None:
                assert r["rolling_zscore"] is None
            else:
                assert abs(r["rolling_zscore"] - (r["confirmed_cases_day"] - statistics.fmean(past)) / sd) < 1e-6
