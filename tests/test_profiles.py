"""Previews, caller-supplied SQL and column profiles of the input tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq

from panelstats.operators import feed as feed_ops
from panelstats.plans import county_jobs, state_jobs
from panelstats.sources import tables


def test_preview_shows_rows_of_the_table(spark, small_dir):
    rows = state_jobs.table_preview(spark, small_dir, 3)
    whole = tables.state_daily(spark, small_dir)
    assert rows.count() == 3 and rows.columns == whole.columns
    assert {tuple(r) for r in rows.collect()} <= {tuple(r) for r in whole.collect()}


def test_sql_text_runs_over_the_panel(spark, small_dir):
    latest = {r.state_name: r.date for r in state_jobs.sql_query(spark, small_dir).collect()}
    panel = tables.state_daily(spark, small_dir).groupBy("state_name").agg({"date": "max"})
    assert latest == {r[0]: r[1] for r in panel.collect()}
    text = "WITH d AS (SELECT DISTINCT date FROM state_daily) SELECT count(*) AS days FROM d WHERE date < :until"
    assert state_jobs.sql_query(spark, small_dir, text, {"until": "2020-01-01"}).first().days == 0


def test_percentiles_are_near_the_exact_ranks(spark, small_dir):
    series = defaultdict(list)
    for r in feed_ops.current_rows(tables.county_daily(spark, small_dir)).collect():
        series[r.geo_id].append((r.date, r.confirmed_cases, r.state_name))
    groups = defaultdict(list)
    for rows in series.values():
        rows.sort()
        for (_, before, _), (day, cases, state) in zip(rows, rows[1:]):
            groups[state, f"{day:%Y-%m}"].append(max(0, cases - before))
    found = county_jobs.approx_state_month_percentiles(spark, small_dir).collect()
    assert len(found) == len(groups)
    for r in found:
        values = sorted(groups[r.state_name, r.month])
        assert r.n == len(values)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert ranks and min(abs(i - math.ceil(q * r.n)) for i in ranks) <= max(0.01 * r.n, 1e-9)
