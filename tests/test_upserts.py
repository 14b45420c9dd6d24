"""Keyed tables keep every row through late deliveries and stops."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil

from pyspark.sql import functions as F

from panelstats.operators import feed as feed_ops
from panelstats.plans import county_analyses as ca
from panelstats.plans import county_jobs
from panelstats.sources import sinks, tables

from .conftest import as_bag
from .test_plans import plan
from .test_streams import UTC, D, all_rows, delivery

FEED = tables.SCHEMAS[tables.COUNTY_DAILY]


def months(spark, rows):
    return spark.createDataFrame(rows, "id int, version int, month string")


def test_upsert_replaces_only_touched_partitions_and_leaves_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    sinks.upsert(months(spark, [(1, 1, "a"), (2, 1, "a"), (3, 1, "b")]), path, ["id"], ["version"], "month")
    untouched = os.listdir(os.path.join(path, "month=b"))
    found = sinks.upsert(months(spark, [(1, 2, "a"), (2, 0, "a"), (4, 1, "c")]), path, ["id"], ["version"], "month")
    assert as_bag(found.collect()) == [(1, 2, "a"), (2, 1, "a"), (3, 1, "b"), (4, 1, "c")]
    assert os.listdir(os.path.join(path, "month=b")) == untouched
    assert os.listdir(scratch_dir) == ["table"]


def test_upsert_after_a_stop_between_deleting_and_moving(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "table")
    sinks.upsert(months(spark, [(1, 1, "a"), (2, 1, "a"), (3, 1, "b")]), path, ["id"], ["version"], "month")

    def stopped(merged, path, partition_col):
        shutil.rmtree(os.path.join(path, "month=a"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_replace_partitions", stopped)
        try:
            sinks.upsert(months(spark, [(1, 2, "a")]), path, ["id"], ["version"], "month")
        except KeyboardInterrupt:
            pass
    found = sinks.upsert(months(spark, [(1, 2, "a")]), path, ["id"], ["version"], "month")
    assert as_bag(found.collect()) == [(1, 2, "a"), (2, 1, "a"), (3, 1, "b")]
    assert os.listdir(scratch_dir) == ["table"]


def test_rows_that_arrive_later_on_a_merged_day_count(spark, scratch_dir):
    day = D(2021, 5, 1)
    morning = [delivery(1, day, 10)]
    evening = [(*delivery(2, day, 7)[:6], dt.datetime(2021, 5, 2, 18, tzinfo=UTC))]
    county_jobs.merge_delivery_days(spark, spark.createDataFrame(morning, FEED), scratch_dir)
    feed = spark.createDataFrame(morning + evening, FEED)
    found = county_jobs.merge_delivery_days(spark, feed, scratch_dir)
    assert as_bag(found.collect()) == as_bag(feed_ops.current_rows(feed).select(found.columns).collect())
    assert found.count() == 2


def test_days_merged_alone_or_together_give_the_same_table(spark, scratch_dir):
    feed = all_rows(spark)
    one = county_jobs.merge_delivery_days(spark, feed, os.path.join(scratch_dir, "one"))
    many = county_jobs.merge_delivery_days(spark, feed, os.path.join(scratch_dir, "many"), days_per_commit=3)
    want = as_bag(feed_ops.current_rows(feed).select(one.columns).collect())
    assert as_bag(one.collect()) == want == as_bag(many.collect())


def test_county_run_resumes_after_an_unfinished_marker(spark, small_dir, scratch_dir):
    spark.conf.set("spark.panelstats.outputDir", scratch_dir)
    try:
        whole = county_jobs.county_analysis_run(spark, small_dir).collect()
        markers = next(os.path.join(d, "_steps") for d, names, _ in os.walk(scratch_dir) if "_steps" in names)
        step = os.path.join(markers, "county_monthly_new_counts")
        for name in os.listdir(step):
            os.remove(os.path.join(step, name))
        os.mkdir(os.path.join(step, "_temporary"))
        assert county_jobs.county_analysis_run(spark, small_dir).collect() == whole
    finally:
        spark.conf.unset("spark.panelstats.outputDir")


def test_reports_read_the_feed_once(spark, small_dir):
    feed = tables.county_daily(spark, small_dir)
    for report in (ca.county_seven_day_average, ca.county_reporting_coverage, ca.county_peak_month):
        assert len(re.findall(r"\(\d+\) Scan parquet", plan(report(feed_ops.current_rows(feed))))) == 1


def test_reports_of_counts_do_not_read_labels(spark, small_dir):
    text = plan(county_jobs.county_weekly_new_cases(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "county" not in schema and "state_name" not in schema


def test_peak_month_and_averages_by_hand(spark):
    """One county: 10 on 30 April, 24 on 2 May (a day skipped), 20 on 3 May, 55 on 9 May."""
    rows = [delivery(1, D(2021, 4, 30), 10), delivery(1, D(2021, 5, 2), 24), delivery(1, D(2021, 5, 3), 20), delivery(1, D(2021, 5, 9), 55, state="S9")]
    current = feed_ops.current_rows(spark.createDataFrame(rows, FEED))
    assert [tuple(r) for r in ca.county_peak_month(current).collect()] == [(1, "S9", "2021-05", 49, 1.0)]
    averages = {r.date.day: (r.confirmed_cases, r.new_cases_7d_avg) for r in ca.county_seven_day_average(current).where(F.month("date") == 5).collect()}
    assert averages == {1: (10, None), 2: (24, None), 3: (20, None), 4: (20, None), 5: (20, None), 6: (20, None), 7: (20, 10 / 7), 8: (20, 10 / 7), 9: (55, 31 / 7)}
    coverage = {(r.state_name, r.date.day): (r.counties_started, r.counties_reporting, r.coverage) for r in ca.county_reporting_coverage(current).collect()}
    assert coverage == {("S1", 30): (1, 1, 1.0), ("S1", 1): (1, 0, 0.0), ("S1", 2): (1, 1, 1.0), ("S1", 3): (1, 1, 1.0), ("S9", 9): (1, 1, 1.0)}


def test_rows_without_a_partition_value_are_kept(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    sinks.upsert(months(spark, [(1, 1, None), (2, 1, "a")]), path, ["id"], ["version"], "month")
    sinks.upsert(months(spark, [(3, 1, None), (2, 2, "a")]), path, ["id"], ["version"], "month")
    found = sinks.upsert(months(spark, [(4, 1, None)]), path, ["id"], ["version"], "month")
    assert as_bag(found.collect()) == as_bag([(1, 1, None), (2, 2, "a"), (3, 1, None), (4, 1, None)])


def test_new_rows_of_a_key_replace_all_its_stored_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    sinks.upsert(months(spark, [(1, 1, "a"), (1, 2, "a"), (2, 1, "a")]), path, ["id"], None, "month")
    found = sinks.upsert(months(spark, [(1, 7, "a")]), path, ["id"], None, "month")
    assert as_bag(found.collect()) == [(1, 7, "a"), (2, 1, "a")]


def test_first_write_keeps_the_tasks_of_its_rows(spark, scratch_dir):
    """Rows already spread over tasks are not shuffled again to be written by month."""
    path = os.path.join(scratch_dir, "table")
    rows = spark.range(0, 30, 1, 3).selectExpr("int(id) id", "1 version", "'a' month")
    found = sinks.upsert(rows, path, ["id"], None, "month")
    assert found.count() == 30
    assert len([f for f in os.listdir(os.path.join(path, "month=a")) if f.endswith(".parquet")]) == 3


def test_reduction_shuffles_each_column_once(spark):
    rows = months(spark, [(1, 1, "a"), (1, 2, "b")])
    found = sinks._reduce(rows, ["id"], ["version"], rows.columns)
    assert found.collect() == [(1, 2, "b")]
    assert re.search(r"partial_max\(struct\(version, version#\d+, month, month#\d+\)\)", plan(found))


def test_delivery_days_are_reduced_once_with_the_stored_rows(spark, scratch_dir, monkeypatch):
    merged = []
    upsert = county_jobs.upsert_current
    monkeypatch.setattr(county_jobs, "upsert_current", lambda rows, path: merged.append(plan(rows)) or upsert(rows, path))
    county_jobs.merge_delivery_days(spark, all_rows(spark), scratch_dir, days_per_commit=128)
    assert merged and not any("Exchange" in text for text in merged)
