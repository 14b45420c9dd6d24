"""Physical plans: one shuffle per pipeline, pushed filters, no row-at-a-time Python."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from panelstats.operators import feed as feed_ops
from panelstats.plans import county_analyses as ca
from panelstats.plans import state_analyses as sa
from panelstats.plans import county_jobs, county_models, forecasts, state_jobs
from panelstats.sources import tables
from panelstats.sources.sinks import cluster_for_write


def plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchanges(text: str) -> list[str]:
    """The partitioning of every shuffle exchange in a formatted plan."""
    return re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[[^\]]*\]\nArguments: (\w+)", text)


def test_state_changes_and_scores_share_one_exchange_after_dedup(spark, small_dir):
    df = sa.daily_zscores(sa.clean_panel(tables.state_daily(spark, small_dir)))
    text = plan(df)
    assert exchanges(text) == ["hashpartitioning", "hashpartitioning"]
    assert text.count("Window (") == 2
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_county_pipeline_reduces_before_it_shuffles(spark, small_dir):
    cur = feed_ops.current_rows(tables.county_daily(spark, small_dir))
    text = plan(ca.county_daily_zscores(cur))
    assert exchanges(text) == ["hashpartitioning", "hashpartitioning"]
    tree = text.split("\n\n")[0].splitlines()
    lowest_exchange = max(i for i, line in enumerate(tree) if "Exchange" in line)
    below = tree[lowest_exchange + 1 :]
    assert any("Aggregate" in line for line in below)
    assert not any("Window" in line for line in below)
    assert "partial_max" in text and "hashpartitioning(geo_id" in text


def test_feed_filters_reach_the_scan(spark, small_dir):
    text = plan(feed_ops.current_rows(tables.county_daily(spark, small_dir)))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "IsNotNull(geo_id)" in pushed and "GreaterThanOrEqual(confirmed_cases,0)" in pushed


def test_state_filter_reaches_the_scan(spark, small_dir):
    raw = tables.state_daily(spark, small_dir)
    text = plan(sa.monthly_deaths(sa.clean_panel(sa.only_state(raw, "Belpelen"))))
    assert "EqualTo(state_name,Belpelen)" in text
    assert re.search(r"ReadSchema: struct<date:date,state_name:string,deaths:bigint>", text)


def test_whole_table_score_avoids_a_single_partition_window(spark, small_dir):
    text = plan(sa.zscore_global(sa.clean_panel(tables.state_daily(spark, small_dir))))
    assert "Window" not in text
    assert "BroadcastExchange" in text


def test_state_rollup_aggregates_before_the_state_window(spark, small_dir):
    cur = feed_ops.current_rows(tables.county_daily(spark, small_dir))
    text = plan(ca.state_rollup_from_counties(cur))
    assert "partial_sum" in text
    assert exchanges(text).count("hashpartitioning") == 4


def test_no_python_in_the_flagship(spark, small_dir):
    text = plan(state_jobs.sa.monthly_deaths(sa.clean_panel(tables.state_daily(spark, small_dir))))
    assert "Python" not in text


def test_partitioned_writes_rebalance_rather_than_one_task_per_value(spark, small_dir):
    feed = tables.county_daily(spark, small_dir).withColumn("month", F.date_format("date", "yyyy-MM"))
    text = plan(cluster_for_write(feed, "month"))
    assert "REBALANCE_PARTITIONS_BY_COL" in text


def test_tasks_by_county_grow_in_number_with_the_feed(spark, small_dir, monkeypatch):
    size = tables.stored_bytes(spark, small_dir, tables.COUNTY_DAILY)
    monkeypatch.setattr(county_jobs, "SERIES_BYTES", size // 50)
    reports = [
        county_jobs.county_extreme_days,
        county_jobs.learned_expected_changes,
        county_jobs.county_rolling_zscores,
        county_jobs.county_seven_day_average,
        county_models.county_outlier_evidence,
        county_models.county_reproduction_number,
    ]
    for report in reports:
        assert re.search(r"hashpartitioning\(geo_id#\d+L, 5\d\), REPARTITION_BY_NUM", plan(report(spark, small_dir)))


def shuffle_keys(text: str) -> list[str]:
    """The columns that each shuffle of a formatted plan goes by."""
    return re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)


def test_days_of_a_month_are_shuffled_together(spark, small_dir):
    keys = shuffle_keys(plan(feed_ops.current_rows(tables.county_daily(spark, small_dir))))
    assert len(keys) == 1 and keys[0].startswith("geo_id#") and " date#" not in keys[0]


def test_unassigned_counts_are_split_from_months_not_days(spark, small_dir):
    keys = shuffle_keys(plan(county_models.county_unassigned_split(spark, small_dir)))
    assert keys and not any(" date#" in k for k in keys)


def test_forecasts_do_not_repeat_rows_per_origin_before_reducing_them(spark, small_dir):
    text = plan(forecasts.weekly_cases_as_known(tables.county_daily(spark, small_dir)))
    tree = text.split("\n\n")[0].splitlines()
    below = tree[max(i for i, line in enumerate(tree) if "Exchange" in line) + 1 :]
    assert any("Aggregate" in line for line in below) and not any("Generate" in line for line in below)
