"""Whole runs: the state analysis and the daily county batch, with stops and reruns."""

from __future__ import annotations

import os

import pytest

from panelstats.plans import county_jobs, state_jobs
from panelstats.sources import tables

from .test_plans import plan


@pytest.fixture
def fresh_output(spark, scratch_dir):
    spark.conf.set("spark.panelstats.outputDir", scratch_dir)
    yield scratch_dir
    spark.conf.unset("spark.panelstats.outputDir")


def test_panel_check_fails_after_writing_its_report(spark, small_dir, fresh_output):
    with pytest.raises(state_jobs.PanelCheckFailed) as failure:
        state_jobs.state_panel_check(spark, small_dir, expected_rows=1)
    checks = {r["check"]: r for r in failure.value.report}
    assert checks["row_count"]["passed"] is False and checks["column_count"]["passed"] is True


def test_state_run_writes_nothing_when_the_check_fails(spark, small_dir, fresh_output):
    with pytest.raises(state_jobs.PanelCheckFailed):
        state_jobs.state_analysis_run(spark, small_dir, expected_rows=1)
    assert not os.path.exists(os.path.join(fresh_output, "panelstats"))


def test_state_run_writes_every_report_and_reruns_the_same(spark, small_dir, fresh_output):
    rows = tables.state_daily(spark, small_dir).count()
    first = {r["report"]: r["rows"] for r in state_jobs.state_analysis_run(spark, small_dir, expected_rows=rows).collect()}
    assert len(first) == 11 and first["daily_zscores"] > 0
    assert first["monthly_deaths"] == state_jobs.monthly_deaths(spark, small_dir).count()
    second = {r["report"]: r["rows"] for r in state_jobs.state_analysis_run(spark, small_dir, expected_rows=rows).collect()}
    assert second == first


def test_county_run_resumes_after_a_stop(spark, small_dir, scratch_dir):
    spark.conf.set("spark.panelstats.outputDir", os.path.join(scratch_dir, "whole"))
    whole = {r["report"]: r["rows"] for r in county_jobs.county_analysis_run(spark, small_dir).collect()}
    spark.conf.set("spark.panelstats.outputDir", os.path.join(scratch_dir, "stopped"))
    partial = county_jobs.county_analysis_run(spark, small_dir, stop_after=3).collect()
    assert len(partial) == 3
    resumed = {r["report"]: r["rows"] for r in county_jobs.county_analysis_run(spark, small_dir).collect()}
    again = {r["report"]: r["rows"] for r in county_jobs.county_analysis_run(spark, small_dir).collect()}
    spark.conf.unset("spark.panelstats.outputDir")
    assert resumed == whole == again
    assert whole["county_current_snapshot"] == county_jobs.county_current_snapshot(spark, small_dir).count()


def test_county_run_shuffles_the_series_once_for_its_reports(spark, small_dir, fresh_output, monkeypatch):
    plans, write = {}, county_jobs.write_table
    monkeypatch.setattr(county_jobs, "write_table", lambda df, path, **how: plans.update({os.path.basename(path): plan(df)}) or write(df, path, **how))
    county_jobs.county_analysis_run(spark, small_dir)
    for report in ("county_daily_zscores", "county_monthly_new_counts", "state_rollup_from_counties"):
        assert "InMemoryTableScan" in plans[report]
    assert not spark.sparkContext._jsc.getPersistentRDDs()
