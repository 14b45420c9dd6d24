"""Jobs over the state panel and the population fetches.

Each job takes the session and the folder holding the input tables, runs one
analysis from :mod:`panelstats.plans.state_analyses` and returns its result.
Jobs whose report is meant to be kept write it as a Parquet table under the
session's shared output folder (see :mod:`panelstats.session`), replacing any
earlier output, and return the table as read back.

Where a job is about one state and none is given, it takes the state with the
most rows.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats.plans import population as pop
from panelstats.plans import state_analyses as sa
from panelstats.plans.quality import expect_shape
from panelstats.session import ensure_checkpoint_dir, job_dir
from panelstats.sources import population as payloads_src
from panelstats.sources import tables
from panelstats.sources.sinks import upsert, write_table

log = logging.getLogger(__name__)

# The row and column counts the state panel was first delivered with.
EXPECTED_ROWS = 61942
EXPECTED_COLUMNS = 5


class PanelCheckFailed(RuntimeError):
    """The state panel does not have the expected shape; no analysis may run."""

    def __init__(self, report: list):
        self.report = report
        failed = ", ".join(f"{r['check']}: expected {r['expected']}, got {r['actual']}" for r in report if not r["passed"])
        super().__init__(f"state panel check failed ({failed})")


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.clean_panel(tables.state_daily(spark, data_dir))


def _state_panel(spark: SparkSession, data_dir: str, state: str | None) -> tuple[str | None, DataFrame]:
    raw = tables.state_daily(spark, data_dir)
    if state is None:
        state = sa.busiest_state(raw)
    return state, sa.clean_panel(sa.only_state(raw, state))


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads_src.latest_population_dimension(tables.population_payloads(spark, data_dir))


def _save(spark: SparkSession, data_dir: str, job: str, df: DataFrame, name: str | None = None) -> DataFrame:
    return write_table(df, os.path.join(job_dir(spark, data_dir, job), name or job))


# --- panel check ----------------------------------------------------------------


def state_panel_check(
    spark: SparkSession, data_dir: str, expected_rows: int = EXPECTED_ROWS, expected_columns: int = EXPECTED_COLUMNS
) -> DataFrame:
    """Open the panel, show five rows of it and check its shape before any analysis.

    The rows (``preview``) and the report are written first; the job then fails
    when a check does not pass.
    """
    raw = tables.state_daily(spark, data_dir)
    _save(spark, data_dir, "state_panel_check", sa.table_preview(raw, 5), "preview")
    report = _save(spark, data_dir, "state_panel_check", expect_shape(raw, expected_rows, expected_columns))
    _require_passed(report)
    return report


def _require_passed(report: DataFrame) -> None:
    rows = [r.asDict() for r in report.collect()]
    if not all(r["passed"] for r in rows):
        raise PanelCheckFailed(rows)


# --- daily changes ----------------------------------------------------------------


def daily_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily changes of every state, scored per state; written as a table."""
    return _save(spark, data_dir, "daily_zscores", sa.daily_zscores(_panel(spark, data_dir)))


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.fill_nulls(_panel(spark, data_dir))


def state_clean_series(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    _, panel = _state_panel(spark, data_dir, state)
    return sa.clean_series(panel)


def entity_daily_zscore(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    _, panel = _state_panel(spark, data_dir, state)
    return sa.entity_daily_zscore(panel)


def zscore_outliers(
    spark: SparkSession, data_dir: str, state: str | None = None, lo: float = -3.0, hi: float = 3.0
) -> DataFrame:
    _, panel = _state_panel(spark, data_dir, state)
    return sa.zscore_outliers(sa.clean_series(panel), lo, hi)


def anomaly_timeline(
    spark: SparkSession, data_dir: str, state: str | None = None, lo: float = -3.0, hi: float = 3.0
) -> DataFrame:
    _, panel = _state_panel(spark, data_dir, state)
    return sa.anomaly_timeline(sa.clean_series(panel), lo, hi)


def extreme_days(spark: SparkSession, data_dir: str, state: str | None = None, k: int = 5) -> DataFrame:
    _, panel = _state_panel(spark, data_dir, state)
    return sa.extreme_days(sa.clean_series(panel), k)


def expect_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether daily changes are ever negative; reports, never fails."""
    report = sa.expect_non_negative(_panel(spark, data_dir))
    for row in report.collect():
        if not row["passed"]:
            log.warning("%s has %d negative changes (minimum %s)", row["measure"], row["negative_rows"], row["min_value"])
    return report


# --- monthly reports ---------------------------------------------------------------


def monthly_deaths(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The flagship report: one state's clipped daily deaths summed per month; written."""
    _, panel = _state_panel(spark, data_dir, state)
    return _save(spark, data_dir, "monthly_deaths", sa.monthly_deaths(panel))


def monthly_deaths_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly deaths report for every state at once; written."""
    return _save(spark, data_dir, "monthly_deaths_all_states", sa.monthly_deaths_all_states(_panel(spark, data_dir)))


def result_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the all-state monthly deaths report as Parquet and return it read back.

    The row count read back is compared with the count computed; a mismatch
    fails the job.
    """
    report = sa.monthly_deaths_all_states(_panel(spark, data_dir))
    target = path or os.path.join(job_dir(spark, data_dir, "result_export"), "monthly_deaths_all_states")
    ensure_checkpoint_dir(spark)
    report = report.checkpoint(eager=True)
    expected = report.count()
    back = write_table(report, target)
    got = back.count()
    if got != expected:
        raise RuntimeError(f"export to {target} read back {got} rows, expected {expected}")
    return back


def monthly_deaths_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = pop.merged_population(tables.population_payloads(spark, data_dir))
    return sa.monthly_deaths_per_capita(_panel(spark, data_dir), dim)


def state_weekly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly new cases and deaths per state, corrections clipped."""
    return sa.weekly_new_counts(_panel(spark, data_dir))


def state_rolling_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case changes scored against each state's previous 28 days."""
    return sa.rolling_zscores(_panel(spark, data_dir))


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.month_bucket(_panel(spark, data_dir))


def monthly_high_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.monthly_high_rows(_panel(spark, data_dir))


def monthly_high(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.order_monthly_high(sa.monthly_high(_panel(spark, data_dir)))


def state_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.state_peak(_panel(spark, data_dir))


# --- whole-table statistics ----------------------------------------------------------


def zscore_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.zscore_global(_panel(spark, data_dir))


def zscore_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.zscore_by_entity(_panel(spark, data_dir))


def cases_per_death(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.cases_per_death(_panel(spark, data_dir))


def format_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.format_thousands_report(_panel(spark, data_dir))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.min_max_scale(_panel(spark, data_dir))


def global_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.global_min_max(tables.state_daily(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.distinct_keys(tables.state_daily(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return sa.table_preview(tables.state_daily(spark, data_dir), n)


# Each state's totals on the last day it reported; the default query text.
LATEST_TOTALS_SQL = """
WITH last_day AS (SELECT state_name, max(date) AS date FROM state_daily GROUP BY state_name)
SELECT DISTINCT state_name, date, confirmed_cases, deaths
FROM state_daily JOIN last_day USING (state_name, date)
"""


def sql_query(spark: SparkSession, data_dir: str, text: str = LATEST_TOTALS_SQL, args: dict | None = None) -> DataFrame:
    """Run caller-supplied Spark SQL over the state panel, registered as ``state_daily``."""
    return sa.sql_query(spark, text, {tables.STATE_DAILY: tables.state_daily(spark, data_dir)}, args)


# --- population ---------------------------------------------------------------------


def population_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every fetch into records; write them, the skipped payloads and bad records."""
    raw = tables.population_payloads(spark, data_dir)
    out = job_dir(spark, data_dir, "population_records")
    records = write_table(payloads_src.population_records(raw), os.path.join(out, "records"))
    write_table(payloads_src.skipped_payloads(raw), os.path.join(out, "skipped_payloads"))
    write_table(pop.record_problems(records), os.path.join(out, "quarantine"))
    return records


def merge_population_fetches(payloads: DataFrame, out_dir: str) -> DataFrame:
    """Merge fetches into the state-and-year population table; newer fetches win.

    Skipped payloads and unusable records are quarantined with their reason.
    The merge keeps, per state and year, the figure of the latest fetch
    holding it (the largest if that fetch disagrees with itself), so applying
    fetches oldest first, all at once, or the same fetch again gives the same
    table.
    """
    records = payloads_src.population_records(payloads)
    write_table(payloads_src.skipped_payloads(payloads), os.path.join(out_dir, "skipped_payloads"))
    write_table(pop.record_problems(records), os.path.join(out_dir, "skipped_records"))
    figures = pop.latest_figures(records.where(F.col("population").isNotNull()))
    merged = upsert(
        figures, os.path.join(out_dir, "population"), ("state_name", "year"), ("fetched_at", "population", "fetch_id"), "year"
    )
    return merged.select("state_name", "year", "population", "fetch_id")


def population_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state-and-year population table merged from every usable fetch."""
    return merge_population_fetches(
        tables.population_payloads(spark, data_dir), job_dir(spark, data_dir, "population_dimension_merge")
    )


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetch's populations as integers; fails on any missing or bad value."""
    return payloads_src.strict_latest_populations(tables.population_payloads(spark, data_dir))


def left_join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.left_join_dimension(_panel(spark, data_dir), _dimension(spark, data_dir))


def monthly_high_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.order_per_capita(sa.monthly_high_per_capita(_panel(spark, data_dir), _dimension(spark, data_dir)))


def per_capita_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.per_capita_mean(_panel(spark, data_dir), _dimension(spark, data_dir))


def peak_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.peak_per_capita(_panel(spark, data_dir), _dimension(spark, data_dir))


def state_case_death_lag(spark: SparkSession, data_dir: str, longest: int = 42) -> DataFrame:
    """By how many days each state's deaths trail its cases, and how closely."""
    return sa.case_death_lag(_panel(spark, data_dir), longest)


def state_death_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether deaths follow the seasons, per state; written as a table."""
    return _save(spark, data_dir, "state_death_seasons", sa.death_seasons(_panel(spark, data_dir)))


# --- the whole state analysis ---------------------------------------------------------

RUN_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])


def state_analysis_run(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    expected_rows: int | None = None,
    expected_columns: int | None = None,
) -> DataFrame:
    """Check the panel, then write every state report; one row per written report.

    When the panel check fails, the run fails and nothing is written.  Counts that
    are not given are taken from the panel.  A rerun replaces the earlier output.
    """
    raw = tables.state_daily(spark, data_dir)
    expected_rows = raw.count() if expected_rows is None else expected_rows
    expected_columns = len(raw.columns) if expected_columns is None else expected_columns
    _require_passed(expect_shape(raw, expected_rows, expected_columns))
    if state is None:
        state = sa.busiest_state(raw)
    panel = sa.clean_panel(raw)
    one = sa.clean_panel(sa.only_state(raw, state))
    series = sa.clean_series(one)
    dim = _dimension(spark, data_dir)
    reports = {
        "daily_zscores": sa.daily_zscores(panel),
        "state_clean_series": series,
        "monthly_deaths": sa.monthly_deaths(one),
        "zscore_outliers": sa.zscore_outliers(series),
        "anomaly_timeline": sa.anomaly_timeline(series),
        "extreme_days": sa.extreme_days(series),
        "monthly_high": sa.monthly_high(panel),
        "state_peak": sa.state_peak(panel),
        "population_records": payloads_src.population_records(tables.population_payloads(spark, data_dir)),
        "monthly_high_per_capita": sa.monthly_high_per_capita(panel, dim),
        "per_capita_mean": sa.per_capita_mean(panel, dim),
    }
    out = job_dir(spark, data_dir, "state_analysis_run")
    counts = []
    for name, df in reports.items():
        written = write_table(df, os.path.join(out, name))
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, RUN_SCHEMA)
