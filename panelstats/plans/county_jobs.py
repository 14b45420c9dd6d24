"""Jobs over the county delivery feed and the county population estimates.

Each job takes the session and the folder holding the input tables.  Jobs that
maintain tables (the current county table, the population dimension, the
quarantine) write them under the session's shared output folder and are safe
to rerun: a rerun on the same input leaves every table as it was.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from collections.abc import Sequence
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats.functions.columns import month_label, utc_date
from panelstats.operators import feed as feed_ops
from panelstats.plans import county_analyses as ca
from panelstats.plans import state_analyses as sa
from panelstats.session import job_dir
from panelstats.sources import tables
from panelstats.sources.sinks import (
    cluster_for_write,
    merge_partitions,
    read_or_empty,
    table_exists,
    upsert,
    write_table,
)

log = logging.getLogger(__name__)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.county_daily(spark, data_dir)


def _current(spark: SparkSession, data_dir: str, labels: Sequence[str] = ("state_name",)) -> DataFrame:
    """Current rows with the labels that a report returns; labels are long."""
    return feed_ops.current_rows(_feed(spark, data_dir), labels)


#: Bytes of the stored feed whose series one task works on, about 350,000 rows.
SERIES_BYTES = 4 << 20


def current_series(spark: SparkSession, data_dir: str, labels: Sequence[str] = ()) -> DataFrame:
    """Current rows dealt out by county, for reports that sort its series several times.

    The number of partitions follows the size of the feed, so a larger feed gives
    more tasks and not larger ones.  Windows by county need no further shuffle.
    """
    size = tables.stored_bytes(spark, data_dir, tables.COUNTY_DAILY)
    parts = max(spark.sparkContext.defaultParallelism, size // SERIES_BYTES)
    return _current(spark, data_dir, labels).repartition(parts, "geo_id")


def _population(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.population_current(tables.county_population(spark, data_dir))


def _save(spark: SparkSession, data_dir: str, job: str, df: DataFrame, name: str | None = None) -> DataFrame:
    return write_table(df, os.path.join(job_dir(spark, data_dir, job), name or job))


# --- feed validation and current tables ------------------------------------------------


def validate_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Split the feed into accepted rows and a quarantine of rejected rows with reasons.

    Writes ``accepted``, ``rejected`` and ``reason_counts`` under ``out_dir``
    and returns the rejected rows as read back.
    """
    write_table(feed_ops.accepted_rows(feed), os.path.join(out_dir, "accepted"))
    rejected = write_table(feed_ops.rejected_rows(feed), os.path.join(out_dir, "rejected"))
    counts = rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    write_table(counts, os.path.join(out_dir, "reason_counts"), files_per_partition=1)
    return rejected


def county_feed_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected delivered rows with the first reason that applies; accepted rows written too."""
    return validate_feed(_feed(spark, data_dir), job_dir(spark, data_dir, "county_feed_validate"))


def upsert_current(current: DataFrame, path: str) -> DataFrame:
    """Merge usable or current rows into the county table keyed by ``geo_id, date``.

    The table is partitioned by month, so a day's deliveries (late rows
    included) rewrite only the few months they touch.  A stored row is
    replaced only by a later delivery, so replays change nothing.
    """

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if stored is None else stored.unionByName(new)
        return feed_ops.latest_delivery(rows).withColumn("month", month_label("date")).select(*new.columns)

    merged = merge_partitions(current.withColumn("month", month_label("date")), path, "month", merge, sorted_by=feed_ops.KEY)
    return merged.select(*feed_ops.CURRENT_COLUMNS)


def county_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value of every county and date, upserted into the current table."""
    path = os.path.join(job_dir(spark, data_dir, "county_current_snapshot"), "current")
    return upsert_current(feed_ops.accepted_rows(_feed(spark, data_dir)), path)


def upsert_population(population: DataFrame, path: str) -> DataFrame:
    """Merge latest estimates into the dimension keyed by ``geo_id, year`` (latest publication wins)."""
    merged = upsert(population, path, ("geo_id", "year"), ("published_at", "population"), "year")
    return merged.select("geo_id", "year", "population", "published_at")


def county_population_current(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(job_dir(spark, data_dir, "county_population_current"), "population")
    return upsert_population(_population(spark, data_dir), path)


# --- incremental merge by delivery day ----------------------------------------------------

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)
EPOCH = dt.date(1970, 1, 1)


def _micros(day: dt.date) -> int:
    return (day - EPOCH).days * 86_400_000_000


def _delivery_days(feed: DataFrame) -> dict[dt.date, int]:
    """Rows of every UTC delivery day, oldest first (bounded by the calendar)."""
    rows = feed.groupBy(utc_date("loaded_at").alias("day")).count().where("day IS NOT NULL").orderBy("day").collect()
    return {r["day"]: r["count"] for r in rows}


def merge_delivery_days(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    days_per_commit: int = 1,
    stop_after_commits: int | None = None,
) -> DataFrame:
    """Merge the feed into the current table one delivery day at a time, resumably.

    Batches are UTC delivery days in increasing order.  The commit log
    (``commits``) records every merged day and how many rows it had; a restarted
    run resumes with the first day that is not logged.  A day that has gained
    rows since is merged again, so later deliveries of a logged day are never
    missed; the merge keeps the latest delivery per key, so repeating a day
    changes nothing else.  ``days_per_commit`` merges several days in one
    upsert, which gives the same table and makes a first run over years of
    days faster.  Rejected rows go to a quarantine partitioned by delivery day,
    rewritten per batch, so a replayed batch never doubles them.
    ``stop_after_commits`` ends the run early, as a stop would.
    """
    target = os.path.join(out_dir, "current")
    commits = os.path.join(out_dir, "commits")
    quarantine = os.path.join(out_dir, "quarantine")
    logged = read_or_empty(spark, commits, COMMIT_SCHEMA).groupBy("load_date").agg(F.max_by("rows", "committed_at").alias("rows"))
    done = {r["load_date"]: r["rows"] for r in logged.collect()}
    rows = _delivery_days(feed)
    pending = [day for day, count in rows.items() if done.get(day) != count]
    made = 0
    for start in range(0, len(pending), days_per_commit):
        if stop_after_commits is not None and made >= stop_after_commits:
            break
        days = pending[start : start + days_per_commit]
        lo = F.timestamp_micros(F.lit(_micros(days[0])))
        hi = F.timestamp_micros(F.lit(_micros(days[-1] + dt.timedelta(days=1))))
        batch = feed.where((F.col("loaded_at") >= lo) & (F.col("loaded_at") < hi)).where(
            utc_date("loaded_at").isin(days)
        )
        rejected = feed_ops.rejected_rows(batch).withColumn("load_date", utc_date("loaded_at"))
        (
            cluster_for_write(rejected, "load_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_date")
            .parquet(quarantine)
        )
        # the merge reduces these rows together with the stored ones
        upsert_current(feed_ops.accepted_rows(batch), target)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(d, rows[d], now) for d in days], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(commits)
        made += 1
    if not table_exists(spark, target):
        return spark.createDataFrame([], _current_schema())
    return spark.read.parquet(target).select(*feed_ops.CURRENT_COLUMNS)


def _current_schema() -> T.StructType:
    s = tables.SCHEMAS[tables.COUNTY_DAILY]
    return T.StructType([s[c] for c in feed_ops.CURRENT_COLUMNS])


def county_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current county table after merging every delivery day of the feed."""
    out = job_dir(spark, data_dir, "county_incremental_merge")
    # years of days are pending on a first run
    return merge_delivery_days(spark, _feed(spark, data_dir), out, days_per_commit=128)


# --- county reports ----------------------------------------------------------------------


def county_daily_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _save(spark, data_dir, "county_daily_zscores", ca.county_daily_zscores(_current(spark, data_dir)))


def county_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_zscore_outliers(_current(spark, data_dir))


def county_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_extreme_days(current_series(spark, data_dir, ("state_name",)))


def county_anomaly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_anomaly_timeline(_current(spark, data_dir))


def county_cases_per_death(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_cases_per_death(_current(spark, data_dir))


def county_correction_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_correction_days(_current(spark, data_dir, labels=()))


def county_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_gap_report(_current(spark, data_dir, labels=()))


def county_monthly_high(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_monthly_high(_current(spark, data_dir))


def county_peak_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_peak_scaled(_current(spark, data_dir))


def county_cases_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_cases_per_100k(_current(spark, data_dir), _population(spark, data_dir))


def state_top_counties(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    per_100k = ca.county_cases_per_100k(_current(spark, data_dir), _population(spark, data_dir))
    return ca.state_top_counties(per_100k, k)


def county_monthly_high_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_monthly_high_per_100k(_current(spark, data_dir), _population(spark, data_dir))


def county_population_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_population_missing(_current(spark, data_dir), _population(spark, data_dir))


def county_weekly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_weekly_new_cases(_current(spark, data_dir, labels=()))


def county_monthly_new_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _save(spark, data_dir, "county_monthly_new_counts", ca.county_monthly_new_counts(_current(spark, data_dir)))


def county_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_peak_month(_current(spark, data_dir))


def county_seven_day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_seven_day_average(current_series(spark, data_dir))


def outlier_median_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.outlier_median_replacement(_current(spark, data_dir, labels=()))


def approx_delta_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.approx_delta_quantiles(_current(spark, data_dir, labels=()))


def approx_state_month_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.approx_state_month_percentiles(_current(spark, data_dir))


def iqr_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.iqr_outlier_days(_current(spark, data_dir, labels=()))


def monotone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.monotone_repair(_current(spark, data_dir, labels=()))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.iterative_outlier_trim(_current(spark, data_dir, labels=()))


def county_rolling_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case changes scored against each county's previous 28 days."""
    return ca.county_rolling_zscores(current_series(spark, data_dir))


def learned_expected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.learned_expected_changes(current_series(spark, data_dir, ("state_name",)))


def state_rollup_from_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.state_rollup_from_counties(_current(spark, data_dir))


def state_county_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = sa.clean_panel(tables.state_daily(spark, data_dir))
    return ca.state_county_reconciliation(panel, ca.state_rollup_from_counties(_current(spark, data_dir)))


def county_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_reporting_coverage(_current(spark, data_dir))


def county_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_dimension(_feed(spark, data_dir))


def county_late_arrivals(spark: SparkSession, data_dir: str, allowed_days: int = 2) -> DataFrame:
    return ca.county_late_arrivals(_feed(spark, data_dir), allowed_days)


def county_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, the delay from date to first delivery and its recent trend."""
    return ca.county_reporting_lag(_feed(spark, data_dir))


def county_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_revision_report(_feed(spark, data_dir))


def county_repeat_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_repeat_deliveries(_feed(spark, data_dir))


def county_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.county_feed_freshness(_feed(spark, data_dir))


def approx_distinct_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.approx_distinct_counties(_feed(spark, data_dir))


# --- the daily county batch ----------------------------------------------------------------

RUN_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])


def _input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identify an input by its files' names, sizes and modification times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return "-".join(map(str, row))


def county_analysis_run(spark: SparkSession, data_dir: str, stop_after: int | None = None) -> DataFrame:
    """The daily county batch: validate, update current tables, write the reports.

    Each step writes its tables and then a marker naming the input it was
    computed from.  A rerun or a resumed run skips every step whose marker
    matches the present input and redoes the rest, so finished reports are
    not recomputed and the tables end up as one uninterrupted run leaves them.
    Reports read the written current tables, which also cuts their lineage.
    ``stop_after`` ends the run after that many steps, as a stop would.
    """
    out = job_dir(spark, data_dir, "county_analysis_run")
    feed_path = tables.table_path(data_dir, tables.COUNTY_DAILY)
    pop_path = tables.table_path(data_dir, tables.COUNTY_POPULATION)
    fingerprint = _input_fingerprint(spark, [feed_path, pop_path])
    markers = os.path.join(out, "_steps")

    def marker(step: str) -> str:
        return os.path.join(markers, step)

    def finished(step: str) -> bool:
        # a marker whose writing was stopped has no success file or no line
        path = marker(step)
        line = spark.read.text(path).first() if table_exists(spark, path) else None
        return line is not None and line[0] == fingerprint

    def finish(step: str) -> None:
        spark.createDataFrame([(fingerprint,)], "value string").coalesce(1).write.mode("overwrite").text(marker(step))

    current_path = os.path.join(out, "county_current_snapshot")
    population_path = os.path.join(out, "county_population_current")

    def current() -> DataFrame:
        return spark.read.parquet(current_path).select(*feed_ops.CURRENT_COLUMNS)

    @cache
    def series() -> DataFrame:
        """Current rows by county, shuffled once for all reports that go through a county's days."""
        rows = current().select(*feed_ops.KEY, "state_name", "confirmed_cases", "deaths")
        return rows.repartition("geo_id").persist(StorageLevel.DISK_ONLY)

    def population() -> DataFrame:
        return spark.read.parquet(population_path).select("geo_id", "year", "population", "published_at")

    steps = [
        ("county_feed_validate", lambda: validate_feed(_feed(spark, data_dir), os.path.join(out, "county_feed_validate"))),
        ("county_current_snapshot", lambda: upsert_current(feed_ops.accepted_rows(_feed(spark, data_dir)), current_path)),
        ("county_population_current", lambda: upsert_population(_population(spark, data_dir), population_path)),
        ("county_daily_zscores", lambda: write_table(ca.county_daily_zscores(series()), os.path.join(out, "county_daily_zscores"))),
        ("county_monthly_new_counts", lambda: write_table(ca.county_monthly_new_counts(series()), os.path.join(out, "county_monthly_new_counts"))),
        ("county_cases_per_100k", lambda: write_table(ca.county_cases_per_100k(current(), population()), os.path.join(out, "county_cases_per_100k"))),
        ("state_rollup_from_counties", lambda: write_table(ca.state_rollup_from_counties(series()), os.path.join(out, "state_rollup_from_counties"))),
        ("county_late_arrivals", lambda: write_table(ca.county_late_arrivals(_feed(spark, data_dir)), os.path.join(out, "county_late_arrivals"))),
    ]
    result_paths = {
        "county_feed_validate": os.path.join(out, "county_feed_validate", "rejected"),
        "county_current_snapshot": current_path,
        "county_population_current": population_path,
    }
    counts = []
    try:
        for name, run in steps[:stop_after]:
            if not finished(name):
                run()
                finish(name)
            else:
                log.info("step %s already done for this input", name)
            path = result_paths.get(name, os.path.join(out, name))
            counts.append((name, spark.read.parquet(path).count()))
    finally:
        if series.cache_info().currsize:
            series().unpersist()
    return spark.createDataFrame(counts, RUN_SCHEMA)
