"""Structured Streaming jobs over the county feed and the state panel.

Every job reads its input as a file stream, keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` with keyed upserts
(see :func:`panelstats.sources.sinks.upsert`).  An upsert of the same rows
twice leaves the table as it was, and side outputs are written per batch id,
so a batch replayed after a failure (the checkpoint had not yet recorded it)
neither loses nor doubles anything.  A restarted job resumes from its
checkpoint with the first file it had not finished.

The streams run with the ``availableNow`` trigger: each run processes every
file present and stops, which suits a scheduled job; a long-running
deployment uses a processing-time trigger with the same code.

The state kept between micro-batches is the current county table itself, so late
rows (days or months late) and revisions take effect whenever they arrive;
nothing is dropped for lateness.  Beside it lie each county's first and last row of
every month.  Through them a batch finds the rows next to its own by reading
only the months it touches, not each county's whole history.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats.functions.columns import month_label, outside_band, safe_divide, utc_date
from panelstats.operators import feed as feed_ops
from panelstats.plans import county_analyses as ca
from panelstats.plans.county_jobs import upsert_current
from panelstats.session import ensure_checkpoint_dir, job_dir
from panelstats.sources import tables
from panelstats.sources.sinks import cluster_for_write, in_partitions, path_exists, table_exists, upsert, write_table


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    A landing folder is used as it is.  A single file is turned into a glob
    that matches exactly that file, since the file source lists folders.
    """
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Open Parquet files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def run_batches(stream: DataFrame, handle, checkpoint: str, name: str) -> None:
    """Run ``handle(batch, batch_id)`` on every micro-batch until the input is used up."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _quarantine(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write a batch's rejected rows with reasons, replacing that batch's earlier attempt."""
    rejected = feed_ops.rejected_rows(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
    (
        cluster_for_write(rejected, "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    return read_stream(spark, source, tables.SCHEMAS[tables.COUNTY_DAILY], max_files_per_trigger)


class CountyStreamLayout:
    """Folders of one county streaming job: checkpoint, current table, quarantine, outputs."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir
        self.checkpoint = os.path.join(out_dir, "_checkpoint")
        self.current = os.path.join(out_dir, "current")
        self.month_edges = os.path.join(out_dir, "month_edges")
        self.quarantine = os.path.join(out_dir, "quarantine")

    def output(self, name: str) -> str:
        return os.path.join(self.out_dir, name)


def _merge_current(spark: SparkSession, batch: DataFrame, batch_id: int, layout: CountyStreamLayout) -> tuple[DataFrame, bool]:
    """Quarantine the batch's rejected rows and upsert its usable ones.

    Returns those, repeats included, and whether they are all that the table holds.
    """
    _quarantine(batch, batch_id, layout.quarantine)
    arrived = feed_ops.accepted_rows(batch)
    is_first = not table_exists(spark, layout.current)
    upsert_current(arrived, layout.current)
    return arrived, is_first


def _current_table(spark: SparkSession, layout: CountyStreamLayout, months: list[str] | None = None) -> DataFrame:
    """The current table, or only the months named, which are its partitions."""
    table = spark.read.parquet(layout.current)
    if months is not None:
        table = table.withColumn("month", F.col("month").cast("string")).where(in_partitions("month", months))
    return table.select(*feed_ops.CURRENT_COLUMNS)


def _months_of(days: DataFrame, day: str = "date") -> list[str]:
    """The months of some days (bounded by the calendar)."""
    return [r[0] for r in days.select(month_label(day)).distinct().collect()]


def _merge_edges(spark: SparkSession, layout: CountyStreamLayout, months: list[str] | None = None) -> None:
    """Keep each county's first and last row of a month, per state it was reported under.

    Every task finds the edges among its own rows first, so few rows are shuffled.
    """
    rest = [c for c in feed_ops.CURRENT_COLUMNS if c not in ("date", "state_name", "geo_id")]
    row = F.struct("date", *rest)
    series = _current_table(spark, layout, months).groupBy("state_name", "geo_id", month_label("date").alias("month"))
    edges = series.agg(F.array_distinct(F.array(F.min(row), F.max(row))).alias("_edges"))
    edges = edges.select("state_name", "geo_id", "month", F.inline("_edges")).select(*feed_ops.CURRENT_COLUMNS, "month")
    upsert(edges, layout.month_edges, ["month"], None, "month")


def _series_around(
    spark: SparkSession, layout: CountyStreamLayout, months: list[str], members: DataFrame, series: list[str]
) -> tuple[list[str], DataFrame]:
    """Rows from which every change in some months can be computed.

    ``members`` holds the values of one column whose series are wanted.
    A changed row also changes the next row of its series, which may lie in a later
    month; the months of such rows are added and returned.  The result has all rows of
    these months and the first and last ones of all others.
    """
    edges = spark.read.parquet(layout.month_edges).withColumn("month", F.col("month").cast("string"))
    edges = edges.join(members, members.columns, "left_semi")
    before = F.lag("month").over(Window.partitionBy(*series).orderBy("month"))
    between = F.exists(F.lit(months), lambda m: (m < F.col("month")) & (F.col("_before").isNull() | (m >= F.col("_before"))))
    following = edges.select(*series, "month").distinct().withColumn("_before", before).where(between)
    months = sorted({*months, *(r[0] for r in following.select("month").distinct().collect())})
    inside = _current_table(spark, layout, months).join(members, members.columns, "left_semi")
    return months, inside.unionByName(edges.where(~in_partitions("month", months)).select(*feed_ops.CURRENT_COLUMNS))


def _county_changes(
    spark: SparkSession, layout: CountyStreamLayout, arrived: DataFrame, is_first: bool
) -> tuple[list[str], DataFrame]:
    """The months that a batch touched and the changes in them of the counties it touched.

    ``is_affected`` marks the changes that the batch made or altered.  A first batch made
    them all, so nothing needs to be looked up for it.
    """
    months = _months_of(arrived)
    _merge_edges(spark, layout, months)
    if is_first:
        rows = _current_table(spark, layout).select(*feed_ops.KEY, "state_name", "confirmed_cases", "deaths")
        return months, ca.county_changes(rows).withColumn("is_affected", F.lit(True))
    months, series = _series_around(spark, layout, months, arrived.select("geo_id").distinct(), ["geo_id"])
    return months, _marked_changes(series, arrived)


def _marked_changes(series: DataFrame, arrived: DataFrame) -> DataFrame:
    """The series' changes; ``is_affected`` marks a batch's own days and each one's next date.

    The days that arrived are laid among the rows of their county, so that one shuffle by
    county serves both the marks and the changes.
    """
    days = arrived.select(*feed_ops.KEY).distinct().withColumn("_mark", F.lit(True))
    rows = series.withColumn("_mark", F.lit(False)).unionByName(days, allowMissingColumns=True).repartition("geo_id")
    own = F.max("_mark").over(Window.partitionBy(*feed_ops.KEY))
    rows = rows.withColumn("_own", own).where(~F.col("_mark"))
    before = F.lag("_own", 1, False).over(Window.partitionBy("geo_id").orderBy("date"))
    return ca.county_changes(rows.withColumn("is_affected", F.col("_own") | before)).drop("_mark", "_own")


# --- the current county table ---------------------------------------------------------------


def ingest_county_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the current county table up to date from a stream of feed files.

    Returns the current table (one row per ``geo_id, date``).
    """
    ensure_checkpoint_dir(spark)
    layout = CountyStreamLayout(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_current(spark, batch, batch_id, layout)

    run_batches(_feed_stream(spark, source, max_files_per_trigger), handle, layout.checkpoint, "county_stream_ingest")
    return _current_table(spark, layout)


def county_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the county feed into the current county table."""
    src = tables.table_path(data_dir, tables.COUNTY_DAILY)
    return ingest_county_stream(spark, src, job_dir(spark, data_dir, "county_stream_ingest"))


# --- daily changes, revised as rows arrive ---------------------------------------------------

DELTA_COLUMNS = ("geo_id", "date", "confirmed_cases_day", "deaths_day")


def stream_county_deltas(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain every county's daily changes as feed files stream in.

    A row for date d changes its own change and that of the county's next
    date, so after each batch these changes are computed again and upserted.
    """
    ensure_checkpoint_dir(spark)
    layout = CountyStreamLayout(out_dir)
    deltas_path = layout.output("deltas")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, changes = _county_changes(spark, layout, *_merge_current(spark, batch, batch_id, layout))
        upsert(changes.where("is_affected").select(*DELTA_COLUMNS).withColumn("month", month_label("date")), deltas_path, feed_ops.KEY, None, "month")

    run_batches(_feed_stream(spark, source, max_files_per_trigger), handle, layout.checkpoint, "county_stream_deltas")
    return spark.read.parquet(deltas_path).select(*DELTA_COLUMNS)


def county_stream_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    src = tables.table_path(data_dir, tables.COUNTY_DAILY)
    return stream_county_deltas(spark, src, job_dir(spark, data_dir, "county_stream_deltas"))


# --- monthly highs, revised as rows arrive -------------------------------------------------

HIGH_COLUMNS = ("geo_id", "year", "month", "date", "highest_monthly_confirmed_cases")


def stream_county_monthly_high(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep every county-month's highest current case count up to date.

    After each batch the months it touched are recomputed from the current
    table, so a revision to lower counts can lower a month's high.
    """
    ensure_checkpoint_dir(spark)
    layout = CountyStreamLayout(out_dir)
    highs_path = layout.output("monthly_high")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed, _ = _merge_current(spark, batch, batch_id, layout)
        months = changed.select(
            "geo_id", F.year("date").cast("long").alias("year"), F.month("date").cast("long").alias("month")
        ).distinct()
        current = _current_table(spark, layout, _months_of(changed))
        touched = current.join(changed.select("geo_id").distinct(), "geo_id", "left_semi")
        highs = (
            ca.county_monthly_high(touched)
            .join(months, ["geo_id", "year", "month"], "left_semi")
            .select(*HIGH_COLUMNS)
            .withColumn("year_month", F.format_string("%04d-%02d", "year", "month"))
        )
        upsert(highs, highs_path, ("geo_id", "year", "month"), None, "year_month")

    run_batches(
        _feed_stream(spark, source, max_files_per_trigger), handle, layout.checkpoint, "county_monthly_high"
    )
    return spark.read.parquet(highs_path).select(*HIGH_COLUMNS)


def streaming_county_monthly_high(spark: SparkSession, data_dir: str) -> DataFrame:
    src = tables.table_path(data_dir, tables.COUNTY_DAILY)
    return stream_county_monthly_high(spark, src, job_dir(spark, data_dir, "streaming_county_monthly_high"))


# --- state totals, revised as rows arrive --------------------------------------------------

TOTAL_COLUMNS = ("state_name", "date", "confirmed_cases", "deaths")


def stream_state_totals(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep state totals of the latest county counters up to date.

    Stored are the moves of each state and date: by how much its counties went up
    or down that day.  A batch computes them again for the months it touched, and the
    totals are their running sum.  A revision may move a county to another
    state; the state it leaves is touched too.  Which states a batch touches is written
    down before its rows are merged, so a replayed batch still knows where
    counties came from.
    """
    ensure_checkpoint_dir(spark)
    layout = CountyStreamLayout(out_dir)
    totals_path, moves_path = layout.output("state_totals"), layout.output("state_moves")

    def handle(batch: DataFrame, batch_id: int) -> None:
        states = os.path.join(layout.output("touched_states"), str(batch_id))
        if not table_exists(spark, states):
            rows = feed_ops.accepted_rows(batch).select(*feed_ops.KEY, "state_name")
            if table_exists(spark, layout.current):
                stored = _current_table(spark, layout, _months_of(rows)).select(*feed_ops.KEY, "state_name")
                rows = rows.unionByName(stored.join(rows.select(*feed_ops.KEY).distinct(), list(feed_ops.KEY), "left_semi"))
            write_table(rows.select("state_name", month_label("date").alias("month")).distinct(), states)
        touched = spark.read.schema("state_name string, month string").parquet(states)
        _, is_first = _merge_current(spark, batch, batch_id, layout)
        months = [r[0] for r in touched.select("month").distinct().collect()]
        _merge_edges(spark, layout, months)
        if is_first:
            series = _current_table(spark, layout)
        else:
            months, series = _series_around(spark, layout, months, touched.select("state_name").distinct(), ["state_name", "geo_id"])
        moves = ca.state_moves(series).withColumn("month", month_label("date")).where(in_partitions("month", months))
        # a state-month that lost its last row keeps an empty one, which replaces what was stored
        gone = touched.join(moves, ["state_name", "month"], "left_anti")
        upsert(moves.unionByName(gone, allowMissingColumns=True), moves_path, ["state_name", "month"], None, "month")

        stored = spark.read.schema(moves.schema).parquet(moves_path).join(touched.select("state_name").distinct(), "state_name", "left_semi")
        totals = ca.totals_of_moves(stored.where("date IS NOT NULL")).withColumn("month", month_label("date"))
        empty = stored.where("date IS NULL").select("state_name", "month")
        later = totals.select("state_name", *TOTAL_COLUMNS[1:], "month").unionByName(empty, allowMissingColumns=True)
        upsert(later.where(F.col("month") >= min(months)) if months else later, totals_path, ["state_name", "month"], None, "month")

    run_batches(_feed_stream(spark, source, max_files_per_trigger), handle, layout.checkpoint, "state_totals")
    return spark.read.parquet(totals_path).where("date IS NOT NULL").select(*TOTAL_COLUMNS)


def streaming_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    src = tables.table_path(data_dir, tables.COUNTY_DAILY)
    return stream_state_totals(spark, src, job_dir(spark, data_dir, "streaming_state_totals"))


# --- delivery volume ----------------------------------------------------------------------

COUNT_COLUMNS = ("state_name", "load_day", "deliveries", "counties", "unassigned")


def stream_delivery_counts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count deliveries per state and UTC delivery day as they stream in.

    Each batch's counts per state, delivery day and county (NULL for unassigned
    rows) are stored under its batch id, and the state-days it touched are
    summarised again over all batches: total deliveries, distinct counties and
    unassigned rows.  The stream itself keeps no state, files count in whatever
    order and however late they arrive, and a replayed batch replaces its own
    counts.  Invalid rows and exact repeats count, since this measures the feed
    itself.
    """
    ensure_checkpoint_dir(spark)
    layout = CountyStreamLayout(out_dir)
    members_path = layout.output("county_deliveries")
    counts_path = layout.output("delivery_counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("state_name", utc_date("loaded_at").alias("load_day"), "geo_id")
        counted = rows.groupBy("state_name", "load_day", "geo_id").agg(F.count(F.lit(1)).alias("n"))
        counted = counted.withColumn("month", month_label("load_day")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            cluster_for_write(counted, "month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch_id")
            .parquet(members_path)
        )
        members = spark.read.parquet(members_path).withColumn("month", F.col("month").cast("string"))
        members = members.where(in_partitions("month", _months_of(rows, "load_day")))
        days = rows.select(F.col("state_name").alias("_state"), F.col("load_day").alias("_day")).distinct()
        same = F.col("state_name").eqNullSafe(F.col("_state")) & F.col("load_day").eqNullSafe(F.col("_day"))
        members = members.join(days, same, "left_semi")
        per_county = members.groupBy("state_name", "load_day", "geo_id").agg(F.sum("n").alias("n"))
        summary = per_county.groupBy("state_name", "load_day").agg(
            F.sum("n").cast("long").alias("deliveries"),
            F.count("geo_id").cast("long").alias("counties"),
            F.coalesce(F.sum(F.when(F.col("geo_id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("unassigned"),
        )
        upsert(summary.withColumn("month", month_label("load_day")), counts_path, ("state_name", "load_day"), None, "month")

    run_batches(_feed_stream(spark, source, max_files_per_trigger), handle, layout.checkpoint, "delivery_counts")
    return spark.read.parquet(counts_path).select(*COUNT_COLUMNS)


def streaming_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    src = tables.table_path(data_dir, tables.COUNTY_DAILY)
    return stream_delivery_counts(spark, src, job_dir(spark, data_dir, "streaming_delivery_counts"))


# --- moments of county changes, and alerts ----------------------------------------------------

MOMENT_COLUMNS = ("geo_id", "measure", "changes", "mean_change", "stddev_change")
ALERTS = "geo_id bigint, state_name string, date date, measure string, value bigint, zscore double, batch_id bigint"
ALERT_COLUMNS = tuple(c.split()[0] for c in ALERTS.split(", "))
MOMENT_BUCKETS = 32


def _by_measure(changes: DataFrame, *keep: str) -> DataFrame:
    """One row per change and measure; ``value`` is NULL where there is no change."""
    measures = [F.struct(F.lit(m).alias("measure"), F.col(f"{m}_day").alias("value")) for m in ca.MEASURES]
    return changes.select("geo_id", *keep, F.inline(F.array(*measures)))


def _merge_moments(spark: SparkSession, layout: CountyStreamLayout, months: list[str], changes: DataFrame) -> DataFrame:
    """Bring the changes' moments up to date with a batch and return the scores of what it changed.

    ``months`` and ``changes`` come from :func:`_county_changes`.

    The number, sum and sum of squares of a county's changes are kept per month, as
    exact whole numbers.  A late row or a revision replaces the sums of its own
    month, so what it corrects is undone, a replayed batch undoes nothing
    twice, and a county's moments are the sums over its months.
    """
    sums_path, moments_path = layout.output("month_sums"), layout.output("moments")
    value = F.col("value").cast("decimal(19,0)")
    inside = _by_measure(changes.withColumn("month", month_label("date")).where(in_partitions("month", months)), "month")
    sums = inside.groupBy("geo_id", "measure", "month").agg(F.count("value").alias("n"), F.sum("value").alias("total"), F.sum(value * value).cast("decimal(38,0)").alias("squares"))
    upsert(cluster_for_write(sums, "month"), sums_path, ["geo_id", "measure", "month"], None, "month")

    stored = spark.read.parquet(sums_path).join(changes.select("geo_id").distinct(), "geo_id", "left_semi")
    whole = stored.groupBy("geo_id", "measure").agg(*[F.sum(c).cast(t).alias(c) for c, t in (("n", "bigint"), ("total", "bigint"), ("squares", "decimal(38,0)"))])
    total = F.col("total").cast("decimal(19,0)")
    spread = (F.col("n").cast("decimal(19,0)") * F.col("squares") - total * total).cast("double")
    moments = whole.select(
        "geo_id",
        "measure",
        F.col("n").alias("changes"),
        safe_divide("total", "n").alias("mean_change"),
        F.when(F.col("n") > 1, F.sqrt(spread / F.col("n") / (F.col("n") - 1))).alias("stddev_change"),
        F.pmod(F.xxhash64("geo_id"), F.lit(MOMENT_BUCKETS)).cast("int").alias("bucket"),
    )
    stored = upsert(moments, moments_path, ["geo_id", "measure"], None, "bucket")

    # one row per county, so that changes stay where they are and need no shuffle by measure
    moment = F.struct("mean_change", "stddev_change")
    wide = stored.groupBy("geo_id").agg(*[F.max(F.when(F.col("measure") == m, moment)).alias(f"_{m}") for m in ca.MEASURES])
    scores = [F.struct(F.lit(m).alias("measure"), F.col(f"{m}_day").alias("value"), F.col(f"_{m}").alias("_moment")) for m in ca.MEASURES]
    new = changes.where("is_affected").join(wide, "geo_id").select("geo_id", "state_name", "date", F.inline(F.array(*scores)))
    score = safe_divide(F.col("value") - F.col("_moment.mean_change"), F.col("_moment.stddev_change"))
    return new.where("value IS NOT NULL").withColumn("zscore", score)


def _score_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, layout: CountyStreamLayout, path: str, wanted: Column | None = None
) -> None:
    """Merge a batch and write the scores of what it changed, or the ``wanted`` ones.

    Its changes go into the moments first and are then scored against them; they are kept
    on disk meanwhile, so that each county's days are shuffled once.
    """
    months, changes = _county_changes(spark, layout, *_merge_current(spark, batch, batch_id, layout))
    changes = changes.select(*DELTA_COLUMNS, "state_name", "is_affected").persist(StorageLevel.DISK_ONLY)
    try:
        scored = _merge_moments(spark, layout, months, changes)
        _write_scores(scored if wanted is None else scored.where(wanted), batch_id, path)
    finally:
        changes.unpersist()


def _write_scores(scored: DataFrame, batch_id: int, path: str) -> None:
    """Write a batch's scores, replacing those of its earlier attempt."""
    rows = scored.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*ALERT_COLUMNS)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def stream_change_moments(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep count, mean and deviation of every county's daily changes up to date.

    Each batch's changes are scored against them as soon as they arrive
    (``scores``, by batch).  Returns one row per county and measure.
    """
    ensure_checkpoint_dir(spark)
    layout = CountyStreamLayout(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _score_batch(spark, batch, batch_id, layout, layout.output("scores"))

    run_batches(_feed_stream(spark, source, max_files_per_trigger), handle, layout.checkpoint, "change_moments")
    return spark.read.parquet(layout.output("moments")).select(*MOMENT_COLUMNS)


def county_change_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and deviation of every county's daily changes, kept from the feed's stream."""
    src = tables.table_path(data_dir, tables.COUNTY_DAILY)
    return stream_change_moments(spark, src, job_dir(spark, data_dir, "county_change_moments"))


def stream_anomaly_alerts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    lo: float = -3.0,
    hi: float = 3.0,
) -> DataFrame:
    """Alert when a streamed county-day's change scores beyond ``lo..hi``.

    After each batch, the county-days it changed (its rows and each county's next
    date) are scored against the stored moments of the county's changes known so
    far.  An alert row names the county-day, measure, change and score, and the batch
    that raised it; a replayed batch rewrites only its own alerts.
    """
    ensure_checkpoint_dir(spark)
    layout = CountyStreamLayout(out_dir)
    alerts_path = layout.output("alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _score_batch(spark, batch, batch_id, layout, alerts_path, outside_band("zscore", lo, hi))

    run_batches(_feed_stream(spark, source, max_files_per_trigger), handle, layout.checkpoint, "anomaly_alerts")
    if not path_exists(spark, alerts_path):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(alerts_path).select(*ALERT_COLUMNS)


def streaming_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    src = tables.table_path(data_dir, tables.COUNTY_DAILY)
    return stream_anomaly_alerts(spark, src, job_dir(spark, data_dir, "streaming_anomaly_alerts"))


# --- the state panel --------------------------------------------------------------------------

PANEL_COLUMNS = ("date", "state_name", "state_fips_code", "confirmed_cases", "deaths")


def ingest_state_panel_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append the state panel from a stream, one row per state and date.

    Repeated deliveries are dropped by a streaming de-duplication on
    ``state_name, date`` (rows equal there are copies); its state holds one
    key per state and day.  The file sink and the checkpoint together write
    each row exactly once, also across restarts.
    """
    ensure_checkpoint_dir(spark)
    table = os.path.join(out_dir, "state_panel")
    stream = read_stream(spark, source, tables.SCHEMAS[tables.STATE_DAILY], max_files_per_trigger)
    query = (
        stream.dropDuplicates(["state_name", "date"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .option("path", table)
        .queryName("state_panel_ingest")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(tables.SCHEMAS[tables.STATE_DAILY]).parquet(table).select(*PANEL_COLUMNS)


def state_panel_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    src = tables.table_path(data_dir, tables.STATE_DAILY)
    return ingest_state_panel_stream(spark, src, job_dir(spark, data_dir, "state_panel_stream_ingest"))
