"""Forecasts of county cases, each made only from what was known when it was due."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstats.functions.columns import clip_lower, month_start, safe_divide, utc_date
from panelstats.operators.feed import current_rows, is_usable
from panelstats.session import job_dir
from panelstats.sources import tables
from panelstats.sources.sinks import write_table

COUNTY = "geo_id"
#: Days before an origin on which weekly cases are measured; rows take about two days to arrive.
CUTS = (2, 9, 16, 23)
#: Days after which a delivered row no longer counts for a forecast.
MEMORY = 92
#: Part of the nation's weekly growth that is taken to go on, and its bounds.
MOMENTUM, SLOWEST, FASTEST = 0.6, 0.3, 3.0


def month_counts(current: DataFrame) -> DataFrame:
    """Per county and month with rows, its latest counts at the month's end and two earlier days."""
    cases = F.col("confirmed_cases")

    def last(when: Column) -> Column:
        return F.max_by(F.when(when, cases), F.when(when, F.col("date")))

    return current.groupBy(COUNTY, month_start("date").alias("origin")).agg(
        F.max_by(cases, "date").alias("end"),
        last(F.dayofmonth("date") <= 28).alias("day28"),
        last(F.col("date") <= F.date_sub(F.last_day("date"), 28)).alias("early"),
        F.min("date").alias("first"),
        F.max("date").alias("latest"),
    )


def month_levels(counts: DataFrame) -> DataFrame:
    """Per county and month: cumulative cases before it, after 28 days of it, and 28 days before it.

    ``counts`` holds :func:`month_counts`.  Every month from the county's first to
    the one after the latest current date has a row; a county's count stays until it
    reports again.  ``origin`` is the month's first day.
    """
    in_turn = Window.partitionBy(COUNTY).orderBy("origin")
    latest = counts.agg(F.max("latest").alias("latest"))
    until = F.coalesce(F.add_months(F.lead("origin").over(in_turn), -1), F.add_months(F.trunc("latest", "month"), 1))
    spans = counts.drop("latest").crossJoin(F.broadcast(latest)).withColumn("_until", until)
    months = spans.withColumn("_month", F.explode(F.sequence("origin", "_until", F.expr("INTERVAL 1 MONTH"))))
    # in a month without rows every level is the last one known
    levels = [F.when(F.col("_month") == F.col("origin"), F.col(c)).otherwise(F.col("end")).alias(c) for c in ("day28", "early")]
    filled = months.select(COUNTY, F.col("_month").alias("origin"), "latest", "first", "end", *levels)
    filled = filled.withColumns({"before": F.lag("end").over(in_turn), "first": F.min("first").over(in_turn)})
    early = F.coalesce("early", "before")
    return filled.withColumn("_early", early).select(COUNTY, "origin", "latest", "first", "before", F.coalesce("day28", "before").alias("after"), F.lag("_early").over(in_turn).alias("earlier"))


def weekly_cases_as_known(feed: DataFrame) -> DataFrame:
    """Per county and origin, new cases of the last three weeks from rows delivered before it.

    Each row counts for the few origins between its delivery and ``MEMORY`` days
    after its date, so no snapshot of the feed is built.  Rows are first reduced by the
    month they came in, side by side for each origin ahead, and not repeated per origin.
    """
    rows = feed.where(is_usable()).select(COUNTY, "date", "loaded_at", "confirmed_cases")
    first = F.add_months(month_start(utc_date("loaded_at")), 1)
    last = month_start(F.date_add("date", MEMORY))
    row = F.struct("date", "loaded_at", "confirmed_cases")

    def ahead(months: int) -> Column:
        origin = F.add_months(first, months)
        counts = origin <= last
        levels = [F.max(F.when(counts & (F.col("date") <= F.date_sub(origin, cut)), row)).alias(f"_{i}") for i, cut in enumerate(CUTS)]
        return F.struct(F.lit(months).alias("_ahead"), F.max(counts).alias("_counts"), *levels)

    # a row comes in after its date, so it counts for at most this many origins
    origins = F.array(*[ahead(months) for months in range(MEMORY // 28 + 1)])
    by_arrival = rows.where(first <= last).groupBy(COUNTY, first.alias("_first")).agg(origins.alias("_origins"))
    counted = by_arrival.select(COUNTY, "_first", F.inline("_origins")).where("_counts")
    levels = [F.max(f"_{i}")["confirmed_cases"].alias(f"_{i}") for i in range(len(CUTS))]
    known = counted.groupBy(COUNTY, F.add_months("_first", F.col("_ahead")).alias("origin")).agg(*levels)
    # without an earlier row nothing is known to have come in that week
    weeks = [clip_lower(F.col(f"_{i}") - F.coalesce(f"_{i + 1}", f"_{i}")) for i in range(3)]
    return known.select(COUNTY, "origin", *[F.coalesce(w, F.lit(0)).alias(f"week{i}") for i, w in enumerate(weeks, 1)])


def forecast_cases(weekly: DataFrame) -> DataFrame:
    """New cases expected in the 28 days from each origin.

    The last week goes on, but at most at twice the larger of the two weeks
    before, as a backlog would not repeat.  It grows or shrinks with the whole
    nation's cases, whose trend is far steadier than a county's, more weakly each
    week.
    """
    # one row per origin
    nation = weekly.groupBy("origin").agg(safe_divide(F.sum("week1") + 10, F.sum("week2") + 10).alias("_growth"))
    growth = F.least(F.greatest("_growth", F.lit(SLOWEST)), F.lit(FASTEST))
    usual = F.least(F.col("week1"), 2 * F.greatest("week2", "week3") + 5)
    ahead = sum((F.pow(growth, F.lit(MOMENTUM * week)) for week in range(1, 5)), F.lit(0.0))
    return weekly.join(F.broadcast(nation), "origin").select(COUNTY, "origin", (usual * ahead).alias("predicted"))


def backtest(levels: DataFrame, forecasts: DataFrame, history_days: int = 56) -> DataFrame:
    """Forecasts beside what came, for counties with ``history_days`` of current rows before the origin.

    ``actual_new_cases`` is NULL while its 28 days are not over.
    ``repeated_new_cases`` is the plainest forecast, the 28 days before once more.
    """
    due = levels.where(F.col("first") <= F.date_sub("origin", history_days)).join(forecasts, [COUNTY, "origin"], "left")
    actual = F.when(F.date_add("origin", 27) <= F.col("latest"), clip_lower(F.col("after") - F.col("before")))
    return due.select(
        COUNTY,
        "origin",
        F.coalesce("predicted", F.lit(0.0)).alias("predicted_new_cases"),
        actual.alias("actual_new_cases"),
        clip_lower(F.col("before") - F.coalesce("earlier", F.lit(0))).alias("repeated_new_cases"),
    )


def forecast_errors(tested: DataFrame) -> DataFrame:
    """Per origin, the summed absolute error of the forecasts and of repeating the last 28 days."""
    known = tested.where("actual_new_cases IS NOT NULL")
    errors = {name: F.sum(F.abs(F.col(c) - F.col("actual_new_cases"))) for name, c in (("absolute_error", "predicted_new_cases"), ("repeated_error", "repeated_new_cases"))}
    return known.groupBy("origin").agg(F.count("*").alias("counties"), *[e.cast("double").alias(name) for name, e in errors.items()])


def county_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's forecast for the 28 days from every month's start, and how it fared.

    Also writes the error of every origin beside that of repeating the last 28
    days (``errors``).
    """
    feed = tables.county_daily(spark, data_dir)
    out = job_dir(spark, data_dir, "county_case_forecast")
    weekly = write_table(weekly_cases_as_known(feed), os.path.join(out, "weekly_cases"))
    counts = write_table(month_counts(current_rows(feed, labels=())), os.path.join(out, "month_counts"))
    tested = backtest(month_levels(counts), forecast_cases(weekly))
    tested = write_table(tested, os.path.join(out, "forecasts"))
    write_table(forecast_errors(tested), os.path.join(out, "errors"), files_per_partition=1)
    return tested.drop("repeated_new_cases")
