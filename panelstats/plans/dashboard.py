"""Figures behind an interactive dashboard: new counts by area and period, precomputed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.functions.columns import clip_lower, month_label
from panelstats.operators.feed import current_rows
from panelstats.operators.series import add_deltas, sum_or_zero
from panelstats.session import job_dir
from panelstats.sources import tables
from panelstats.sources.sinks import write_table

AREAS = {"nation": None, "state": "state_name", "county": "geo_id"}
PERIODS = {"all": None, "year": "year", "month": "month"}


def dashboard_figures(current: DataFrame) -> DataFrame:
    """New cases, new deaths and reporting counties for every area and period.

    Areas are the nation ('all'), each state and each county; periods are
    all time ('all'), each year and each month.  Corrections count as 0, so within a
    period the counties add up to their states and the nation, and an
    area's months to its years.

    Days shrink to one row per county and month before the nine groupings are formed, so
    those see a small part of the feed's rows.
    """
    counters = ("confirmed_cases", "deaths")
    changes = add_deltas(current.select("geo_id", "state_name", "date", *counters), counters, "geo_id")
    monthly = changes.groupBy("geo_id", "state_name", month_label("date").alias("month")).agg(
        sum_or_zero(clip_lower("confirmed_cases_day")).alias("cases"), sum_or_zero(clip_lower("deaths_day")).alias("deaths")
    )
    monthly = monthly.withColumn("year", F.substring("month", 1, 4))
    groupings = [[c for c in (area, period) if c] for area in AREAS.values() for period in PERIODS.values()]
    keys = ["state_name", "geo_id", "year", "month"]
    grouped = monthly.groupingSets([[F.col(c) for c in g] for g in groupings], *keys).agg(
        *[F.grouping(c).alias(f"_no_{c}") for c in keys],
        F.sum("cases").alias("new_cases"),
        F.sum("deaths").alias("new_deaths"),
        F.count_distinct("geo_id").alias("counties"),
    )
    # grouping() is 1 for a column that a grouping leaves out
    has = {c: F.col(f"_no_{c}") == 0 for c in keys}
    return grouped.select(
        F.when(has["geo_id"], "county").when(has["state_name"], "state").otherwise("nation").alias("area_level"),
        F.when(has["geo_id"], F.col("geo_id").cast("string")).when(has["state_name"], F.col("state_name")).otherwise("all").alias("area"),
        F.when(has["month"], F.col("month")).when(has["year"], F.col("year")).otherwise("all").alias("period"),
        "new_cases",
        "new_deaths",
        "counties",
    ).where("counties > 0")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's figures as a table, in folders by level and sorted by area."""
    figures = dashboard_figures(current_rows(tables.county_daily(spark, data_dir), labels=("state_name",)))
    path = os.path.join(job_dir(spark, data_dir, "dashboard_cube"), "figures")
    return write_table(figures, path, partition_by=["area_level"], sorted_by=["area", "period"]).select(*figures.columns)
