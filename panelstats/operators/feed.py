"""The county delivery feed: validation and reduction to current values.

The feed delivers one row per county, date and delivery.  Rows arrive late,
are revised (delivered again with other counts) and repeated.  A row is usable
when it has a county id, a non-negative case count, no negative death count
and a date no later than the UTC day it was delivered.  For each county and
date the current value is the usable delivery with the latest ``loaded_at``;
ties go to the larger case count, then the larger death count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.functions.columns import month_start, utc_date

KEY = ("geo_id", "date")
FEED_COLUMNS = ("geo_id", "date", "state_name", "county", "confirmed_cases", "deaths", "loaded_at")
CURRENT_COLUMNS = ("geo_id", "date", "state_name", "county", "confirmed_cases", "deaths", "loaded_at")
LABELS = ("state_name", "county")

# Reasons a delivered row cannot be used, in the order they are tested.
REJECT_REASONS = ("missing_geo_id", "missing_cases", "negative_count", "future_date")


def rejection_reason() -> Column:
    """The first reason that applies to a delivered row, or NULL for a usable row."""
    return (
        F.when(F.col("geo_id").isNull(), F.lit("missing_geo_id"))
        .when(F.col("confirmed_cases").isNull(), F.lit("missing_cases"))
        .when((F.col("confirmed_cases") < 0) | (F.col("deaths") < 0), F.lit("negative_count"))
        .when(F.col("date") > utc_date("loaded_at"), F.lit("future_date"))
    )


def is_usable() -> Column:
    """The same rules as :func:`rejection_reason`, written as plain conjuncts.

    Written this way the null and range tests reach the Parquet scan as
    pushed filters.
    """
    return F.col("geo_id").isNotNull() & is_usable_count()


def is_usable_count() -> Column:
    """The rules for a row's counts and date alone; it may not be assigned to a county."""
    return (
        F.col("confirmed_cases").isNotNull()
        & (F.col("confirmed_cases") >= 0)
        & (F.col("deaths").isNull() | (F.col("deaths") >= 0))
        & (F.col("date") <= utc_date("loaded_at"))
    )


def with_reason(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reason", rejection_reason())


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Delivered rows that cannot be used, unchanged, with the first reason that applies."""
    return with_reason(feed).where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def accepted_rows(feed: DataFrame) -> DataFrame:
    return feed.where(is_usable()).select(*FEED_COLUMNS)


def latest_delivery(rows: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Reduce usable rows to one per county and date: the latest delivery wins.

    ``max`` over a struct compares field by field: ``loaded_at``, then cases,
    then deaths, then the labels, so the survivor never depends on arrival
    order and exact repeats collapse.  The counts of the survivor do not depend
    on the labels, which are long; leave out those that are not needed.
    """
    columns = [c for c in CURRENT_COLUMNS if c not in set(LABELS) - set(labels)]
    return latest_by_month(rows, ["geo_id"], labels).select("geo_id", F.inline("days")).select(*columns)


def latest_by_month(rows: DataFrame, series: Sequence[str], labels: Sequence[str] = ()) -> DataFrame:
    """Per series and ``month``, the latest delivery of each of its days, in order (``days``).

    The days of a month are reduced side by side in one group, so they are shuffled and
    stored next to each other, where their equal labels and similar counts compress well.
    """
    version = F.struct("loaded_at", "confirmed_cases", "deaths", *labels, "date")
    days = F.array(*[F.max(F.when(F.dayofmonth("date") == day, version)) for day in range(1, 32)])
    months = rows.groupBy(*series, month_start("date").alias("month")).agg(days.alias("_days"))
    return months.select(*series, "month", F.filter("_days", lambda day: day.isNotNull()).alias("days"))


def current_rows(feed: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """The current value of every county and date.

    The reduction aggregates on every task before it shuffles (a partial
    ``max``), so repeated and revised deliveries collapse where they are read
    and even a county, or a group of copies, holding a large share of the feed
    never reaches one task whole; the shuffle then spreads rows by county and
    month.  Later per-county windows shuffle the reduced rows, at most one per
    county and calendar day.
    """
    return latest_delivery(accepted_rows(feed), labels)
