"""What the county feed said at any time: versions of counts, and totals as known.

The current table answers what is known now.  These jobs answer what was known
then: every version of a county-day's counts with the time it held, and state
totals along two time axes, the month reported on and the month in which one looks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstats.functions.columns import month_label, utc_date
from panelstats.operators.feed import KEY, is_usable
from panelstats.session import job_dir
from panelstats.sources import tables
from panelstats.sources.sinks import merge_partitions, write_table

# --- versions of every county-day ----------------------------------------------------

VERSION_COLUMNS = ("geo_id", "date", "version", "confirmed_cases", "deaths", "valid_from", "valid_to")


def counted_deliveries(feed: DataFrame) -> DataFrame:
    """Usable deliveries, one per county, date and delivery time.

    Of rows delivered at the same time the one with more cases counts, then the
    one with more deaths.  Repeats collapse on the tasks that read them.
    """
    best = F.max(F.struct("confirmed_cases", "deaths"))
    rows = feed.where(is_usable()).groupBy(*KEY, "loaded_at").agg(best.alias("_b"))
    return rows.select(*KEY, "loaded_at", "_b.*")


def with_versions(deliveries: DataFrame) -> DataFrame:
    """Number the versions of each county-day's counts and say when each held.

    A delivery opens a version when it is the first or its counts differ from the
    delivery before.  Later deliveries of the same counts confirm the version and
    carry its number; they matter when a late file brings other counts from
    between the two, which then split the version.
    """
    in_turn = Window.partitionBy(*KEY).orderBy("loaded_at")
    counts = F.struct("confirmed_cases", "deaths")
    opens = F.lag(F.lit(True)).over(in_turn).isNull() | ~counts.eqNullSafe(F.lag(counts).over(in_turn))
    # read backwards, the next opening is a running minimum
    later = Window.partitionBy(*KEY).orderBy(F.desc("loaded_at")).rowsBetween(Window.unboundedPreceding, -1)
    opened = F.when(F.col("_opens"), F.col("loaded_at"))
    return (
        deliveries.withColumn("_opens", opens)
        .withColumns(
            {
                "version": F.count_if("_opens").over(in_turn).cast("int"),
                "valid_from": F.max(opened).over(in_turn),
                "valid_to": F.min(opened).over(later),
            }
        )
        .drop("_opens")
    )


def merge_history(feed: DataFrame, path: str) -> DataFrame:
    """Add deliveries to the history table at ``path`` and return its versions.

    The table holds every counted delivery with its version, partitioned by the
    month of its date.  New deliveries take their place among the stored ones
    whenever they arrive, so files give the same history in any order, and a file
    merged twice changes nothing.  Only months with new deliveries are rewritten.
    """
    new = with_versions(counted_deliveries(feed)).withColumn("month", month_label("date"))

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        if stored is None:
            return new
        counts = F.max(F.struct("confirmed_cases", "deaths")).alias("_b")
        both = stored.unionByName(new).groupBy(*KEY, "loaded_at").agg(counts).select(*KEY, "loaded_at", "_b.*")
        return with_versions(both).withColumn("month", month_label("date")).select(*new.columns)

    return versions(merge_partitions(new, path, "month", merge))


def versions(history: DataFrame) -> DataFrame:
    """One row per version, without the deliveries that only confirmed one."""
    return history.where(F.col("loaded_at") == F.col("valid_from")).select(*VERSION_COLUMNS)


def counts_as_of(history_versions: DataFrame, moment: Column) -> DataFrame:
    """The counts of every county and date as they were known at a moment."""
    holds = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history_versions.where(holds).select(*KEY, "confirmed_cases", "deaths")


def county_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each county-day's counts with the time it was current."""
    path = os.path.join(job_dir(spark, data_dir, "county_value_history"), "history")
    return merge_history(tables.county_daily(spark, data_dir), path)


# --- state totals as known at every month end -------------------------------------------


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_date(number: str) -> Column:
    return F.make_date(F.floor(F.col(number) / 12).cast("int"), F.col(number) % 12 + 1, F.lit(1))


def month_end_rows(feed: DataFrame) -> DataFrame:
    """Per county, month of date and month of delivery, the one row that can count at a month end.

    That is the latest date delivered, as delivered last.  Months are numbered.
    """
    row = F.struct("date", "loaded_at", "confirmed_cases", "deaths", "state_name")
    months = [_month_number(F.col("date")).alias("_of"), _month_number(utc_date("loaded_at")).alias("known")]
    return feed.where(is_usable()).groupBy("geo_id", *months).agg(F.max(row).alias("row"))


def totals_as_known(arrived: DataFrame) -> DataFrame:
    """Each month-end state total as it was known at that and every later month end.

    ``arrived`` holds :func:`month_end_rows`.  A county enters a month's total with
    its latest row dated up to the month's end, as delivered by the end of
    ``known_month``.  One row per state, report month and known month with at least
    one such county.

    No month's snapshot is built: from the rows follow the few pairs of months at
    which a county's part changes.  The changes are added up per state and summed
    along ``known_month``.
    """
    end = arrived.agg(F.max("known").alias("_end"))

    # What arrived in a month can count for its date's month and every later one.
    reach = F.explode(F.sequence("_of", "known")).alias("report")
    cells = arrived.select("geo_id", "known", "row", reach).groupBy("geo_id", "report", "known").agg(F.max("row").alias("row"))
    late = cells.where("report < known")
    # At its own end, a month's total counts the latest date of all that has arrived.
    in_turn = Window.partitionBy("geo_id").orderBy("report")
    first = (
        cells.where("report = known")
        .crossJoin(F.broadcast(end))
        .select("geo_id", "report", F.max("row").over(in_turn).alias("row"), (F.lead("report").over(in_turn) - 1).alias("_last"), "_end")
        .select("geo_id", F.explode(F.sequence("report", F.coalesce("_last", "_end"))).alias("report"), "row")
        .withColumn("known", F.col("report"))
    )
    by_known = Window.partitionBy("geo_id", "report").orderBy("known")
    counting = first.unionByName(late).withColumn("row", F.max("row").over(by_known))
    changed = counting.withColumn("_before", F.lag("row").over(by_known)).where(~F.col("row").eqNullSafe(F.col("_before")))
    parts = [
        F.struct(
            F.col(f"{source}.state_name").alias("state_name"),
            F.lit(sign).alias("counties"),
            (sign * F.col(f"{source}.confirmed_cases")).alias("confirmed_cases"),
            (sign * F.coalesce(F.col(f"{source}.deaths"), F.lit(0))).alias("deaths"),
        )
        for source, sign in (("row", 1), ("_before", -1))
    ]
    moves = changed.select("report", "known", F.inline(F.array(*parts))).where("confirmed_cases IS NOT NULL")
    sums = ("confirmed_cases", "deaths", "counties")
    moves = moves.groupBy("state_name", "report", "known").agg(*[F.sum(c).alias(c) for c in sums])
    by_state = Window.partitionBy("state_name", "report").orderBy("known")
    totals = moves.crossJoin(F.broadcast(end)).select(
        "state_name", "report", *[F.sum(c).over(by_state).alias(c) for c in sums], "known", F.coalesce(F.lead("known").over(by_state) - 1, "_end").alias("_last")
    )
    return totals.where("counties > 0").withColumn("known", F.explode(F.sequence("known", "_last"))).select(
        "state_name", _month_date("report").alias("report_month"), _month_date("known").alias("known_month"), *sums
    )


def state_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month-end state total has moved since it was first known; written as a table."""
    out = job_dir(spark, data_dir, "state_totals_as_known")
    # far smaller than the feed, and read several times
    arrived = write_table(month_end_rows(tables.county_daily(spark, data_dir)), os.path.join(out, "month_end_rows"))
    return write_table(totals_as_known(arrived), os.path.join(out, "totals"))
