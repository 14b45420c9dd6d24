"""The course of county epidemics: groups of similar curves, and single waves."""

from __future__ import annotations

import os
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.functions.columns import clip_lower, month_start, safe_divide
from panelstats.operators.feed import current_rows
from panelstats.operators.series import add_deltas, sum_or_zero
from panelstats.session import job_dir
from panelstats.sources import tables
from panelstats.sources.sinks import write_table

# Python workers get this module's helpers with the task
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTY = "geo_id"

# --- groups of counties -----------------------------------------------------------------


def monthly_cases(current: DataFrame) -> DataFrame:
    """Per county and month, the sum of clipped case changes."""
    changes = add_deltas(current.select(COUNTY, "date", "confirmed_cases"), ["confirmed_cases"], COUNTY)
    return changes.groupBy(COUNTY, month_start("date").alias("month")).agg(sum_or_zero(clip_lower("confirmed_cases_day")).alias("new_cases"))


def monthly_curves(monthly: DataFrame, months: list) -> DataFrame:
    """Each county's share of its new cases in each of ``months``, as an array.

    Counties without new cases have no curve.
    """
    by_month = monthly.groupBy(COUNTY).agg(F.sum("new_cases").alias("_all"), F.map_from_entries(F.collect_list(F.struct("month", "new_cases"))).alias("_in"))
    shares = [safe_divide(F.coalesce(F.try_element_at("_in", F.lit(m)), F.lit(0)), "_all") for m in months]
    return by_month.where("_all > 0").select(COUNTY, F.array(*shares).alias("curve"))


def _distance(centre: list[float]) -> Column:
    squares = F.zip_with("curve", F.lit(centre), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(centres: list[list[float]]) -> Column:
    """Place of the nearest centre, from 0 (ties: the first)."""
    distances = F.array(*[_distance(c) for c in centres])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def settled_groups(curves: DataFrame, k: int = 4, slack: float = 0.005) -> tuple[DataFrame, list[list[float]]]:
    """Group curves by k-means, ``k`` being 2 or more, until no other centre is nearer than a curve's own by over ``slack``.

    Returns the curves with ``group_id`` from 1 and their ``distance`` to their group's centre,
    and the centres, each the mean of its members.  A group that runs
    empty starts again at the curve farthest from its centre, so fewer than ``k``
    groups remain only if there are fewer different curves.

    Each step is an aggregate over the curves that returns one row per group;
    ``curves`` should be a written table, since every step reads it.
    """
    if curves.isEmpty():
        return curves.select("*", F.lit(1).alias("group_id"), F.lit(0.0).alias("distance")), []
    seeds = KMeans(k=k, seed=1, maxIter=10, featuresCol="v").fit(curves.select(array_to_vector("curve").alias("v")))
    centres = [c.tolist() for c in seeds.clusterCenters()]
    width = len(centres[0])
    while True:
        placed = curves.withColumn("_group", _nearest(centres))
        own = F.element_at(F.array(*[_distance(c) for c in centres]), F.col("_group") + 1)
        means = F.array(*[F.avg(F.col("curve")[i]) for i in range(width)])
        found = placed.groupBy("_group").agg(means.alias("mean"), F.max_by("curve", own).alias("far"), F.max(own).alias("far_off")).orderBy("_group").collect()
        if len(found) < k:
            farthest = max(found, key=lambda r: r["far_off"])
            if farthest["far_off"] > 1e-12:
                centres = [centres[r["_group"]] for r in found] + [farthest["far"]]
                continue
        grouping = {r["_group"]: i for i, r in enumerate(found)}
        centres, before = [r["mean"] for r in found], centres
        group = F.element_at(F.lit([grouping.get(i, -1) for i in range(len(before))]), _nearest(before) + 1)
        distances = F.array(*[_distance(c) for c in centres])
        members = curves.select("*", (group + 1).alias("group_id"), distances.alias("_all")).withColumn("distance", F.element_at("_all", F.col("group_id")))
        if members.where(F.array_min("_all") < (1 - slack) * F.col("distance")).isEmpty():
            return members.drop("_all"), centres


def county_wave_groups(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Counties grouped by when their cases came, whatever their size.

    Also writes each group's centre by month (``centres``).
    """
    out = job_dir(spark, data_dir, "county_wave_groups")
    current = current_rows(tables.county_daily(spark, data_dir), labels=())
    monthly = write_table(monthly_cases(current), os.path.join(out, "monthly_cases"))
    months = [r[0] for r in monthly.select("month").distinct().orderBy("month").collect()]  # bounded by the calendar
    curves = write_table(monthly_curves(monthly, months), os.path.join(out, "curves"))
    members, centres = settled_groups(curves, k)
    by_month = [(g, m, share) for g, centre in enumerate(centres, 1) for m, share in zip(months, centre, strict=True)]
    write_table(spark.createDataFrame(by_month, "group_id int, month date, share double"), os.path.join(out, "centres"), files_per_partition=1)
    return members.select(COUNTY, "group_id", "distance")


# --- single waves ---------------------------------------------------------------------------

WAVES = "geo_id bigint, wave int, start_date date, peak_date date, end_date date, new_cases bigint, peak_weekly_cases double, share double"


def turning_points(level: np.ndarray, rise: float) -> list[tuple[int, int, int, bool]]:
    """Peaks that stand out by ``rise`` on both sides, with the valleys around them.

    A peak counts once the level has climbed by ``rise`` from the lowest point
    since the last one.  It is over once the level has fallen by as much; the last
    one may still be going on, and the first may have begun before the series.
    Returns (valley, peak, valley, over) places.
    """
    found: list[tuple[int, int, bool]] = []
    low = high = valley = 0
    climbing = True
    for i, x in enumerate(level):
        if climbing:
            if x > level[high]:
                high = i
            elif x <= level[high] - rise:
                found.append((valley, high, True))
                climbing, low = False, i
        elif x < level[low]:
            low = i
        elif x >= level[low] + rise:
            climbing, valley, high = True, low, i
    if climbing and level[high] - level[valley : high + 1].min() >= rise:
        found.append((valley, high, False))
    # a wave ends where the next one begins, and the last where it is lowest
    ends = [v for v, *_ in found[1:]] + [len(level) - 1 if climbing else low]
    return [(v, p, e, over) for (v, p, over), e in zip(found, ends, strict=False)]


def _waves_of(rows: pd.DataFrame, noise: float, share: float, edge: float) -> pd.DataFrame:
    cases = rows.set_index(pd.DatetimeIndex(rows["date"])).sort_index()["confirmed_cases"].asfreq("D").ffill()
    weekly = cases.diff().fillna(0).rolling(7, center=True, min_periods=1).sum()
    # a median over three weeks leaves out backlogs and corrections, which fill one
    weekly = weekly.rolling(21, center=True, min_periods=1).median().clip(lower=0).to_numpy()
    # square roots of counts vary by chance equally at every level
    level = np.sqrt(weekly)
    out = []
    for low, peak, end, over in turning_points(level, max(noise, share * level.max())):
        busy = np.flatnonzero(weekly[low : end + 1] >= edge * weekly[peak]) + low
        first, last = int(busy[0]), int(busy[-1])
        brought = max(0, int(cases.iloc[last] - cases.iloc[max(first - 1, 0)]))
        ended = cases.index[last].date() if over else None
        out.append((rows[COUNTY].iat[0], len(out) + 1, cases.index[first].date(), cases.index[peak].date(), ended, brought, float(weekly[peak]), brought / max(1, int(cases.iloc[-1]))))
    return pd.DataFrame(out, columns=[c.split()[0] for c in WAVES.split(", ")])


def waves(current: DataFrame, noise: float = 2.5, share: float = 0.12, edge: float = 0.1) -> DataFrame:
    """Each county's waves of infection, numbered in turn.

    A wave is a rise and fall of weekly cases that stands out against chance: on
    the square root of weekly cases, by at least ``noise`` and by ``share`` of the
    county's highest value.  It starts and ends where weekly cases pass ``edge`` of
    its peak, or at the lowest point between two waves.  ``end_date`` is NULL while a
    wave has not fallen again.  ``new_cases`` is what the counter gained over the
    wave, ``share`` its part of the county's latest count.

    Finding the turns is sequential, so each county runs in one pandas call; it
    has at most one row per day.
    """

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        return _waves_of(rows, noise, share, edge)

    return current.select(COUNTY, "date", "confirmed_cases").groupBy(COUNTY).applyInPandas(found, WAVES)


def county_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each county's waves began, peaked and ended, and how many cases each brought."""
    return waves(current_rows(tables.county_daily(spark, data_dir), labels=()))

