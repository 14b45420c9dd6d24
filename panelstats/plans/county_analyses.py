"""Analyses of the county feed, built on its current rows.

Inputs are the current rows of :func:`panelstats.operators.feed.current_rows`
(one row per ``geo_id`` and ``date``), so a per-county window holds at most
one row per calendar day however large the feed grows.  State-level results
aggregate per state and date first (partial aggregation on every task), so a
state holding a large share of the counties never funnels its raw rows
through one task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats.functions.columns import (
    clamp,
    clip_lower,
    month_label,
    outside_band,
    safe_divide,
    utc_date,
    week_start,
)
from panelstats.operators.feed import FEED_COLUMNS, is_usable
from panelstats.operators.series import (
    add_deltas,
    add_previous,
    add_trailing_zscore,
    add_zscores,
    extremes,
    outlier_rows,
    sum_or_zero,
    to_measure_rows,
)

COUNTY = "geo_id"
COUNTERS = ("confirmed_cases", "deaths")
DELTAS = ("confirmed_cases_day", "deaths_day")
ZSCORES = ("confirmed_cases_day_zscore", "deaths_day_zscore")
MEASURES = {
    "confirmed_cases": ("confirmed_cases_day", "confirmed_cases_day_zscore"),
    "deaths": ("deaths_day", "deaths_day_zscore"),
}
# Years the county population estimates cover.
POPULATION_YEARS = (2019, 2022)


def county_changes(current: DataFrame) -> DataFrame:
    """Current rows with unclipped daily changes of both counters."""
    return add_deltas(current, COUNTERS, COUNTY)


def county_scored(current: DataFrame) -> DataFrame:
    """Current rows with changes and their z-scores against the county's own changes."""
    return add_zscores(county_changes(current), DELTAS, COUNTY)


def county_daily_zscores(current: DataFrame) -> DataFrame:
    return county_scored(current).select(COUNTY, "date", "state_name", *DELTAS, *ZSCORES)


def _clipped_long(current: DataFrame) -> DataFrame:
    scored = county_scored(current)
    clipped = scored.withColumns({d: clip_lower(d) for d in DELTAS})
    return to_measure_rows(clipped, [COUNTY, "state_name", "date"], MEASURES)


def county_zscore_outliers(current: DataFrame, lo: float = -3.0, hi: float = 3.0) -> DataFrame:
    """County-days and measures scoring strictly outside ``lo..hi``; value is the clipped change."""
    return outlier_rows(_clipped_long(current), lo, hi).select(
        COUNTY, "state_name", "date", "measure", "value", "zscore"
    )


def county_extreme_days(current: DataFrame, k: int = 5) -> DataFrame:
    """Per county and measure, the ``k`` highest and lowest scoring days."""
    top = extremes(_clipped_long(current), [COUNTY, "measure"], k)
    return top.select(COUNTY, "date", "measure", "value", "zscore", "direction", F.col("rank").cast("int"))


def county_anomaly_timeline(current: DataFrame, lo: float = -3.0, hi: float = 3.0) -> DataFrame:
    scored = county_scored(current)
    return scored.select(
        COUNTY,
        "state_name",
        "date",
        *ZSCORES,
        outside_band("confirmed_cases_day_zscore", lo, hi).alias("is_case_anomaly"),
        outside_band("deaths_day_zscore", lo, hi).alias("is_death_anomaly"),
    )


def county_cases_per_death(current: DataFrame) -> DataFrame:
    return current.select(
        COUNTY,
        "state_name",
        "date",
        *COUNTERS,
        safe_divide("confirmed_cases", "deaths").alias("confirmed_cases_per_death"),
    )


def county_correction_days(current: DataFrame) -> DataFrame:
    """County-days where a counter went below its previous current value."""
    prev = add_previous(current, COUNTERS, COUNTY)
    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col(f"previous_{c}").alias("previous_value"),
                F.col(c).alias("value"),
            )
            for c in COUNTERS
        ]
    )
    long = prev.select(COUNTY, "date", F.inline(items))
    return long.where(F.col("value") < F.col("previous_value")).withColumn(
        "delta", F.col("value") - F.col("previous_value")
    )


def county_gap_report(current: DataFrame) -> DataFrame:
    """County rows whose previous current row is more than one calendar day earlier."""
    prev = add_previous(current.select(COUNTY, "date"), ["date"], COUNTY)
    gap = F.datediff("date", "previous_date").cast("long")
    return prev.select(COUNTY, "date", "previous_date", gap.alias("gap_days")).where(F.col("gap_days") > 1)


def _latest_state(current: DataFrame) -> DataFrame:
    """Each county's state_name on its latest current date."""
    return current.groupBy(COUNTY).agg(F.max(F.struct("date", "state_name")).alias("_s")).select(
        COUNTY, F.col("_s.state_name").alias("state_name")
    )


def county_monthly_high(current: DataFrame) -> DataFrame:
    """Per county and month: highest current cases and the month's last current date."""
    return (
        current.groupBy(COUNTY, F.year("date").cast("long").alias("year"), F.month("date").cast("long").alias("month"))
        .agg(
            F.max(F.struct("date", "state_name")).alias("_last"),
            F.max("confirmed_cases").alias("highest_monthly_confirmed_cases"),
        )
        .select(
            COUNTY,
            F.col("_last.state_name").alias("state_name"),
            "year",
            "month",
            F.col("_last.date").alias("date"),
            "highest_monthly_confirmed_cases",
        )
    )


def county_peaks(current: DataFrame) -> DataFrame:
    """Per county: peak current cases, last current date and the state of that date."""
    return current.groupBy(COUNTY).agg(
        F.max("confirmed_cases").alias("peak_confirmed_cases"),
        F.max(F.struct("date", "state_name")).alias("_last"),
    ).select(
        COUNTY,
        F.col("_last.state_name").alias("state_name"),
        "peak_confirmed_cases",
        F.col("_last.date").alias("last_date"),
    )


def county_peak_scaled(current: DataFrame) -> DataFrame:
    """Each county's peak and its 0..1 position between the smallest and largest peak."""
    from panelstats.operators.series import add_min_max_scale

    peaks = county_peaks(current).select(COUNTY, "state_name", "peak_confirmed_cases")
    return add_min_max_scale(peaks, "peak_confirmed_cases", "normalized_value")


def population_current(estimates: DataFrame) -> DataFrame:
    """Latest publication per county and year; its population is taken even when NULL."""
    best = F.max(F.struct("published_at", "population"))
    return estimates.groupBy(COUNTY, "year").agg(best.alias("_b")).select(
        COUNTY,
        "year",
        F.col("_b.population").alias("population"),
        F.col("_b.published_at").alias("published_at"),
    )


def _population_year(c: str) -> F.Column:
    return clamp(F.col(c), *POPULATION_YEARS)


def county_cases_per_100k(current: DataFrame, population: DataFrame) -> DataFrame:
    """Peak cases per 100,000 residents of the year of the county's last report."""
    peaks = county_peaks(current).withColumn("year", clamp(F.year("last_date"), *POPULATION_YEARS))
    return _per_100k(peaks, population)


def _per_100k(peaks_with_year: DataFrame, population: DataFrame) -> DataFrame:
    pop = population.select(COUNTY, F.col("year").cast("int").alias("year"), "population")
    joined = peaks_with_year.join(pop, [COUNTY, "year"], "left")
    return joined.select(
        COUNTY,
        "state_name",
        "peak_confirmed_cases",
        "population",
        safe_divide(F.col("peak_confirmed_cases") * F.lit(100000), "population").alias("cases_per_100k"),
    )


def state_top_counties(per_100k: DataFrame, k: int = 5) -> DataFrame:
    """Per state, the ``k`` counties with the highest cases per 100,000 (ties: smaller id)."""
    w = Window.partitionBy("state_name").orderBy(F.desc("cases_per_100k"), F.asc(COUNTY))
    ranked = per_100k.where(F.col("cases_per_100k").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("state_name", F.col("rank").cast("int"), COUNTY, "cases_per_100k")


def county_monthly_high_per_100k(current: DataFrame, population: DataFrame) -> DataFrame:
    highs = county_monthly_high(current).withColumn("pop_year", _population_year("year").cast("int"))
    pop = population.select(COUNTY, F.col("year").cast("int").alias("pop_year"), "population")
    joined = highs.join(pop, [COUNTY, "pop_year"], "left")
    return joined.select(
        COUNTY,
        "year",
        "month",
        "highest_monthly_confirmed_cases",
        "population",
        safe_divide(F.col("highest_monthly_confirmed_cases") * F.lit(100000), "population").alias("rate_per_100k"),
    ).orderBy(F.desc_nulls_last("rate_per_100k"), F.asc(COUNTY), F.asc("year"), F.asc("month"))


def county_population_missing(current: DataFrame, population: DataFrame) -> DataFrame:
    """Reporting counties and years 2019..2022 without a usable estimate, with the reason."""
    years = F.sequence(F.lit(POPULATION_YEARS[0]), F.lit(POPULATION_YEARS[1]))
    wanted = _latest_state(current).select(COUNTY, "state_name", F.explode(years).alias("year"))
    pop = population.select(COUNTY, F.col("year").cast("int").alias("year"), "population", F.lit(True).alias("_has"))
    joined = wanted.join(pop, [COUNTY, "year"], "left")
    reason = (
        F.when(F.col("_has").isNull(), F.lit("absent"))
        .when(F.col("population").isNull(), F.lit("null"))
        .when(F.col("population") == 0, F.lit("zero"))
    )
    return joined.select(COUNTY, "state_name", F.col("year").cast("int"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _clipped_changes(current: DataFrame) -> DataFrame:
    changes = county_changes(current)
    return changes.withColumns({d: clip_lower(d) for d in DELTAS})


def county_weekly_new_cases(current: DataFrame) -> DataFrame:
    """Per county and Monday-started week, the sum of clipped case changes."""
    clipped = _clipped_changes(current)
    return clipped.groupBy(COUNTY, week_start("date").alias("week_start")).agg(
        sum_or_zero("confirmed_cases_day").alias("new_cases")
    )


def county_monthly_new_counts(current: DataFrame) -> DataFrame:
    """Per county and month (``yyyy-MM``), clipped new cases and new deaths."""
    clipped = _clipped_changes(current)
    return clipped.groupBy(COUNTY, month_label("date").alias("month")).agg(
        F.max(F.struct("date", "state_name")).alias("_last"),
        sum_or_zero("confirmed_cases_day").alias("new_cases"),
        sum_or_zero("deaths_day").alias("new_deaths"),
    ).select(COUNTY, F.col("_last.state_name").alias("state_name"), "month", "new_cases", "new_deaths")


def county_peak_month(current: DataFrame) -> DataFrame:
    """Each county's month with the most clipped new cases (ties: earliest), its total and share."""
    monthly = county_monthly_new_counts(current)
    # The negated month text orders earlier months first among equal totals.
    rank_key = F.struct(
        F.col("new_cases"),
        (-(F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int"))).alias("_earlier"),
        F.col("month"),
    )
    per_county = monthly.groupBy(COUNTY).agg(
        F.max(rank_key).alias("_best"),
        F.sum("new_cases").alias("_total"),
        F.max_by("state_name", "month").alias("state_name"),
    )
    return per_county.select(
        COUNTY,
        "state_name",
        F.col("_best.month").alias("month"),
        F.col("_best.new_cases").alias("new_cases"),
        safe_divide(F.col("_best.new_cases"), F.col("_total")).alias("share"),
    )


def with_skipped_days(df: DataFrame, key: str) -> DataFrame:
    """Repeat each reported row, dated ``_reported``, on the skipped days up to the next one."""
    following = F.lead("date").over(Window.partitionBy(key).orderBy("date"))
    last = df.withColumn("_last", F.coalesce(F.date_sub(following, 1), F.col("date"))).withColumnRenamed("date", "_reported")
    return last.withColumn("date", F.explode(F.sequence("_reported", "_last"))).drop("_last")


def county_seven_day_average(current: DataFrame) -> DataFrame:
    """Every calendar day of each county's span with the trailing 7-day average of new cases.

    Skipped days carry the latest earlier value forward; the average is the
    change over seven days divided by 7, NULL when the earlier day lies before
    the county's first report.  Corrections are not clipped.
    """
    w = Window.partitionBy(COUNTY).orderBy("date")
    carried = with_skipped_days(current.select(COUNTY, "date", "confirmed_cases"), COUNTY)
    avg = (F.col("confirmed_cases") - F.lag("confirmed_cases", 7).over(w)) / F.lit(7.0)
    return carried.select(COUNTY, "date", "confirmed_cases", avg.alias("new_cases_7d_avg"))


def outlier_median_replacement(current: DataFrame, lo: float = -3.0, hi: float = 3.0) -> DataFrame:
    """Outlier case changes replaced by the median of the county's other clipped changes."""
    scored = add_zscores(add_deltas(current.select(COUNTY, "date", "confirmed_cases"), ["confirmed_cases"], COUNTY),
                         ["confirmed_cases_day"], COUNTY)
    flagged = scored.withColumns(
        {
            "is_replaced": outside_band("confirmed_cases_day_zscore", lo, hi),
            "_clipped": clip_lower("confirmed_cases_day"),
        }
    )
    w = Window.partitionBy(COUNTY)
    median_other = F.percentile(F.when(~F.col("is_replaced"), F.col("_clipped")), F.lit(0.5)).over(w)
    new_cases = F.when(F.col("is_replaced"), median_other).otherwise(F.col("_clipped").cast("double"))
    return flagged.select(COUNTY, "date", new_cases.alias("new_cases"), "is_replaced")


def approx_delta_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each county's unclipped case changes, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so neither a long series nor a hot county is held whole.
    """
    changes = county_changes(current.select(COUNTY, "date", "confirmed_cases", "deaths")).where(
        F.col("confirmed_cases_day").isNotNull()
    )
    q = F.percentile_approx("confirmed_cases_day", [0.25, 0.5, 0.75], accuracy)
    return changes.groupBy(COUNTY).agg(q.alias("_q"), F.count(F.lit(1)).alias("n")).select(
        COUNTY,
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "n",
    )


def approx_state_month_percentiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th percentiles of clipped daily new cases per state and month."""
    clipped = _clipped_changes(current.select(COUNTY, "date", "state_name", "confirmed_cases", "deaths")).where(
        F.col("confirmed_cases_day").isNotNull()
    )
    q = F.percentile_approx("confirmed_cases_day", [0.5, 0.9, 0.99], accuracy)
    return clipped.groupBy("state_name", month_label("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "state_name",
        "month",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def iqr_outlier_days(current: DataFrame) -> DataFrame:
    """County-days whose case change lies strictly outside the 1.5 IQR fences of its county."""
    changes = county_changes(current.select(COUNTY, "date", "confirmed_cases", "deaths"))
    w = Window.partitionBy(COUNTY)
    quartiles = changes.withColumns(
        {
            "q1": F.percentile("confirmed_cases_day", F.lit(0.25)).over(w),
            "q3": F.percentile("confirmed_cases_day", F.lit(0.75)).over(w),
        }
    )
    iqr = F.col("q3") - F.col("q1")
    side = (
        F.when(F.col("confirmed_cases_day") < F.col("q1") - 1.5 * iqr, F.lit("low"))
        .when(F.col("confirmed_cases_day") > F.col("q3") + 1.5 * iqr, F.lit("high"))
    )
    return quartiles.select(
        COUNTY, "date", F.col("confirmed_cases_day").alias("delta"), "q1", "q3", side.alias("side")
    ).where(F.col("side").isNotNull())


# --- per-county sequential algorithms ------------------------------------------


def _ship_to_workers() -> None:
    """Send this module's pandas helpers to Python workers by value.

    Tasks then run whether or not the package is installed where the
    executors run.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pava(y: np.ndarray) -> np.ndarray:
    """Least-squares non-decreasing fit with equal weights (pool adjacent violators)."""
    means: list[float] = []
    sizes: list[int] = []
    for v in y.astype(float):
        means.append(v)
        sizes.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            n = sizes[-2] + sizes[-1]
            m = (means[-2] * sizes[-2] + means[-1] * sizes[-1]) / n
            means[-2:] = [m]
            sizes[-2:] = [n]
    return np.repeat(means, sizes)


MONOTONE_SCHEMA = T.StructType(
    [
        T.StructField(COUNTY, T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("confirmed_cases", T.LongType()),
        T.StructField("repaired_cases", T.DoubleType()),
    ]
)


def _monotone_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    return pdf.assign(repaired_cases=_pava(pdf["confirmed_cases"].to_numpy()))


def monotone_repair(current: DataFrame) -> DataFrame:
    """Each county's cases replaced by the nearest non-decreasing series (isotonic fit).

    Pool-adjacent-violators is sequential within a series, so it runs per
    county with ``applyInPandas``; a county holds at most one row per day.
    """
    _ship_to_workers()
    rows = current.select(COUNTY, "date", "confirmed_cases")
    return rows.groupBy(COUNTY).applyInPandas(_monotone_group, MONOTONE_SCHEMA)


TRIM_SCHEMA = T.StructType(
    [
        T.StructField(COUNTY, T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("delta", T.LongType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("zscore", T.DoubleType()),
    ]
)


def _trim_rounds(pdf: pd.DataFrame, limit: float) -> pd.DataFrame:
    values = pdf["delta"].to_numpy(dtype=float)
    alive = np.ones(len(values), dtype=bool)
    out = []
    rnd = 0
    while alive.sum() > 1:
        rnd += 1
        kept = values[alive]
        sd = kept.std(ddof=1)
        if not np.isfinite(sd) or sd == 0:
            break
        z = (values - kept.mean()) / sd
        gone = alive & ((z > limit) | (z < -limit))
        if not gone.any():
            break
        for i in np.flatnonzero(gone):
            out.append((pdf[COUNTY].iat[i], pdf["date"].iat[i], int(values[i]), rnd, float(z[i])))
        alive &= ~gone
    return pd.DataFrame(out, columns=[f.name for f in TRIM_SCHEMA.fields])


def iterative_outlier_trim(current: DataFrame, limit: float = 3.0) -> DataFrame:
    """Remove case changes beyond 3 deviations, rescoring the rest, until none remain.

    Reports each removed change with the round it left in and its score then;
    ``limit`` is the score bound (3 deviations).
    The rounds depend on each other, so each county runs in one pandas call.
    """
    changes = county_changes(current.select(COUNTY, "date", "confirmed_cases", "deaths"))
    rows = changes.where(F.col("confirmed_cases_day").isNotNull()).select(
        COUNTY, "date", F.col("confirmed_cases_day").alias("delta")
    )
    _ship_to_workers()

    def trim(pdf: pd.DataFrame) -> pd.DataFrame:
        return _trim_rounds(pdf, limit)

    return rows.groupBy(COUNTY).applyInPandas(trim, TRIM_SCHEMA)


# --- state level from counties ---------------------------------------------------


def state_rollup_from_counties(current: DataFrame) -> DataFrame:
    """State totals per date of each county's latest current counters.

    Instead of carrying every county forward over every date, each county row
    contributes its change against the county's previous row; per state and
    date those changes are summed (a partial aggregate), and a running sum
    over the state's dates restores the totals.  The running window holds one
    row per state and date, however many counties the state has.
    """
    return totals_of_moves(state_moves(current))


def state_moves(current: DataFrame) -> DataFrame:
    """By how much a state's counters went up or down on each date, and how many counties reported."""
    w = Window.partitionBy("state_name", COUNTY).orderBy("date")
    deaths0 = F.coalesce(F.col("deaths"), F.lit(0))
    moves = current.select("state_name", COUNTY, "date", "confirmed_cases", deaths0.alias("deaths0")).select(
        "state_name",
        "date",
        (F.col("confirmed_cases") - F.coalesce(F.lag("confirmed_cases").over(w), F.lit(0))).alias("case_move"),
        (F.col("deaths0") - F.coalesce(F.lag("deaths0").over(w), F.lit(0))).alias("death_move"),
    )
    return moves.groupBy("state_name", "date").agg(
        F.sum("case_move").alias("case_move"),
        F.sum("death_move").alias("death_move"),
        F.count(F.lit(1)).alias("counties_reporting"),
    )


def totals_of_moves(moves: DataFrame) -> DataFrame:
    """State totals per date as the running sum of :func:`state_moves`."""
    running = Window.partitionBy("state_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return moves.select(
        "state_name",
        "date",
        F.sum("case_move").over(running).cast("long").alias("confirmed_cases"),
        F.sum("death_move").over(running).cast("long").alias("deaths"),
        F.col("counties_reporting").cast("long"),
    )


def state_county_reconciliation(state_panel: DataFrame, rollup: DataFrame) -> DataFrame:
    """State panel beside the county rollup, per state and date present in both."""
    s = state_panel.select(
        "state_name", "date", F.col("confirmed_cases").alias("state_confirmed_cases"), F.col("deaths").alias("state_deaths")
    )
    c = rollup.select(
        "state_name", "date", F.col("confirmed_cases").alias("county_confirmed_cases"), F.col("deaths").alias("county_deaths")
    )
    return s.join(c, ["state_name", "date"], "inner").select(
        "state_name",
        "date",
        "state_confirmed_cases",
        "county_confirmed_cases",
        (F.col("state_confirmed_cases") - F.col("county_confirmed_cases")).alias("confirmed_cases_gap"),
        "state_deaths",
        "county_deaths",
        (F.col("state_deaths") - F.col("county_deaths")).alias("deaths_gap"),
    )


def county_reporting_coverage(current: DataFrame) -> DataFrame:
    """Per state and calendar day of its span: counties started, reporting, and their ratio."""
    first = F.row_number().over(Window.partitionBy("state_name", COUNTY).orderBy("date")) == 1
    per_day = current.select("state_name", "date", first.alias("_first")).groupBy("state_name", "date").agg(
        F.count_if("_first").alias("_new"), F.count(F.lit(1)).alias("_reporting")
    )
    started = F.sum("_new").over(Window.partitionBy("state_name").orderBy("date"))
    days = with_skipped_days(per_day.withColumn("counties_started", started), "state_name")
    reporting = F.when(F.col("date") == F.col("_reported"), F.col("_reporting")).otherwise(0)
    out = days.select("state_name", "date", "counties_started", reporting.cast("long").alias("counties_reporting"))
    return out.withColumn("coverage", safe_divide("counties_reporting", "counties_started"))


# --- feed profiling ----------------------------------------------------------------


def county_dimension(feed: DataFrame) -> DataFrame:
    """One row per county id: latest label and state, reporting span, deliveries, labels.

    The latest label is the one delivered last (ties: later date, then the
    smaller label and state).  It is found with two grouped reductions, both
    aggregating on every task first: the smallest label per county and exact
    delivery time and date, then the latest of those per county.  No task ever
    holds a county's raw rows.
    """
    rows = feed.where(F.col(COUNTY).isNotNull())
    valid_date = F.when(F.col("date") <= utc_date("loaded_at"), F.col("date"))
    spans = rows.groupBy(COUNTY).agg(
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("county").alias("label_count"),
    )
    per_delivery = rows.groupBy(COUNTY, "loaded_at", "date").agg(
        F.min(F.struct("county", "state_name")).alias("_label")
    )
    latest = per_delivery.groupBy(COUNTY).agg(F.max(F.struct("loaded_at", "date", "_label")).alias("_l")).select(
        COUNTY, F.col("_l._label.county").alias("county"), F.col("_l._label.state_name").alias("state_name")
    )
    return latest.join(spans, COUNTY).select(
        COUNTY, "county", "state_name", "first_date", "last_date", "deliveries", "label_count"
    )


def county_late_arrivals(feed: DataFrame, allowed_days: int = 2) -> DataFrame:
    """Per state: delivered rows, rows later than ``allowed_days`` and the worst delay."""
    delay = F.datediff(utc_date("loaded_at"), "date")
    return feed.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > allowed_days).alias("late_rows"),
        F.max(delay).cast("long").alias("max_delay_days"),
    )


def county_reporting_lag(feed: DataFrame, recent_days: int = 28) -> DataFrame:
    """Per county, how long its days take to arrive, and whether that is changing.

    The lag of a county-day is the UTC date of its first usable delivery
    minus the date; later revisions do not count.  Per county: the days
    reported, the median, 90th percentile and largest lag, the median lag of
    the county's last ``recent_days`` calendar days (up to its latest date)
    and of the days before, and their difference (positive: the feed is
    falling behind).  A county with a long lag is late; one whose days stop
    arriving without a long lag is quiet.

    Repeated deliveries collapse to the first arrival on every task before
    the shuffle (a partial ``min``), so the per-county step sees at most one
    row per calendar day; the county window and the aggregation share one
    partitioning by county.  Percentiles are exact and interpolated.
    """
    first = F.min(F.struct("loaded_at", "state_name", "county"))
    arrivals = (
        feed.where(is_usable())
        .groupBy(COUNTY, "date")
        .agg(first.alias("_a"))
        .select(
            COUNTY,
            "date",
            F.col("_a.state_name").alias("state_name"),
            F.datediff(utc_date("_a.loaded_at"), "date").alias("lag_days"),
        )
    )
    latest = F.max("date").over(Window.partitionBy(COUNTY))
    marked = arrivals.withColumn("_recent", F.col("date") > F.date_sub(latest, recent_days))
    lag = F.col("lag_days")
    stats = marked.groupBy(COUNTY).agg(
        F.max_by("state_name", "date").alias("state_name"),
        F.count(F.lit(1)).alias("days_reported"),
        F.percentile(lag, 0.5).alias("median_lag_days"),
        F.percentile(lag, 0.9).alias("p90_lag_days"),
        F.max(lag).cast("long").alias("max_lag_days"),
        F.percentile(F.when(F.col("_recent"), lag), 0.5).alias("recent_median_lag_days"),
        F.percentile(F.when(~F.col("_recent"), lag), 0.5).alias("earlier_median_lag_days"),
    )
    return stats.withColumn(
        "lag_trend_days", F.col("recent_median_lag_days") - F.col("earlier_median_lag_days")
    )


def county_revision_report(feed: DataFrame) -> DataFrame:
    """County-days delivered more than once with different values: first and last versions."""
    distinct_rows = feed.where(F.col(COUNTY).isNotNull()).select(*FEED_COLUMNS).distinct()
    version = F.struct("loaded_at", "confirmed_cases", "deaths")
    grouped = distinct_rows.groupBy(COUNTY, "date").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min(version).alias("_f"), F.max(version).alias("_l")
    )
    return grouped.where(F.col("deliveries") >= 2).select(
        COUNTY,
        "date",
        "deliveries",
        F.col("_f.loaded_at").alias("first_loaded_at"),
        F.col("_l.loaded_at").alias("last_loaded_at"),
        F.col("_f.confirmed_cases").alias("first_confirmed_cases"),
        F.col("_l.confirmed_cases").alias("last_confirmed_cases"),
        F.col("_f.deaths").alias("first_deaths"),
        F.col("_l.deaths").alias("last_deaths"),
    )


def county_repeat_deliveries(feed: DataFrame) -> DataFrame:
    """Per UTC delivery day: rows delivered and rows that repeat an identical row."""
    groups = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.sum("_n").cast("long").alias("rows"), F.sum(F.col("_n") - 1).cast("long").alias("repeated_rows")
    )


def county_feed_freshness(feed: DataFrame) -> DataFrame:
    """Per state: latest date, latest delivery time and distinct counties seen."""
    return feed.groupBy("state_name").agg(
        F.max("date").alias("latest_date"),
        F.max("loaded_at").alias("latest_loaded_at"),
        F.count_distinct(COUNTY).alias("counties"),
    )


def approx_distinct_counties(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state, a HyperLogLog++ estimate of distinct county ids (relative error ``rsd``)."""
    return feed.groupBy("state_name").agg(F.approx_count_distinct(COUNTY, rsd).alias("counties_estimate"))


# --- learned expectations ----------------------------------------------------------


def county_rolling_zscores(current: DataFrame, days: int = 28, min_history: int = 7) -> DataFrame:
    """Case changes scored against the county's changes of the previous ``days`` days.

    Unlike a whole-history score, a day's score uses only earlier days, so it
    never changes when later days arrive.  NULL when fewer than
    ``min_history`` earlier changes fall in the window or their deviation is
    0.  The window is a range over calendar days, so gaps shorten it.
    """
    changes = county_changes(current.select(COUNTY, "date", "confirmed_cases", "deaths"))
    scored = add_trailing_zscore(changes, "confirmed_cases_day", COUNTY, days, min_history)
    return scored.select(COUNTY, "date", "confirmed_cases_day", "rolling_mean", "rolling_sd", "rolling_zscore")


def learned_expected_changes(
    current: DataFrame, weeks: int = 8, threshold: float = 3.0, min_history: int = 4
) -> DataFrame:
    """Expected daily case change from the county's own recent history and weekday.

    For each county-day the expectation is the median change on the same
    weekday over the previous ``weeks`` weeks, so a county that reports its
    weekend on Mondays is expected to jump on Mondays, and one spike does not
    raise the expectation of the weeks after it.  The typical size of a miss is the
    sample deviation of past residuals (change minus expectation) over the same
    span.  A day is flagged when its residual exceeds ``threshold`` such
    deviations; days with fewer than ``min_history`` earlier same-weekday
    changes, or fewer than two weeks of earlier residuals, are not judged.  Only past days are used, so the model can run on
    each new day as it arrives.
    """
    changes = county_changes(current.select(COUNTY, "date", "state_name", "confirmed_cases", "deaths"))
    day = F.unix_date("date")
    span = weeks * 7
    same_weekday = (
        Window.partitionBy(COUNTY, F.dayofweek("date")).orderBy(day).rangeBetween(-span, -1)
    )
    # At most ``weeks`` earlier values fall in the frame, so the sorted array is small.
    history = changes.withColumn("_past", F.array_sort(F.collect_list("confirmed_cases_day").over(same_weekday)))
    n = F.size("_past")
    middle = (F.element_at("_past", F.floor((n + 1) / 2).cast("int")) + F.element_at("_past", F.floor(n / 2 + 1).cast("int"))) / 2
    expected = history.withColumn("expected_change", F.when(n >= min_history, middle.cast("double")))
    resid = expected.withColumn("residual", F.col("confirmed_cases_day") - F.col("expected_change"))
    past = Window.partitionBy(COUNTY).orderBy(day).rangeBetween(-span, -1)
    scored = resid.withColumn(
        "residual_sd", F.when(F.count("residual").over(past) >= 14, F.stddev_samp("residual").over(past))
    )
    flag = F.coalesce(
        F.abs(F.col("residual")) > F.lit(threshold) * F.col("residual_sd"), F.lit(False)
    ) & (F.col("residual_sd") > 0)
    return scored.select(
        COUNTY,
        "state_name",
        "date",
        "confirmed_cases_day",
        "expected_change",
        "residual",
        "residual_sd",
        F.coalesce(flag, F.lit(False)).alias("is_unexpected"),
    )
