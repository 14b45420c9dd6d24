"""County figures that chance, gaps and unassigned counts would otherwise distort."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstats.functions.columns import clip_lower, month_label, month_start, safe_divide
from panelstats.operators.feed import KEY, current_rows, is_usable, is_usable_count, latest_by_month
from panelstats.operators.series import add_deltas
from panelstats.plans.county_analyses import population_current, with_skipped_days
from panelstats.plans.county_jobs import current_series
from panelstats.sources import tables

COUNTY = "geo_id"
MEASURES = ("confirmed_cases", "deaths")


def _by_measure(rows: DataFrame, keep: list[str], values: dict[str, str]) -> DataFrame:
    """One row per input row and measure; ``values`` maps a new column to a pattern of old ones."""
    items = [F.struct(F.lit(m).alias("measure"), *[F.col(old.format(m)).alias(new) for new, old in values.items()]) for m in MEASURES]
    return rows.select(*keep, F.inline(F.array(*items)))


# --- outlier days and what speaks for or against them ------------------------------------


def outlier_evidence(feed: DataFrame, deviations: float = 3.0, current: DataFrame | None = None) -> DataFrame:
    """Changes far from their county's mean, with signs of a reporting error or a real surge.

    An error tends to be undone by ``next_change``, to follow a gap, to be delivered
    in several ``versions``, and to stand alone among the counties of its state; in a
    surge, many of them are outliers on the same side that day.  ``current`` holds the
    feed's current rows if they are at hand.
    """
    current = (current or current_rows(feed, labels=("state_name",))).select(*KEY, "state_name", *MEASURES)
    gap = F.datediff("date", F.lag("date").over(Window.partitionBy(COUNTY).orderBy("date"))).alias("gap_days")
    changes = _by_measure(add_deltas(current, MEASURES, COUNTY).select("*", gap), [*KEY, "state_name", "gap_days"], {"change": "{}_day"})
    series = Window.partitionBy(COUNTY, "measure")
    off = F.col("change") - F.avg("change").over(series)
    side = F.when(F.abs(off) > deviations * F.stddev_samp("change").over(series), F.signum(off))
    scored = changes.withColumns({"side": side, "next_change": F.lead("change").over(series.orderBy("date"))})
    found = scored.where("side IS NOT NULL")

    day = ["state_name", "date", "measure"]
    around = scored.groupBy(*day).agg(
        F.count("change").alias("state_changes"), F.count_if(F.col("side") > 0).alias("_above"), F.count_if(F.col("side") < 0).alias("_below")
    )
    delivered = _by_measure(feed.where(is_usable()), list(KEY), {"value": "{}"})
    versions = delivered.join(found.select(*KEY, "measure"), [*KEY, "measure"], "left_semi").groupBy(*KEY, "measure").agg(F.count_distinct("value").alias("versions"))
    alike = F.when(F.col("side") > 0, F.col("_above")).otherwise(F.col("_below"))
    return found.join(versions, [*KEY, "measure"]).join(around, day).select(
        COUNTY, "state_name", "date", "measure", "change", "next_change", "gap_days", "versions", "state_changes", alike.alias("state_outliers")
    )


def county_outlier_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_evidence(tables.county_daily(spark, data_dir), current=current_series(spark, data_dir, ("state_name",)))


# --- reproduction numbers --------------------------------------------------------------------

#: Share of infections that happen 1, 2, ... days after the infecting case was reported.
INFECTIVITY = (0.10, 0.15, 0.17, 0.16, 0.13, 0.10, 0.07, 0.05, 0.04, 0.03)
#: Before any case is seen, a gamma distribution with this shape and rate.
PRIOR_SHAPE, PRIOR_RATE = 1, 0.2
#: Shapes from which the cube-root approximation is exact to well within 0.1 %.
_LARGE = 150


def gamma_quantile(shape: int, part: float) -> float:
    """Quantile of a gamma distribution with a whole shape and rate 1, by bisection."""

    def below(x: float) -> float:
        # the chance of at least `shape` events when x are expected
        term = total = 1.0
        for k in range(1, shape):
            term *= x / k
            total += term
        return 1 - math.exp(-x) * total

    low, high = 0.0, shape + 10 * math.sqrt(shape) + 10
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < part else (low, middle)
    return (low + high) / 2


def _quantile(shape: Column, part: float, deviate: float) -> Column:
    small = F.lit([gamma_quantile(k, part) for k in range(1, _LARGE)])
    spread = 1 / (9 * shape)
    return F.when(shape < _LARGE, F.get(small, (shape - 1).cast("int"))).otherwise(shape * F.pow(1 - spread + deviate * F.sqrt(spread), F.lit(3)))


def reproduction_numbers(current: DataFrame, days: int = 7) -> DataFrame:
    """How many people one case goes on to infect, per county and day, with a 95 % interval.

    New cases of the last ``days`` days are compared with the pressure that earlier
    cases put on those days.  Few cases leave a wide interval.  Skipped days count as
    days without new cases, and corrections as 0.
    """
    in_turn = Window.partitionBy(COUNTY).orderBy("date")
    daily = with_skipped_days(current.select(COUNTY, "date", "confirmed_cases"), COUNTY)
    daily = daily.select(COUNTY, "date", clip_lower(F.col("confirmed_cases") - F.lag("confirmed_cases").over(in_turn)).alias("new"))
    pressure = sum((part * F.lag("new", back).over(in_turn) for back, part in enumerate(INFECTIVITY, 1)), F.lit(0.0))
    recent = in_turn.rowsBetween(1 - days, 0)
    known = daily.withColumns({"_pressure": pressure, "_row": F.row_number().over(in_turn)})
    sums = known.select(COUNTY, "date", F.sum("new").over(recent).alias("cases"), F.sum("_pressure").over(recent).alias("pressure"), "_row")
    shape, rate = F.col("cases") + PRIOR_SHAPE, F.col("pressure") + PRIOR_RATE
    ends = {"lower": (0.025, -1.959963984540054), "upper": (0.975, 1.959963984540054)}
    return sums.where(F.col("_row") > len(INFECTIVITY) + days).select(
        COUNTY, "date", "cases", "pressure", (shape / rate).alias("reproduction"), *[(_quantile(shape, *end) / rate).alias(name) for name, end in ends.items()]
    )


def county_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return reproduction_numbers(current_series(spark, data_dir))


# --- death rates without chance --------------------------------------------------------------


def smoothed_death_rates(current: DataFrame, population: DataFrame) -> DataFrame:
    """Deaths per 100,000 residents, as counted and drawn towards the state's rate.

    A county's rate is trusted as far as its state's rates differ by more than chance
    would make them, and the more the larger the county is.  ``population`` has one row per
    county and year.
    """
    deaths = current.where("deaths IS NOT NULL").groupBy(COUNTY).agg(F.max_by(F.struct("state_name", "deaths"), "date").alias("_d"))
    residents = population.where("population > 0").groupBy(COUNTY).agg(F.max_by("population", "year").alias("population"))
    counties = deaths.select(COUNTY, "_d.*").join(residents, COUNTY).withColumn("_rate", F.col("deaths") / F.col("population"))
    states = counties.groupBy("state_name").agg((F.sum("deaths") / F.sum("population")).alias("_mean"))
    off = F.col("_rate") - F.col("_mean")
    spread = F.sum(F.col("population") * off * off) / F.sum("population") - F.first("_mean") / F.avg("population")
    beyond_chance = counties.join(states, "state_name").groupBy("state_name").agg(F.first("_mean").alias("_mean"), F.greatest(spread, F.lit(0.0)).alias("_spread"))
    trust = F.coalesce(safe_divide("_spread", F.col("_spread") + F.col("_mean") / F.col("population")), F.lit(0.0))
    return counties.join(beyond_chance, "state_name").select(
        COUNTY, "state_name", "deaths", "population", (F.col("_rate") * 100_000).alias("deaths_per_100k"), ((F.col("_mean") + off * trust) * 100_000).alias("smoothed_per_100k")
    )


def county_smoothed_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_rows(tables.county_daily(spark, data_dir), labels=("state_name",))
    return smoothed_death_rates(current, population_current(tables.county_population(spark, data_dir)))


# --- counts that no county has yet -------------------------------------------------------------


def unassigned_split(feed: DataFrame) -> DataFrame:
    """Month-end counts per county, with its part of what its state has not assigned yet.

    A state's unassigned count is dealt out in proportion to its counties' counts, in
    whole cases: rounded down, and what is left goes one each to the counties that lost most
    by rounding.  A month takes the latest counts up to its end.
    """
    series = ["_state", COUNTY]  # a county may change its state; unassigned counts belong to one
    rows = feed.where(is_usable_count()).withColumn("_state", F.when(F.col(COUNTY).isNull(), F.col("state_name")))
    last = F.element_at("days", -1)
    known_deaths = F.try_element_at(F.filter("days", lambda day: day["deaths"].isNotNull()), F.lit(-1))["deaths"]
    monthly = latest_by_month(rows, series, ["state_name"]).select(
        *series, "month", F.struct(last["confirmed_cases"].alias("confirmed_cases"), last["state_name"].alias("state_name")).alias("_l"), known_deaths.alias("deaths")
    )
    in_turn = Window.partitionBy(*series).orderBy("month")
    end = monthly.agg(F.max("month").alias("_end"))
    carried = monthly.crossJoin(F.broadcast(end)).select(
        COUNTY, "_l.*", F.coalesce(F.last("deaths", True).over(in_turn), F.lit(0)).alias("deaths"), "month", F.coalesce(F.add_months(F.lead("month").over(in_turn), -1), "_end").alias("_until")
    )
    levels = carried.withColumn("month", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))))
    levels = _by_measure(levels, [COUNTY, "state_name", "month"], {"assigned": "{}"})

    place = ["state_name", "month", "measure"]
    states = levels.groupBy(*place).agg(
        F.sum(F.when(F.col(COUNTY).isNotNull(), F.col("assigned"))).alias("_all"), F.coalesce(F.sum(F.when(F.col(COUNTY).isNull(), F.col("assigned"))), F.lit(0)).alias("_open")
    )
    shared = levels.where(F.col(COUNTY).isNotNull()).join(states, place)
    product = F.col("_open").cast("decimal(19,0)") * F.col("assigned").cast("decimal(19,0)")
    rest = F.coalesce(F.try_mod(product, F.col("_all").cast("decimal(19,0)")), F.lit(0)).cast("bigint")
    # whole before dividing, so nothing is lost to rounding
    part = F.coalesce(F.try_divide((product - rest), F.col("_all").cast("decimal(19,0)")), F.lit(0)).cast("bigint")
    parts = shared.withColumns({"_rest": rest, "_part": part})
    turn = F.row_number().over(Window.partitionBy(*place).orderBy(F.desc("_rest"), COUNTY))
    left = F.when(F.col("_all") > 0, F.col("_open") - F.sum("_part").over(Window.partitionBy(*place))).otherwise(0)
    return parts.select(COUNTY, month_label("month").alias("month"), "measure", "state_name", "assigned", (F.col("_part") + F.when(turn <= left, 1).otherwise(0)).alias("added"))


def county_unassigned_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return unassigned_split(tables.county_daily(spark, data_dir))
