"""Analyses of the state panel: one row per state and date of cumulative counts.

Every function here is a ``DataFrame -> DataFrame`` transformation over a
panel with ``date, state_name, confirmed_cases, deaths``; the jobs in
:mod:`panelstats.plans.state_jobs` read the tables, call these and write the
reports.

Semantics kept on purpose:

* Changes are by row, not by calendar day, and are NULL on a state's first
  row or when either counter is NULL.
* Scores use the unclipped changes; clipping of corrections (negative changes
  become 0, NULL stays NULL) happens only afterwards.
* A month whose changes are all NULL sums to 0, not NULL.
* Every zero or missing divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstats.functions.columns import (
    clamp,
    clip_lower,
    format_thousands,
    month_label,
    month_start,
    outside_band,
    safe_divide,
    week_start,
)
from panelstats.operators.series import (
    add_deltas,
    add_global_zscore,
    add_min_max_scale,
    add_trailing_zscore,
    add_zscores,
    clip_columns,
    extremes,
    outlier_rows,
    sum_or_zero,
    to_measure_rows,
)

KEY = "state_name"
COUNTERS = ("confirmed_cases", "deaths")
DELTAS = ("confirmed_cases_day", "deaths_day")
ZSCORES = ("confirmed_cases_day_zscore", "deaths_day_zscore")
MEASURES = {
    "confirmed_cases": ("confirmed_cases_day", "confirmed_cases_day_zscore"),
    "deaths": ("deaths_day", "deaths_day_zscore"),
}


def clean_panel(raw: DataFrame) -> DataFrame:
    """Keep exact repeated rows once.

    Rows that agree on state and date are copies of each other, so keeping
    one row per state and date removes exactly the repeats, and, unlike a
    whole-row ``distinct``, lets the scan read only the columns an analysis
    uses.  Copies collapse on every task before the shuffle, so a state or a
    group of copies holding a large share of the rows never reaches one task
    whole; windows by state then see one row per state and day.
    """
    return raw.dropDuplicates([KEY, "date"])


def only_state(raw: DataFrame, state: str) -> DataFrame:
    """Rows of one state, matched exactly (case and spaces count).

    Applied to the raw table, before any window, so the filter reaches the
    Parquet scan.
    """
    return raw.where(F.col(KEY) == F.lit(state))


def busiest_state(raw: DataFrame) -> str | None:
    """The state with the most rows (ties: smallest name); the default subject.

    A single aggregated value comes back to the driver.
    """
    row = (
        raw.groupBy(KEY)
        .count()
        .orderBy(F.desc("count"), F.asc(KEY))
        .select(KEY)
        .first()
    )
    return None if row is None else row[0]


# --- daily changes and scores -------------------------------------------------


def scored_changes(panel: DataFrame) -> DataFrame:
    """The panel with unclipped daily changes and their per-state z-scores."""
    with_deltas = add_deltas(panel, COUNTERS, KEY)
    return add_zscores(with_deltas, DELTAS, KEY)


def daily_zscores(panel: DataFrame) -> DataFrame:
    """Daily changes of both counters, scored against the state's own changes."""
    return scored_changes(panel).select("date", KEY, *DELTAS, *ZSCORES)


def fill_nulls(panel: DataFrame) -> DataFrame:
    """:func:`daily_zscores` with every missing change and score replaced by zero."""
    return daily_zscores(panel).fillna(0, list(DELTAS)).fillna(0.0, list(ZSCORES))


def clean_series(panel: DataFrame) -> DataFrame:
    """Scores from raw changes, then changes clipped at 0, plus the month's first day."""
    scored = daily_zscores(panel)
    return clip_columns(scored, DELTAS).withColumn("month", month_start("date"))


def entity_daily_zscore(panel: DataFrame) -> DataFrame:
    """Counters beside their unclipped changes and the case-change score."""
    return scored_changes(panel).select(
        "date", KEY, *COUNTERS, *DELTAS, "confirmed_cases_day_zscore"
    )


def zscore_outliers(series: DataFrame, lo: float = -3.0, hi: float = 3.0) -> DataFrame:
    """One row per day and measure whose score lies strictly outside ``lo..hi``.

    ``series`` is :func:`clean_series` output, so ``value`` is the clipped change.
    """
    long = to_measure_rows(series, [KEY, "date"], MEASURES)
    return outlier_rows(long, lo, hi).select(KEY, "date", "measure", "value", "zscore")


def anomaly_timeline(series: DataFrame, lo: float = -3.0, hi: float = 3.0) -> DataFrame:
    """The whole score series with outlier days flagged per measure."""
    return series.select(
        KEY,
        "date",
        "confirmed_cases_day_zscore",
        "deaths_day_zscore",
        outside_band("confirmed_cases_day_zscore", lo, hi).alias("is_case_anomaly"),
        outside_band("deaths_day_zscore", lo, hi).alias("is_death_anomaly"),
    )


def extreme_days(series: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest and lowest scores of each measure, per state."""
    long = to_measure_rows(series, [KEY, "date"], MEASURES)
    top = extremes(long, [KEY, "measure"], k)
    return top.select(KEY, "date", "measure", "value", "zscore", "direction", F.col("rank").cast("int"))


# --- monthly rollups ------------------------------------------------------------


def monthly_deaths_all_states(panel: DataFrame) -> DataFrame:
    """Per state and month (``yyyy-MM``), the sum of clipped daily deaths; 0 when all NULL."""
    deltas = add_deltas(panel.select(KEY, "date", "deaths"), ["deaths"], KEY)
    clipped = deltas.withColumn("deaths_day", clip_lower("deaths_day"))
    return clipped.groupBy(KEY, month_label("date").alias("month")).agg(
        sum_or_zero("deaths_day").alias("deaths_day")
    )


def death_seasons(panel: DataFrame) -> DataFrame:
    """Monthly deaths split into a yearly trend, the season's factor and what remains.

    The trend is an average over a year around the month, with half of both end
    months, so that each calendar month weighs the same; it needs all 13 months.  The season
    is the mean of deaths over trend in the same calendar month of all years.
    """
    monthly = monthly_deaths_all_states(panel)
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    around = Window.partitionBy(KEY).orderBy("_month")
    year, inner = around.rangeBetween(-6, 6), around.rangeBetween(-5, 5)
    twice = F.sum("deaths_day").over(year) + F.sum("deaths_day").over(inner)
    trend = F.when(F.count("*").over(year) == 13, twice / 24)
    parts = monthly.withColumn("_month", number).withColumn("trend", trend)
    ratio = F.when(F.col("trend") > 0, safe_divide("deaths_day", "trend"))
    parts = parts.withColumn("season", F.avg(ratio).over(Window.partitionBy(KEY, F.col("_month") % 12)))
    return parts.select(KEY, "month", "deaths_day", "trend", "season", safe_divide("deaths_day", F.col("trend") * F.col("season")).alias("remainder"))


def monthly_deaths(panel: DataFrame) -> DataFrame:
    """One state's monthly deaths; ``panel`` holds that state's rows."""
    return monthly_deaths_all_states(panel).select("month", "deaths_day")


def monthly_deaths_per_capita(panel: DataFrame, population: DataFrame) -> DataFrame:
    """Monthly deaths per 100,000 residents of the month's year (clamped to 2018..2021).

    ``population`` has one row per ``state_name, year``.
    """
    monthly = monthly_deaths_all_states(panel).withColumn(
        "year", clamp(F.substring("month", 1, 4).cast("long"), 2018, 2021)
    )
    dim = population.select(KEY, F.col("year").cast("long").alias("year"), "population")
    joined = monthly.join(dim, [KEY, "year"], "left")
    return joined.select(
        KEY,
        "month",
        "deaths_day",
        "population",
        safe_divide(F.col("deaths_day") * F.lit(100000), "population").alias("deaths_per_100k"),
    )


def rolling_zscores(panel: DataFrame, days: int = 28, min_history: int = 7) -> DataFrame:
    """Case changes scored against the state's changes of the previous ``days`` days.

    The state twin of the county score: a day's score uses only earlier days,
    so an alert raised on a day stays as it was when later days arrive.
    """
    changes = add_deltas(panel.select(KEY, "date", *COUNTERS), COUNTERS, KEY)
    scored = add_trailing_zscore(changes, "confirmed_cases_day", KEY, days, min_history)
    return scored.select(KEY, "date", "confirmed_cases_day", "rolling_mean", "rolling_sd", "rolling_zscore")


def weekly_new_counts(panel: DataFrame) -> DataFrame:
    """Per state and Monday-started week, clipped new cases and new deaths; 0 when all NULL."""
    clipped = clip_columns(add_deltas(panel, COUNTERS, KEY), DELTAS)
    return clipped.groupBy(KEY, week_start("date").alias("week_start")).agg(
        sum_or_zero("confirmed_cases_day").alias("new_cases"),
        sum_or_zero("deaths_day").alias("new_deaths"),
    )


def case_death_lag(panel: DataFrame, longest: int = 42) -> DataFrame:
    """How closely each state's deaths follow its cases, at every lag up to ``longest`` days.

    A pair is a day's clipped case change and the clipped death change exactly
    ``lag_days`` calendar days later.  The correlation is NULL with fewer than two
    pairs or when either side is constant.  ``is_best`` marks the lag with the
    largest correlation (ties: the smallest lag).

    Each day looks up the deaths of the following days in one window per state;
    from there on only sums per state and lag are shuffled.  The sums are exact
    whole numbers, so long series and large states lose no digits.
    """
    changes = clip_columns(add_deltas(panel.select(KEY, "date", *COUNTERS), COUNTERS, KEY), DELTAS)
    ahead = Window.partitionBy(KEY).orderBy(F.unix_date("date")).rangeBetween(0, longest)
    # NULL changes are kept out of the list; each later day appears once
    known = F.when(F.col("deaths_day").isNotNull(), F.struct(F.unix_date("date"), "deaths_day"))
    later = changes.withColumn("_deaths", F.map_from_entries(F.collect_list(known).over(ahead)))
    lags = F.sequence(F.lit(0), F.lit(longest))
    paired = F.transform(lags, lambda lag: F.struct(lag.alias("lag_days"), F.try_element_at("_deaths", F.unix_date("date") + lag).alias("y")))
    rows = later.select(KEY, F.col("confirmed_cases_day").alias("x"), F.inline(paired))
    x, y = (F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.col(c)).cast("decimal(12,0)") for c in "xy")
    sums = rows.groupBy(KEY, "lag_days").agg(
        F.count(x).alias("pairs"), *[F.sum(v).alias(n) for n, v in {"sx": x, "sy": y, "sxx": x * x, "syy": y * y, "sxy": x * y}.items()]
    )

    def spread(a: str, b: str, ab: str) -> Column:
        return (F.col("pairs") * F.col(ab).cast("decimal(38,0)") - F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")).cast("double")

    correlation = safe_divide(spread("sx", "sy", "sxy"), F.sqrt(spread("sx", "sx", "sxx")) * F.sqrt(spread("sy", "sy", "syy")))
    found = sums.withColumn("correlation", correlation)
    # equal but for the rounding of the last digits
    best = F.row_number().over(Window.partitionBy(KEY).orderBy(F.desc_nulls_last(F.round("correlation", 12)), "lag_days")) == 1
    return found.select(KEY, "lag_days", "pairs", "correlation", (best & F.col("correlation").isNotNull()).alias("is_best"))


def month_bucket(panel: DataFrame) -> DataFrame:
    """Calendar year, month, month start and ``yyyy-MM`` label of every row."""
    return panel.select(
        KEY,
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        month_start("date").alias("month_start"),
        month_label("date").alias("month_label"),
    )


def monthly_high_rows(panel: DataFrame) -> DataFrame:
    """Every row tagged with the highest cumulative cases of its state and month."""
    year = F.year("date").cast("long")
    month = F.month("date").cast("long")
    tagged = panel.select(KEY, "date", "confirmed_cases", year.alias("year"), month.alias("month"))
    w = Window.partitionBy(KEY, "year", "month")
    return tagged.select(
        KEY, "date", "year", "month", F.max("confirmed_cases").over(w).alias("highest_monthly_confirmed_cases")
    )


def monthly_high(panel: DataFrame) -> DataFrame:
    """One row per state and month: its highest cumulative cases and last reported date.

    A single grouped aggregate; it equals :func:`monthly_high_rows` collapsed
    per state and month without materialising the window.
    """
    return (
        panel.groupBy(KEY, F.year("date").cast("long").alias("year"), F.month("date").cast("long").alias("month"))
        .agg(F.max("date").alias("date"), F.max("confirmed_cases").alias("highest_monthly_confirmed_cases"))
        .select(KEY, "year", "month", "date", "highest_monthly_confirmed_cases")
    )


def order_monthly_high(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.desc_nulls_last("highest_monthly_confirmed_cases"), F.asc(KEY), F.asc("year"), F.asc("month")
    )


def state_peak(panel: DataFrame) -> DataFrame:
    """Each state's highest cumulative cases and its 0..1 position across states."""
    peaks = panel.groupBy(KEY).agg(F.max("confirmed_cases").alias("highest_monthly_confirmed_cases"))
    scaled = add_min_max_scale(peaks, "highest_monthly_confirmed_cases", "normalized_value")
    return scaled.orderBy(F.desc_nulls_last("highest_monthly_confirmed_cases"), F.asc(KEY))


# --- whole-table statistics ----------------------------------------------------


def zscore_global(panel: DataFrame) -> DataFrame:
    """Cumulative cases scored against the whole table's mean and deviation."""
    base = panel.select("date", KEY, *COUNTERS)
    return add_global_zscore(base, "confirmed_cases", "confirmed_cases_zscore")


def zscore_by_entity(panel: DataFrame) -> DataFrame:
    """Cumulative cases scored against the state's own mean and deviation."""
    base = panel.select("date", KEY, *COUNTERS)
    return add_zscores(base, ["confirmed_cases"], KEY, suffix="_zscore_state")


def cases_per_death(panel: DataFrame) -> DataFrame:
    """Cumulative cases over cumulative deaths; NULL when deaths is 0 or NULL."""
    return panel.select(
        KEY, "date", *COUNTERS, safe_divide("confirmed_cases", "deaths").alias("confirmed_cases_per_death")
    )


def format_thousands_report(panel: DataFrame) -> DataFrame:
    """The cases-per-death ratio with a whole-number, comma-grouped label."""
    ratio = safe_divide("confirmed_cases", "deaths")
    return panel.select(KEY, "date", ratio.alias("ratio")).withColumn("label", format_thousands("ratio"))


def min_max_scale(panel: DataFrame) -> DataFrame:
    """Cumulative cases rescaled to 0..1 over the whole panel."""
    base = panel.select(KEY, "date", "confirmed_cases")
    return add_min_max_scale(base, "confirmed_cases", "scaled_cases")


def global_min_max(raw: DataFrame) -> DataFrame:
    """Smallest and largest cumulative case count over all rows."""
    return raw.agg(F.min("confirmed_cases").alias("min_value"), F.max("confirmed_cases").alias("max_value"))


def distinct_keys(raw: DataFrame) -> DataFrame:
    """The distinct state names, compared exactly."""
    return raw.select(KEY).distinct()


def table_preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """A handful of unchanged rows, in no defined order."""
    return raw.limit(n)


def expect_non_negative(panel: DataFrame) -> DataFrame:
    """Per change column: its minimum, how many changes are negative, and whether none are."""
    deltas = add_deltas(panel, COUNTERS, KEY)
    stats = deltas.agg(
        *[F.min(d).alias(f"{d}__min") for d in DELTAS],
        *[F.count_if(F.col(d) < 0).alias(f"{d}__neg") for d in DELTAS],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(d).alias("measure"),
                F.col(f"{d}__min").cast("long").alias("min_value"),
                F.col(f"{d}__neg").cast("long").alias("negative_rows"),
                (F.col(f"{d}__neg") == 0).alias("passed"),
            )
            for d in DELTAS
        ]
    )
    return stats.select(F.inline(rows))


# --- population ----------------------------------------------------------------


def left_join_dimension(panel: DataFrame, dimension: DataFrame) -> DataFrame:
    """State-days paired with every population record of the same state name.

    Repeated records multiply rows; a state-day without a record keeps one
    row with NULL population.  The dimension is one payload's records, small
    enough for the planner's size-checked broadcast.
    """
    dim = dimension.select(KEY, "population")
    return panel.select(KEY, "date", "confirmed_cases").join(dim, KEY, "left")


def monthly_high_per_capita(panel: DataFrame, dimension: DataFrame) -> DataFrame:
    """Monthly highs divided by every matching population record, highest rate first."""
    highs = monthly_high(panel)
    joined = highs.join(dimension.select(KEY, "population"), KEY, "left")
    rate = safe_divide("highest_monthly_confirmed_cases", "population")
    return joined.select(
        KEY,
        "year",
        "month",
        "date",
        "highest_monthly_confirmed_cases",
        "population",
        rate.alias("highest_monthly_confirmed_cases_per_capita"),
    )


def order_per_capita(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.desc_nulls_last("highest_monthly_confirmed_cases_per_capita"),
        F.asc(KEY),
        F.asc("year"),
        F.asc("month"),
        F.asc_nulls_last("population"),
    )


def per_capita_mean(panel: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each state's mean and largest monthly-high-per-capita rate, largest first."""
    rates = monthly_high_per_capita(panel, dimension)
    rate = "highest_monthly_confirmed_cases_per_capita"
    return (
        rates.groupBy(KEY)
        .agg(F.avg(rate).alias("mean_per_capita"), F.max(rate).alias("max_per_capita"))
        .orderBy(F.desc_nulls_last("max_per_capita"), F.asc(KEY))
    )


def peak_per_capita(panel: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each state's peak cases over its population of the latest year on record."""
    peaks = panel.groupBy(KEY).agg(F.max("confirmed_cases").alias("highest_monthly_confirmed_cases"))
    latest = dimension.groupBy(KEY).agg(F.max(F.struct("year", "population")).alias("_latest"))
    dim = latest.select(KEY, F.col("_latest.population").alias("population"))
    joined = peaks.join(dim, KEY, "left")
    return joined.select(
        KEY,
        "highest_monthly_confirmed_cases",
        "population",
        safe_divide("highest_monthly_confirmed_cases", "population").alias("peak_per_capita"),
    ).orderBy(F.desc_nulls_last("peak_per_capita"), F.asc(KEY))


# --- free SQL ------------------------------------------------------------------


def sql_query(spark: SparkSession, text: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run Spark SQL text (``WITH`` clauses included) over the given tables.

    Each table is registered as a temporary view under its name; ``args``
    binds named parameters (``:name``) safely instead of pasting values into
    the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})
