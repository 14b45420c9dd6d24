"""Transformations of keyed time series of cumulative counters.

A panel is a DataFrame with one row per key (a state, a county) and date.
These operators turn running totals into changes, score the changes and rank
them.  Windows are always partitioned by the series key, so each series is
processed by one task and the work spreads over the keys; a daily series
holds at most one row per calendar day, which bounds a task's share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.functions.columns import clip_lower, outside_band, safe_divide


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def add_deltas(
    df: DataFrame,
    cols: Sequence[str],
    key: str | Sequence[str],
    time: str = "date",
    suffix: str = "_day",
) -> DataFrame:
    """Cumulative to incremental: each counter minus the series' previous row.

    Changes are by row, not by calendar day, so after a gap the whole change
    lands on the next reported date.  The first row of a series, and any row
    where either counter is NULL, gets NULL.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(time)
    return df.withColumns({f"{c}{suffix}": F.col(c) - F.lag(c).over(w) for c in cols})


def add_previous(
    df: DataFrame, cols: Sequence[str], key: str | Sequence[str], time: str = "date", prefix: str = "previous_"
) -> DataFrame:
    """Attach each column's value on the series' previous row."""
    w = Window.partitionBy(*_keys(key)).orderBy(time)
    return df.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in cols})


def zscore_expr(c: str, by: Sequence[str]) -> Column:
    """``(x - mean) / sample stddev`` over the whole of each ``by`` group.

    The window has no ORDER BY, so it spans the group, not a running frame.
    NULL when x is NULL or the deviation is NULL (one value) or 0.
    """
    w = Window.partitionBy(*by)
    return safe_divide(F.col(c) - F.avg(c).over(w), F.stddev_samp(c).over(w))


def add_zscores(
    df: DataFrame, cols: Sequence[str], by: str | Sequence[str], suffix: str = "_zscore"
) -> DataFrame:
    """Score each column against its own group's mean and sample deviation."""
    by = _keys(by)
    return df.withColumns({f"{c}{suffix}": zscore_expr(c, by) for c in cols})


def add_trailing_zscore(
    df: DataFrame,
    c: str,
    key: str | Sequence[str],
    days: int = 28,
    min_history: int = 7,
    time: str = "date",
    prefix: str = "rolling",
) -> DataFrame:
    """Score a column against the series' own values of the previous ``days`` days.

    The frame is a range over calendar days that ends the day before, so a
    day's score uses only earlier days and never changes when later days
    arrive; gaps shorten it.  Mean, deviation and score are NULL when fewer
    than ``min_history`` earlier values fall in the frame, and the score is
    NULL when the deviation is 0.  Adds ``{prefix}_mean``, ``{prefix}_sd``
    and ``{prefix}_zscore``.
    """
    past = Window.partitionBy(*_keys(key)).orderBy(F.unix_date(time)).rangeBetween(-days, -1)
    enough = F.count(c).over(past) >= min_history
    mean, sd = f"{prefix}_mean", f"{prefix}_sd"
    stats = df.withColumns(
        {mean: F.when(enough, F.avg(c).over(past)), sd: F.when(enough, F.stddev_samp(c).over(past))}
    )
    return stats.withColumn(f"{prefix}_zscore", safe_divide(F.col(c) - F.col(mean), F.col(sd)))


def add_global_zscore(df: DataFrame, c: str, out: str) -> DataFrame:
    """Score a column against the mean and deviation of the whole table.

    ``OVER ()`` would pull every row into one task; instead the statistics are
    aggregated to a single row (partial aggregates on every task) and that one
    row is broadcast back.
    """
    stats = df.agg(F.avg(c).alias("_mean"), F.stddev_samp(c).alias("_sd"))
    return (
        df.crossJoin(F.broadcast(stats))
        .withColumn(out, safe_divide(F.col(c) - F.col("_mean"), F.col("_sd")))
        .drop("_mean", "_sd")
    )


def add_min_max_scale(df: DataFrame, c: str, out: str) -> DataFrame:
    """Rescale a column to 0..1 over the whole table; NULL when all values are equal."""
    ext = df.agg(F.min(c).alias("_lo"), F.max(c).alias("_hi"))
    return (
        df.crossJoin(F.broadcast(ext))
        .withColumn(out, safe_divide(F.col(c) - F.col("_lo"), F.col("_hi") - F.col("_lo")))
        .drop("_lo", "_hi")
    )


def clip_columns(df: DataFrame, cols: Sequence[str], lower: int = 0) -> DataFrame:
    """Replace values below ``lower`` by ``lower`` in place; NULL stays NULL."""
    return df.withColumns({c: clip_lower(c, lower) for c in cols})


def to_measure_rows(
    df: DataFrame, keep: Sequence[str], measures: dict[str, tuple[str, str]]
) -> DataFrame:
    """Long form: one row per input row and measure, with ``measure, value, zscore``.

    ``measures`` maps a measure name to its (value column, z column).
    """
    items = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(value).cast("long").alias("value"),
            F.col(z).cast("double").alias("zscore"),
        )
        for name, (value, z) in measures.items()
    ]
    return df.select(*keep, F.inline(F.array(*items)))


def outlier_rows(df: DataFrame, lo: float = -3.0, hi: float = 3.0, z: str = "zscore") -> DataFrame:
    """Rows whose score lies strictly outside ``lo..hi``; NULL and NaN never qualify."""
    return df.where(outside_band(z, lo, hi))


def extremes(
    df: DataFrame,
    partition: Sequence[str],
    k: int = 5,
    z: str = "zscore",
    tiebreak: Sequence[str] = ("date",),
) -> DataFrame:
    """The ``k`` highest and ``k`` lowest scores per partition.

    Adds ``direction`` ('high' or 'low') and ``rank`` (1 = most extreme).
    Rows without a score never rank; ties go to the earlier ``tiebreak``.
    """
    order_tail = [F.col(t).asc() for t in tiebreak]
    w_high = Window.partitionBy(*partition).orderBy(F.col(z).desc(), *order_tail)
    w_low = Window.partitionBy(*partition).orderBy(F.col(z).asc(), *order_tail)
    ranked = (
        df.where(F.col(z).isNotNull() & ~F.isnan(z))
        .withColumn("_rank_high", F.row_number().over(w_high))
        .withColumn("_rank_low", F.row_number().over(w_low))
    )
    picks = F.array(
        F.struct(F.lit("high").alias("direction"), F.col("_rank_high").alias("rank")),
        F.struct(F.lit("low").alias("direction"), F.col("_rank_low").alias("rank")),
    )
    return (
        ranked.where((F.col("_rank_high") <= k) | (F.col("_rank_low") <= k))
        .select("*", F.inline(picks))
        .where(F.col("rank") <= k)
        .drop("_rank_high", "_rank_low")
    )


def sum_or_zero(c: str | Column) -> Column:
    """Sum of the non-NULL values; 0 when there are none (not NULL)."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")
