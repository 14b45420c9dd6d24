"""Mix sources by temperature, in whole passes and parts of a pass.

A source's weight is its share of all tokens raised to an exponent between 0
and 1: 1 keeps the natural mix, 0 makes all sources equal.  The exponent is
bisected until the mix meets a target.  The weights then become passes over
each source, of which the last may be partial: the documents that come first in
a random order, up to the token budget.  Built from DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.session import ensure_checkpoint_dir

#: Each source is used at most this many times over, on average.
REPEAT_LIMIT = 2.0
#: Sources up to which their plan is sent to every task; with more, it is joined by shuffling.
FEW_SOURCES = 10_000

#: A document's place in its source's random order lies below 2^60; a step looks at 2^10 stretches.
_ORDER_BITS, _STEP_BITS, _STEPS = 60, 10, 3


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("bigint")


def bisected(reached: Callable[[float], bool], rounds: int = 30) -> float:
    """The largest exponent in [0, 1] at which a falling measure still reaches a target.

    ``reached`` holds for small exponents and fails from some point on; 0 if it
    never holds, 1 if it always does.
    """
    if reached(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(rounds):
        middle = (low + high) / 2
        low, high = (middle, high) if reached(middle) else (low, middle)
    return low


def exponent_for_entropy(sources: DataFrame, target: float, rounds: int = 16) -> float:
    """Exponent whose weights have the target entropy, in nats.

    ``sources`` has a row per source with its ``share``.  Every step is one
    aggregate over the sources, which may be many.
    """

    def reached(exponent: float) -> bool:
        power = F.pow("share", F.lit(exponent))
        total, weighted = sources.where("share > 0").agg(F.sum(power), F.sum(power * F.ln("share"))).first()
        return total is None or float(_entropy(total, weighted, exponent)) >= target

    return bisected(reached, rounds)


def _entropy(total: float, weighted: float, exponent: float) -> float:
    from math import log

    return log(total) - exponent * weighted / total


def exponent_for_repeats(smallest: float, largest: float, limit: float) -> float:
    """The smallest exponent at which no source repeats beyond the limit.

    The largest source is used once; the smallest share repeats most.
    """
    return 1 - bisected(lambda flatter: (largest / smallest) ** flatter <= limit)


def mix_sources(
    docs: DataFrame,
    repeat_limit: float = REPEAT_LIMIT,
    target_entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Documents as often as the mix uses them, with ``pass`` numbered from 1.

    With ``target_entropy`` the mix is the natural one flattened until its
    entropy (in nats) is reached; otherwise it is the flattest in which no source
    repeats more than ``repeat_limit`` times.  ``budget`` is the mix's size in
    tokens, counted as words; by default the largest source is used exactly
    once and so no document is left out.

    A partial pass takes documents in an order hashed from ``seed`` and id until
    the budget is met, to within the last document.  NULL is a source of
    its own.  A source without any word is used once.  Rows with the same id and
    source are used equally often.  An empty table gives an empty result.  An
    existing column ``pass`` is replaced, and so is ``place``: sorted by it, each pass has an
    order of its own, in which sources are blended.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    place = F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND((1 << _ORDER_BITS) - 1)
    sizes = docs.select(F.col(source_col).alias("source"), place.alias("place"), word_count(text_col).alias("tokens")).checkpoint()
    plan = _passes(sizes, repeat_limit, target_entropy, budget)

    few = plan.count() <= FEW_SOURCES
    plan = plan.toDF("__source", "__whole", "__until")
    uses = F.col("__whole") + F.when(place < F.col("__until"), 1).otherwise(0)
    mixed = docs.drop("pass", "place").join(F.broadcast(plan) if few else plan, F.col(source_col).eqNullSafe(F.col("__source")))
    mixed = mixed.where(uses > 0).withColumn("pass", F.explode(F.sequence(F.lit(1), uses.cast("int"))))
    return mixed.withColumn("place", F.xxhash64(F.lit(seed), "pass", F.col(id_col))).drop("__source", "__whole", "__until")


def _passes(sizes: DataFrame, repeat_limit: float, target_entropy: float | None, budget: int | None) -> DataFrame:
    """Per source: whole passes, and the place up to which documents get one more."""
    sources = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    everything = sizes.agg(F.sum("tokens")).first()[0] or 1
    sources = sources.withColumn("share", F.col("tokens") / F.lit(float(everything))).checkpoint()
    smallest, largest = sources.where("tokens > 0").agg(F.min("share"), F.max("share")).first()
    if smallest is None:
        return sources.select("source", F.lit(1).alias("whole"), F.lit(0).cast("bigint").alias("until"))
    exponent = exponent_for_repeats(smallest, largest, repeat_limit) if target_entropy is None else exponent_for_entropy(sources, target_entropy)
    if budget is None:
        repeats = F.pow(F.col("share") / F.lit(largest), F.lit(exponent - 1))
    else:
        total = sources.where("tokens > 0").agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0]
        repeats = F.pow("share", F.lit(exponent)) / F.lit(total) * F.lit(float(budget)) / F.col("tokens")
    # a share of 1e-9 of a pass is rounding
    repeats = F.when(F.col("tokens") > 0, F.round(repeats, 9)).otherwise(1.0)
    planned = sources.withColumn("repeats", repeats).withColumn("whole", F.floor("repeats").cast("int"))
    planned = planned.select("source", "whole", ((F.col("repeats") - F.col("whole")) * F.col("tokens")).alias("missing"), F.lit(0).cast("bigint").alias("until"))
    for step in range(1, _STEPS + 1):
        planned = _closer(sizes, planned, _ORDER_BITS - step * _STEP_BITS).checkpoint()
    return planned.select("source", "whole", "until")


def _closer(sizes: DataFrame, planned: DataFrame, width_bits: int) -> DataFrame:
    """Move ``until`` on by whole stretches of the order that still fit what is missing."""
    here = planned.select(F.col("source").alias("__source"), "missing", "until").where("missing > 0")
    rest = sizes.join(here, F.col("source").eqNullSafe(F.col("__source")) & (F.col("place") >= F.col("until")))
    stretch = F.shiftright(F.col("place") - F.col("until"), width_bits)
    filled = rest.where(stretch < 1 << _STEP_BITS).groupBy("source", "missing", "until", stretch.alias("stretch")).agg(F.sum("tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy("source").orderBy("stretch"))
    taken = filled.withColumn("so_far", so_far).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("so_far") <= F.col("missing"), F.col("so_far"))), F.lit(0)).alias("taken"),
        F.coalesce(F.min(F.when(F.col("so_far") > F.col("missing"), F.col("stretch"))), F.lit(1 << _STEP_BITS)).alias("moved"),
    )
    taken = taken.withColumnRenamed("source", "__source")
    joined = planned.join(taken, F.col("source").eqNullSafe(F.col("__source")), "left")
    moved = F.shiftleft(F.coalesce("moved", F.lit(0)).cast("bigint"), width_bits)
    return joined.select("source", "whole", (F.col("missing") - F.coalesce("taken", F.lit(0))).alias("missing"), (F.col("until") + moved).alias("until"))
