"""Mine hard negatives: vectors of another label that score almost as high as the positives.

Vectors are held column by column, and an anchor reads its dimensions from the
largest component to the smallest.  After some dimensions, the least and
most that the rest can still add bound every candidate's score.  Candidates that no
longer reach any wanted range of scores, or fall behind enough better
ones, leave the bitmap; the rest are read to the end and scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.session import ensure_checkpoint_dir

#: Anchors and vectors that meet in one task.
BLOCK = 8_000
#: Parts of the dimensions after which candidates are dropped.
STOPS = (0.25, 0.5, 1.0)
#: Whole components are below this size, so that their products sum up exactly.
LARGEST = 1 << 26

_FAR = 1 << 62
_FOUND = "anchor bigint, place int, id bigint, score bigint"


def whole_vectors(vectors: DataFrame, is_anchor: Column, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Usable rows with components rounded down to whole numbers after scaling."""
    parts = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST - 1))
    # tested first: what is not finite cannot become a whole number
    whole = F.when(usable & (F.size(vector_col) > 0), parts).cast("array<int>")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    return rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")


def scan(columns: np.ndarray, anchor: np.ndarray, candidates: np.ndarray, ranges: np.ndarray, want: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that may be among the ``want`` best within some range, and their exact scores.

    ``columns`` has a row per dimension; ``ranges`` a lowest and highest score per row.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order, None] * np.stack([columns.min(axis=1), columns.max(axis=1)], axis=1)[order]
    least, most = (np.append(np.cumsum(pick(ends, axis=1)[::-1])[::-1], 0) for pick in (np.min, np.max))
    scores = np.zeros(len(candidates), columns.dtype)
    done = 0
    for stop in (int(np.ceil(part * len(order))) for part in STOPS):
        read = order[done:stop]
        scores = scores + anchor[read] @ columns[np.ix_(read, candidates)]
        done = stop
        low, high = scores + least[stop], scores + most[stop]
        kept = np.zeros(len(candidates), bool)
        for lowest, highest in ranges:
            inside = low[(low >= lowest) & (high <= highest)]
            if len(inside) >= want:
                lowest = np.partition(inside, -want)[-want]
            kept |= (high >= lowest) & (low <= highest)
        candidates, scores = candidates[kept], scores[kept]
    return candidates, scores


def _best(anchors: DataFrame, members: DataFrame, want: int, same_label: bool) -> DataFrame:
    """For each anchor and range of scores, the best members: ``want`` at most from every block."""

    def searched(asking: pa.Table, held: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64),) * 4]
        if len(asking) and len(held):
            ids, labels = held["id"].to_numpy(), held["label"].to_numpy()
            own, queries = (np.asarray(t["vector"].combine_chunks().flatten()).reshape(len(t), -1) for t in (held, asking))
            peak = float(max(np.abs(own).max(), np.abs(queries).max()))
            # doubles are exact up to 2^53, and faster
            number = np.float64 if peak * peak * own.shape[1] < 1 << 53 else np.int64
            columns, queries = np.ascontiguousarray(own.T.astype(number)), queries.astype(number)
            for i, (anchor, label, lows, highs) in enumerate(zip(*(asking[c].to_pylist() for c in ("id", "label", "lows", "highs")), strict=True)):
                candidates = np.flatnonzero((labels == label) & (ids != anchor) if same_label else labels != label)
                ranges = np.unique(np.array([lows, highs]).T, axis=0)
                found, scores = scan(columns, queries[i], candidates, ranges, want)
                scores = scores.astype(np.int64)
                turn = np.lexsort((ids[found], -scores))
                found, scores = ids[found][turn], scores[turn]
                for place, (low, high) in enumerate(zip(lows, highs, strict=True)):
                    best = np.flatnonzero((scores >= low) & (scores <= high))[:want]
                    out.append((np.full(len(best), anchor), np.full(len(best), place), found[best], scores[best]))
        anchor, place, found, scores = map(np.concatenate, zip(*out, strict=True))
        return pa.table({"anchor": anchor, "place": pa.array(place, pa.int32()), "id": found, "score": scores})

    sides = []
    counts = [int(side.count() // BLOCK) + 1 for side in (anchors, members)]
    for side, own, other in ((anchors, *counts), (members, *counts[::-1])):
        block = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")
        dealt = side.select("*", block.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("other"))
        sides.append(dealt.toDF(*dealt.columns))  # both sides may stem from the same rows
    return sides[0].groupBy("own", "other").cogroup(sides[1].groupBy("other", "own")).applyInArrow(searched, _FOUND)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest positives.

    Components are scaled and rounded down, so scores (inner products) are whole and ties
    are real; they go to the smaller id.  An anchor's positives are the other
    rows of its label with the highest scores.  For each, the negatives are the rows of
    other labels that score highest within ``percent`` of the positive's score.
    Returns anchor_id, positive_id, rank from 1, negative_id and both scores.

    The search is exact.  Anchors meet all rows in blocks, and each block returns its
    few best, so neither a frequent label nor a group of copies reaches one task.
    Rows without id or label take no part, nor do vectors that are NULL, empty, hold a
    NULL or non-finite component or one of 2^26 or more after scaling, or differ in
    length from most.  A positive below 0 has no such range and no negatives.  An empty
    table gives an empty result.  Labels are whole numbers.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = whole_vectors(vectors, is_anchor, scale, id_col, vector_col, label_col)
    width = rows.agg(F.mode(F.size("vector"))).first()[0]
    rows = rows.where(F.size("vector") == (width or 0)).select("id", F.col("label").cast("bigint").alias("label"), "vector", "asks").checkpoint()
    members, anchors = rows.drop("asks"), rows.where("asks").drop("asks")

    def first(found: DataFrame, most: int, *group: str) -> DataFrame:
        turn = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(turn)).where(F.col("rank") <= most)

    anywhere = {"lows": F.array(F.lit(-_FAR)), "highs": F.array(F.lit(_FAR))}
    near = first(_best(anchors.withColumns(anywhere), members, positives, True), positives, "anchor").checkpoint()
    low, high = (F.col("score") * p for p in percent)
    wanted = near.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", F.ceil(low / 100).alias("low"), F.floor(high / 100).alias("high")))).alias("wanted"))
    asking = anchors.join(wanted, "id").select("id", "label", "vector", F.col("wanted.low").alias("lows"), F.col("wanted.high").alias("highs"))
    hard = first(_best(asking, members, negatives, False), negatives, "anchor", "place")
    # scores fall, so the positives that have a range come first and keep their places
    pairs = hard.join(near.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "place"])
    return pairs.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
