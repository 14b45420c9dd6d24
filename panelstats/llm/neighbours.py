"""Approximate nearest neighbours by inner product, with a k-means tree.

A tree of k-means splits is fitted to a bounded sample and sent to every task.
Each vector is filed under the leaf that it descends to.  A query walks the tree
best bin first: a priority queue holds the branches not yet taken, and the best is
opened next, until enough leaves are visited.  How many are enough is widened on
sample queries until they find the wanted part of their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.session import ensure_checkpoint_dir

#: Most vectors that the tree is fitted to.
SAMPLE = 40_000
BRANCHES = 8
#: Sample vectors up to which a node is a leaf.
LEAF = 100
RECALL = 0.97
#: Rows of neighbouring leaves that are searched together, and queries that search them at once.
GROUP_ROWS, GROUP_QUERIES = 8_000, 8_000


class KMeansTree:
    """Centres of all nodes; a node's children lie next to each other."""

    def __init__(self, vectors: np.ndarray, seed: int = 0) -> None:
        self.centres = [vectors.mean(axis=0)]
        self.children: list[tuple[int, int]] = [(0, 0)]
        random = np.random.default_rng(seed)
        open_nodes = [(0, vectors)]
        while open_nodes:
            node, own = open_nodes.pop()
            if len(own) <= LEAF:
                continue
            centres, nearest = _kmeans(own, random)
            if len(centres) < 2:
                continue  # all the same
            low = len(self.centres)
            self.children[node] = (low, low + len(centres))
            self.centres += list(centres)
            self.children += [(0, 0)] * len(centres)
            open_nodes += [(low + i, own[nearest == i]) for i in range(len(centres))]
        self.centres = np.array(self.centres)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector descends to, by the nearest centre."""
        at = np.zeros(len(vectors), np.int64)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, own = open_nodes.pop()
            low, high = self.children[node]
            if low == high or not len(own):
                at[own] = node
                continue
            nearest = _nearest(vectors[own], self.centres[low:high])
            open_nodes += [(low + i, own[nearest == i]) for i in range(high - low)]
        return at

    def best_first(self, nearness: list[float], visits: int, sizes: Sequence[int] = (), least: int = 0) -> list[int]:
        """Leaves in the order in which a search opens them: ``visits``, and more until they hold ``least`` rows.

        ``nearness`` is the query's inner product with every centre, ``sizes`` the rows
        of every node.
        """
        queue, found = [(0.0, 0)], []
        while queue and (len(found) < visits or least > 0):
            _, node = heappop(queue)
            low, high = self.children[node]
            if low == high:
                found.append(node)
                least -= sizes[node] if sizes else 0
            for child in range(low, high):
                heappush(queue, (-nearness[child], child))
        return found


def _kmeans(vectors: np.ndarray, random: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    distinct = np.unique(vectors[random.permutation(len(vectors))[: 64 * BRANCHES]], axis=0)
    centres = distinct[random.permutation(len(distinct))[:BRANCHES]]
    for _ in range(rounds):
        nearest = _nearest(vectors, centres)
        centres = np.array([vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)])
    return centres, _nearest(vectors, centres)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, summed in the same order for every row, so equal rows tie."""
    return (vectors * query).sum(axis=1)


def calibrated_visits(tree: KMeansTree, vectors: np.ndarray, neighbours: int, recall: float, queries: int = 200) -> int:
    """Leaves to visit so that sample queries find enough of their true neighbours."""
    leaves = tree.leaves_of(vectors)
    count = len(np.unique(leaves))
    chosen = np.linspace(0, len(vectors) - 1, min(queries, len(vectors))).astype(int)
    needed = []
    for i in chosen:
        rank = np.full(len(tree.centres), count)
        opened = tree.best_first((tree.centres @ vectors[i]).tolist(), count)
        rank[opened] = np.arange(len(opened))
        score = products(vectors, vectors[i])
        score[i] = -np.inf
        needed.append(rank[leaves[np.argsort(-score, kind="stable")[:neighbours]]])
    needed = np.concatenate(needed)
    visits = 1
    while visits < count and (needed < visits).mean() < recall:
        visits = min(count, visits + max(1, visits // 4))
    return visits


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 20, recall: float = RECALL, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest vectors found for each query, among all others.

    Returns query_id, ``rank`` from 1, the neighbour's id and ``score``, the inner
    product in double precision; ties go to the smaller id.  All
    vectors are searched, the queries too, but never a query's own row.

    Vectors that are NULL, empty, zero, or hold a NULL or non-finite component take
    no part, nor do those of another length than most.  With fewer candidates
    all are returned.  Rows with a NULL id take no part; rows with the same id as a
    query are not its neighbours.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    numbers = F.col(vector_col).cast("array<double>")
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col(id_col).cast("bigint").alias("id"), numbers.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"), (~bad & F.exists(numbers, lambda x: x != 0)).alias("usable"))
    usable = usable.where("usable AND id IS NOT NULL").drop("usable")
    rows, width = usable.agg(F.count("*"), F.mode(F.size("vector"))).first()
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if not rows:
        return vectors.sparkSession.createDataFrame([], empty)
    usable = usable.where(F.size("vector") == width)

    share = int(min(1, SAMPLE / rows) * (1 << 30))
    sample = usable.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) < share).select("vector").toArrow()["vector"]
    sample = np.array(sample.combine_chunks().flatten()).reshape(-1, width) if len(sample) else np.zeros((1, width))
    tree = KMeansTree(sample)
    # a sample is sparser than the table: there, more neighbours share the leaves nearest to a query
    visits = calibrated_visits(tree, sample, neighbours, recall)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(tree.leaves_of(_matrix(batch["vector"], width)).astype(np.int32)), batch["id"], batch["vector"]], names=["leaf", "id", "vector"])

    members = usable.select("id", "vector").mapInArrow(filed, "leaf int, id bigint, vector array<double>")
    # at most as many rows as the tree has leaves
    sizes = members.groupBy("leaf").count().toArrow()
    rows_of = np.zeros(len(tree.centres), np.int64)
    rows_of[np.array(sizes["leaf"])] = np.array(sizes["count"])
    group_of, rows_of = grouped_leaves(rows_of), rows_of.tolist()

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, groups, opened = [], [], []
            for i, query in enumerate(_matrix(batch["vector"], width)):
                leaves = np.array(tree.best_first((tree.centres @ query).tolist(), visits, rows_of, neighbours + 1), np.int32)
                for group in np.unique(group_of[leaves]):
                    rows.append(i)
                    groups.append(group)
                    opened.append(leaves[group_of[leaves] == group])
            take = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int32()), batch["id"].take(take), batch["vector"].take(take), pa.array(opened, pa.list_(pa.int32()))], names=["group", "id", "vector", "leaves"])

    queries = usable.where("asks").select("id", "vector").mapInArrow(asked, "group int, id bigint, vector array<double>, leaves array<int>").checkpoint()
    numbers_of_groups = F.element_at(F.lit(group_of.tolist()), F.col("leaf") + 1)
    members = members.select(numbers_of_groups.alias("group"), "id", "vector", F.array("leaf").alias("leaves"))
    # one leaf may hold any share of the rows, so a group is searched in a grid of parts
    parts = members.groupBy("group").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("n_rows"))
    parts = parts.join(queries.groupBy("group").agg(F.ceil(F.count("*") / GROUP_QUERIES).cast("int").alias("n_queries")), "group")
    parts = vectors.sparkSession.createDataFrame(parts.toArrow())
    members, queries = (_dealt(side, parts, own, other) for side, own, other in ((members, "n_rows", "n_queries"), (queries, "n_queries", "n_rows")))

    def searched(query: pa.Table, member: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(query) and len(member):
            ids, own = member["id"].to_numpy(), _matrix(member["vector"].combine_chunks(), width)
            leaf = np.array(member["leaves"].combine_chunks().flatten())
            asked_of = _matrix(query["vector"].combine_chunks(), width)
            # rounding of a matrix product stays far below this; what is that near is summed exactly
            slack = 1e-12 * np.linalg.norm(asked_of, axis=1) * np.linalg.norm(own, axis=1).max()
            for i, (asking, leaves) in enumerate(zip(query["id"].to_pylist(), query["leaves"].to_pylist(), strict=True)):
                if i % 256 == 0:
                    rough = asked_of[i : i + 256] @ own.T
                opened = np.zeros(len(group_of), bool)
                opened[leaves] = True
                other = np.flatnonzero(opened[leaf] & (ids != asking))
                if len(other) > neighbours:
                    score = rough[i % 256, other]
                    other = other[score >= np.partition(score, -neighbours)[-neighbours] - slack[i]]
                score = products(own[other], asked_of[i])
                best = np.lexsort((ids[other], -score))[:neighbours]
                out.append((np.full(len(best), asking), ids[other[best]], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    found = queries.groupBy("group", "own_part", "other_part").cogroup(members.groupBy("group", "other_part", "own_part")).applyInArrow(searched, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(-1, width)


def grouped_leaves(counts: np.ndarray) -> np.ndarray:
    """A group for every node: leaves next to each other, up to about ``GROUP_ROWS`` rows."""
    return ((np.cumsum(counts) - counts) // GROUP_ROWS).astype(np.int32)


def _dealt(side: DataFrame, parts: DataFrame, own: str, other: str) -> DataFrame:
    """Rows in their own part of a group, once for each part of the other side."""
    joined = side.join(F.broadcast(parts), "group")
    return joined.select("group", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias("own_part"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("other_part"), "id", "vector", "leaves")
