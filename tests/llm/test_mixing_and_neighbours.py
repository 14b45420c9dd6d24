"""Source mixing and nearest neighbours."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstats.llm.mixing import mix_sources
from panelstats.llm.neighbours import nearest_neighbours


@pytest.fixture(scope="module")
def sources(spark):
    """One source of 600 documents, one of 60, one without a name, and one without words."""
    rows = [(i, "w " * 10, "large") for i in range(600)] + [(i, "w " * 10, "small") for i in range(600, 660)]
    rows += [(i, "w " * 10, None) for i in range(660, 700)] + [(700, "", "silent"), (701, None, "silent")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("pass", F.lit("old")).cache()


def uses(mixed) -> dict:
    found = defaultdict(Counter)
    for r in mixed.collect():
        found[r.source][r.doc_id] += 1
    return found


def test_no_source_repeats_beyond_the_limit(sources):
    found = uses(mix_sources(sources, repeat_limit=2.5))
    assert set(found["large"].values()) == {1} and len(found["large"]) == 600
    # the smallest source meets the limit to within a document; the next one stays below
    assert abs(sum(found[None].values()) - 2.5 * 40) <= 1 and set(found[None].values()) == {2, 3}
    assert 60 * 2 < sum(found["small"].values()) < 2.5 * 60
    assert dict(found["silent"]) == {700: 1, 701: 1}


def test_target_entropy_within_a_budget(sources):
    found = uses(mix_sources(sources, target_entropy=1.0, budget=3000))
    tokens = [10 * sum(found[s].values()) for s in ("large", "small", None)]
    assert abs(sum(tokens) - 3000) <= 30
    assert abs(-sum(t / 3000 * math.log(t / 3000) for t in tokens) - 1.0) < 0.02
    assert found == uses(mix_sources(sources.repartition(5), target_entropy=1.0, budget=3000))


def test_mixing_without_words_or_rows(sources):
    assert uses(mix_sources(sources.where("source = 'silent'"))) == {"silent": {700: 1, 701: 1}}
    assert mix_sources(sources.where("false")).collect() == []


def plain_neighbours(rows, query, count):
    own = dict(rows)[query]
    scored = sorted((-float((v * own).sum()), i) for i, v in rows if i != query)
    return [(i, -s) for s, i in scored[:count]]


def test_neighbours_are_found(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 16))
    vectors = centres[random.integers(0, 12, 1500)] + random.normal(scale=0.4, size=(1500, 16))
    vectors[:300] = vectors[0]  # a vector that a fifth of all rows hold
    rows = list(enumerate(vectors.astype(np.float32).astype(np.float64)))
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15), (2004, []), (2005, [1.0])]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in rows] + odd, "vec_id bigint, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_neighbours(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, got in found.items():
        want = plain_neighbours(rows, query, 20)
        assert len(got) == 20 and got == sorted(got, key=lambda x: (-x[1], x[0]))
        hits += len({i for i, _ in got} & {i for i, _ in want})
    assert hits / (20 * len(found)) >= 0.9
    assert [i for i, _ in found[0]] == [i for i, _ in plain_neighbours(rows, 0, 20)]


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5])], "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 0.5)]
    assert nearest_neighbours(frame.where("false"), F.lit(True)).collect() == []


def test_tight_clusters_still_give_all_neighbours(spark):
    """Many clusters of hundreds of rows, and some of a few rows that a small leaf holds."""
    random = np.random.default_rng(8)
    centres = random.normal(size=(40, 8)) * 5
    sizes = [3] * 15 + [100] * 25
    vectors = np.concatenate([c + random.normal(scale=1e-3, size=(n, 8)) for c, n in zip(centres, sizes, strict=True)])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(frame, F.col("vec_id") < 60).groupBy("query_id").count().collect()
    assert {r["count"] for r in found} == {20} and len(found) == 60


def test_each_pass_has_its_own_order(sources):
    mixed = mix_sources(sources, repeat_limit=2.0)
    orders = [[r.doc_id for r in mixed.where(f"pass = {n} AND source = 'small'").orderBy("place").collect()] for n in (1, 2)]
    assert len(orders[0]) == 60 and len(set(orders[0]) & set(orders[1])) > 40
    assert [i for i in orders[0] if i in set(orders[1])] != orders[1]
