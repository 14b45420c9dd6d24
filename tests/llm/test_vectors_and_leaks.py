"""Hard negatives, whitening and benchmark leaks against plain versions, on made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstats.llm import hard_negatives as hn
from panelstats.llm.decontamination import find_leaks
from panelstats.llm.queries import benchmark_leaks, whitened_embeddings
from panelstats.llm.whitening import whiten

from .conftest import prose

ODD = [(None, 1), ([float("nan"), 1.0, 1.0], 1), ([None, 1.0, 1.0], 1), ([float("inf"), 0.0, 0.0], 2), ([], 1), ([1.0], 1)]


def table(spark, vectors, labels):
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(len(rows) + i, v, label) for i, (v, label) in enumerate(ODD)] + [(len(rows) + 100, [1.0] * 3, None)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumn("score", F.lit("x")).repartition(5)


def plain_negatives(vectors, labels, every: int) -> set:
    whole = np.floor(256 * np.asarray(vectors, np.float32).astype(float)).astype(int)
    out = set()
    for a in range(0, len(whole), every):
        scores = whole @ whole[a]
        order = np.lexsort((np.arange(len(whole)), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            out |= {(a, int(p), r, int(n), int(scores[p]), int(scores[n])) for r, n in enumerate(fit[:3], 1)}
    return out


def test_hard_negatives_match_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 60)  # several blocks of anchors and rows
    random = np.random.default_rng(2)
    vectors = random.normal(size=(400, 3)).round(1)
    vectors[50:120] = vectors[0]  # copies, so scores tie
    labels = np.where(random.random(400) < 0.5, 1, random.integers(0, 4, 400)).tolist()
    labels[7] = 9  # alone with its label
    found = hn.mine_negatives(table(spark, vectors.tolist(), labels), F.col("vec_id") % 7 == 0)
    want = plain_negatives(vectors, labels, 7)
    got = [tuple(r) for r in found.where("anchor_id < 400").collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 300


def test_no_hard_negatives(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hn.mine_negatives(empty, F.lit(True)).collect() == []
    same = spark.createDataFrame([(i, [1.0, 2.0], 1) for i in range(5)], empty.schema)
    assert hn.mine_negatives(same, F.lit(True)).collect() == []


@pytest.mark.parametrize("by_count", [False, True])
def test_whitened_vectors_are_uncorrelated(spark, by_count):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 3)) @ np.array([[2.0, 1, 0], [0, 1, 0], [0, 0, 0.2]])
    vectors[:90] = vectors[0]
    rows = {r.vec_id: r for r in whiten(table(spark, vectors.tolist(), [0] * 300).where("vec_id < 306"), components=2, by_count=by_count).collect() if r.vec_id < 300}
    assert len(rows) == 300
    x = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int) + 1_000_000
    fitted = x if by_count else np.unique(x, axis=0)
    values = np.sort(np.linalg.eigvalsh(np.cov(fitted.T, bias=True)))[::-1]
    white = {tuple(x[i]): r.whitened for i, r in rows.items()}
    found = np.array([white[tuple(v)] for v in fitted])
    np.testing.assert_allclose(np.cov(found.T, bias=True), np.eye(2), atol=1e-3)
    np.testing.assert_allclose(rows[0].explained, values[:2] / values.sum(), rtol=1e-3)
    assert rows[0].identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None)], "vec_id bigint, embedding array<float>")
    assert [(r.vec_id, r.whitened, r.n, r.deviation) for r in whiten(frame).collect()] == [(1, [], 1, 0)] * 2
    assert whiten(frame.where("false")).collect() == []


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_leaks(text, items) -> tuple:
    words, hit, found = words_of(text), set(), set()
    for item, own in items:
        own = words_of(own)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def test_leaks_match_a_full_comparison(spark, texts, tmp_path):
    long, other = prose(40, 60).split(" "), prose(41, 200).split(" ")
    items = [(1, " ".join(long)), (2, " ".join(long[20:33])), (10, " ".join(long[:9])), (11, "Ébc, ÀB"), (12, "b"), (13, ""), (14, None), (None, " ".join(other[50:65])), (3, "b " * 30), (1, " ".join(long))]
    texts = [
        *texts,
        " ".join(other[:20] + long[5:15] + other[20:40]),  # ten words in a row
        " ".join(other[:20] + long[5:14] + other[20:40]),  # nine
        "-".join(w.upper() for w in long),
        " ".join(long[:9] + ["x"] + long[9:]) + " Ébc ÀB",
        " ".join(other) + " ébc àb",
        " ".join(long[30:] + long[:30]),
    ]
    docs = spark.createDataFrame([(i // 2 if i < 4 else i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, n_hit int").repartition(3)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_leaks(docs, bench).collect())
    assert found == sorted((i // 2 if i < 4 else i, *plain_leaks(t, items)) for i, t in enumerate(texts))
    assert {r.n_hit for r in find_leaks(docs, bench.where("false")).collect()} == {0}
    assert find_leaks(docs.where("false"), bench).collect() == []


def test_queries_return_one_row_per_document_and_component(spark, small_dir):
    leaks = benchmark_leaks(spark, small_dir)
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    items = [tuple(r) for r in items.select("item_id", "text").collect()]
    want = {r.doc_id: plain_leaks(r.text, items) for r in docs.collect()}
    got = {r.doc_id: r for r in leaks.withColumn("digest", F.col("items_sha256")).collect()}
    assert {i: (r.n_words, r.n_hit, r.n_items, r.contaminated) for i, r in got.items()} == {i: (n, hit, len(ids), hit > 0) for i, (n, hit, ids) in want.items()}
    listed = spark.createDataFrame([(i, ",".join(ids)) for i, (_, _, ids) in want.items()], "doc_id bigint, ids string").selectExpr("doc_id", "sha2(ids, 256) d").collect()
    assert all(got[r.doc_id].items_sha256 == r.d for r in listed)
    white = whitened_embeddings(spark, small_dir)
    assert white.groupBy("vec_id").count().select("count").distinct().collect() == [(16,)]
