"""The corpus pipeline over a small made-up corpus with odd rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest

from panelstats.llm import bpe

from .conftest import prose

COLUMNS = "doc_id bigint, text string, source string, n_chars bigint, score string"


def size(seed: int) -> int:
    return 60 + seed % 100


def sentences(seed: int) -> str:
    return prose(seed, size(seed)).replace(" ", ", ", 9) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad documents, copies, a shared passage, repeated rows, and NULLs."""
    passage = prose(900, 45)
    texts = [(i, sentences(i)) for i in range(240)]
    texts += [(i, prose(i, size(i)).replace(" ", "### ")) for i in range(240, 300)]
    near = texts[1][1].split(" ")
    texts += [(300, texts[0][1]), (301, " ".join([*near[:40], "changed", *near[41:]]))]
    texts += [(302, f"{sentences(302)} {passage}"), (303, f"{passage} {sentences(303)}")]
    texts += [texts[5], texts[5], (None, sentences(304)), (None, sentences(304)), (305, None), (306, "")]
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, "web", len(text or ""), "x") for i, text in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 240)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_takes_effect(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "text", "source", "n_chars", "score", "ids"]
    rows = found.collect()
    uses = Counter(r.doc_id for r in rows)
    assert set(uses.values()) == {1}
    assert len(uses.keys() & set(range(240))) > 220 and len(uses.keys() & set(range(240, 300))) < 6
    assert not uses.keys() & {300, 301} and uses.keys() >= {0, 1, 5, 302, 303, None}
    texts = {r.doc_id: r.text for r in rows}
    assert (texts[5], texts[None]) == (sentences(5), sentences(304))
    assert (texts[302].strip(), texts[303].strip()) == (sentences(302), sentences(303))
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    assert all(bytes(r.ids) == encoder.encode(r.text) and r.n_chars == len(r.text) for r in rows)


def test_without_documents(spark, folder, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
