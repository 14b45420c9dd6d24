"""Encoding, token counts, chat formatting, rules and scores of texts."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelstats.llm import bpe, chat, quality_model, quality_rules, token_counts
from panelstats.llm.queries import field_token_counts
from panelstats.llm.token_spans import SpanEncoder, read_ranks

from .conftest import WORD, by_id, prose

ODD = ["It's DON'T we'll 12½² Ⅷ", "ΑΣ Σ İstanbul ǅ ß ẞ", "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|>", "é ͅ \x1c \x85 \xa0 日本語 😀 _a_b", "a" * 3000, ":\U0003d000a \u0558b"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bpe.vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        return bpe.Encoder(file.read())


def expected(library, text: str) -> tuple[list[int], str]:
    ids = library.encode(text, add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(text=st.text(max_size=60) | st.text("thean'sé 1.,\n", max_size=60))
def test_encoding_equals_the_library(library, encoder, text):
    packed = encoder.encode(text)
    assert (np.frombuffer(packed, "<u4").tolist(), encoder.decode(packed)) == expected(library, text)


def test_encoded_documents(spark, documents, texts, library):
    found = by_id(bpe.encode_texts(documents, bpe.vocabulary_path(), decoded_col="part"))
    for i, text in enumerate(texts):
        row = found[i * 3]
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.part) == expected(library, text or "")
    rows = spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string")
    for i, row in by_id(bpe.encode_texts(rows, bpe.vocabulary_path())).items():
        assert np.frombuffer(row.ids, "<u4").tolist() == expected(library, ODD[i])[0]
    assert bpe.encode_texts(rows.where("false"), bpe.vocabulary_path()).collect() == []


@pytest.mark.parametrize(("rule", "counts"), [("first", [2, 1, 1]), ("last", [1, 1, 2]), ("most", [1, 2, 1])])
def test_tokens_that_cross_fields(rule, counts):
    # tokens 0-3, 3-7, 7-9, 9-10; fields 0-4, 4-8, 8-10
    own = token_counts.tokens_by_field(np.array([3, 7, 9, 10]), np.array([4, 8, 10]), rule)
    assert own.tolist() == counts


def test_token_counts(documents, texts):
    fields = {"source": F.col("source"), "text": F.col("text")}
    found = by_id(token_counts.count_tokens(documents, fields, read_ranks()))
    encoding = SpanEncoder(read_ranks()).encoding
    for i, text in enumerate(texts):
        row = found[i * 3]
        whole = (f"s{i % 3}" if i % 5 else "") + "\n" + (text or "")
        assert row.n_tokens == len(encoding.encode_ordinary(whole)) == row.tokens_source + row.tokens_text
    assert token_counts.count_tokens(documents.where("false"), fields, read_ranks()).collect() == []
    with pytest.raises(ValueError, match="rule"):
        token_counts.count_tokens(documents, fields, read_ranks(), "other")


@given(st.text("<|\\end>\n", max_size=40))
def test_escaping_is_reversible(text):
    assert chat.restored(chat.escaped(text)) == text
    assert not any(mark in chat.escaped(text) for mark in chat.MARKS)


def test_conversations_read_back(spark):
    # made-up turns, among them ones that contain the template's own marks
    turns = [
        (1, 1, "assistant", "Hello <|end|><|turn|>assistant<|text|> <\\|end|>"),
        (1, 0, "user", "hi\n"),
        (1, 2, "assistant", "日本 <"),
        (2, 0, "user", None),
        (2, 0, "user", None),
        (2, None, None, "first"),
        (3, 0, "assistant", "" ),
        (None, 0, "assistant", "|end|>"),
    ]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    ranks = read_ranks()
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(rows, ranks), ranks).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "hi\n"), ("assistant", turns[0][3]), ("assistant", "日本 <")]
    assert "".join(found[1].learned) == turns[0][3] + "日本 <"
    assert [tuple(t) for t in found[2].turns] == [("", "first"), ("user", ""), ("user", "")]
    assert (found[2].learned, found[3].learned, found[None].learned) == ([], [], ["|end|>"])
    assert chat.format_conversations(rows.where("false"), ranks).collect() == []


def test_rule_ledger(documents, texts):
    ledger = quality_rules.rule_ledger(documents).cache()
    found = by_id(ledger)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        row = found[i * 3]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert bool(row.failed & 1) == (len(words) < 50)
        assert bool(row.failed & 2) == (2 * len(again) > len(words))
    for row in quality_rules.ablations(ledger, 2).collect():
        bit = quality_rules.bits_of((row.rule,))
        assert row.failed == sum(bool(r.failed & bit) for r in found.values())
        assert row.only_this == sum(r.failed == bit for r in found.values())
    assert quality_rules.rule_ledger(documents.where("false")).collect() == []


def test_quality_of_held_out_documents(spark):
    """Made-up junk is told from prose, though no junk is labelled for the fit."""
    good = [(i, prose(i, 80).replace(" ", ", ", 9) + ".") for i in range(240)]
    bad = [(i, prose(i, 80).replace(" ", "### ")) for i in range(240, 300)]
    docs = spark.createDataFrame([*good, *bad, (300, None), (301, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 240)) for i in range(300)], "doc_id bigint, quality int")
    model = quality_model.learn_quality(docs, labels)
    found = by_id(quality_model.score_quality(docs, model).withColumn("held_out", quality_model.held_out()))
    right = [(r.score >= quality_model.GOOD) == (i < 240) for i, r in found.items() if r.held_out and i < 300]
    assert len(right) > 40 and np.mean(right) > 0.9
    assert found[300].score == found[301].score and 0 <= found[300].score <= 1
    unknown = quality_model.learn_quality(docs, labels.where("false"))
    assert {r.score for r in quality_model.score_quality(docs, unknown).collect()} == {0.5}
    assert quality_model.score_quality(docs.where("false"), model).collect() == []


def test_vocabulary_folder_is_an_argument():
    assert bpe.vocabulary_path("/some/where") == os.path.join("/some/where", bpe.VOCABULARY)


def test_very_long_white_space_is_encoded():
    encoder = SpanEncoder(read_ranks(), ("<|end|>",))
    for space in (" ", "\n", "\t", " \n\u3000"):
        # short enough for one step, and then the same text cut at the long run
        text = f"one{space * 10_000}two  three{space * 12_000}<|end|>{space * 11_000}"
        want = encoder.encoding.encode(text, allowed_special="all")
        ids, ends = encoder.encode(text)
        assert ids.tolist() == want and ends[-1] == len(text.encode())
        assert encoder.encode(space * 1_000_000 + "x")[1][-1] == len(space.encode()) * 1_000_000 + 1


def test_fields_without_separator(spark):
    docs = spark.createDataFrame([(1, "one", None), (2, "one", " two"), (3, None, "")], "doc_id int, a string, b string")
    found = token_counts.count_tokens(docs, {"a": F.col("a"), "b": F.col("b")}, read_ranks(), separator="")
    assert {i: (r.n_tokens, r.tokens_a, r.tokens_b) for i, r in by_id(found).items()} == {1: (1, 1, 0), 2: (2, 1, 1), 3: (0, 0, 0)}


def test_counted_tokens_are_those_of_the_whole_text(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    encoding = SpanEncoder(read_ranks()).encoding
    found = by_id(field_token_counts(spark, small_dir))
    for r in docs.collect():
        title = r.text.split("\n")[0] if r.text else ""
        assert found[r.doc_id].n_tokens == len(encoding.encode_ordinary(f"{r.source}\n{r.text}"))
        assert found[r.doc_id].tokens_body > 0 or len(title) >= len(r.text) - 1


def test_labels_of_absent_documents_teach_nothing(spark):
    docs = spark.createDataFrame([(i, "some words here") for i in range(5)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(100, 120)] + [(0, 0)], "doc_id bigint, quality int")
    scores = {r.score for r in quality_model.score_quality(docs, quality_model.learn_quality(docs, labels)).collect()}
    assert scores == {0.5}
