"""Repeated strings and passages, and near duplicates, against plain versions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelstats.llm.near_dedup import near_duplicates
from panelstats.llm.substring_dedup import remove_repeated_passages
from panelstats.llm.suffix_arrays import common_prefixes, suffix_array
from panelstats.llm.suffix_dedup import remove_earlier_strings

from .conftest import WORD, by_id, prose


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=80) | st.text("ab", min_size=1, max_size=30).map(lambda s: s * 3))
def test_suffix_array_and_common_prefixes(text):
    data = np.frombuffer(text.encode(), np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(data, order)
    for a, b in zip(order, order[1:]):
        n = 0
        while max(a, b) + n < len(text) and text[a + n] == text[b + n]:
            n += 1
        assert shared[b] == n


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 400), min_size=1, max_size=60), st.integers(1, 4))
def test_suffix_array_of_many_symbols(numbers, repeats):
    numbers *= repeats
    order = suffix_array(np.array(numbers, np.uint16))
    assert order.tolist() == sorted(range(len(numbers)), key=lambda i: numbers[i:])


def test_earlier_strings_are_removed(documents, texts):
    found = by_id(remove_earlier_strings(documents))
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        row = found[i * 3]
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), spans)
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert row.part == "x"


def test_repeated_passages_are_removed(documents, texts):
    found = by_id(remove_repeated_passages(documents))
    words = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    for n, own in enumerate(words):
        gone = [False] * len(own)
        for i in range(len(own) - 34):
            if count[tuple(own[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        row = found[n * 3]
        assert (row.n_words, row.n_removed) == (len(own), sum(gone))
        assert WORD.findall(row.text or "") == [w for w, g in zip(own, gone) if not g]
        assert sum(gone) or row.text == texts[n]


def plain_groups(texts) -> dict[int, int]:
    """Smallest index reachable over similar shingle sets."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [WORD.findall((t or "").translate(lower)) for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates(documents, texts):
    found = by_id(near_duplicates(documents))
    for i, (size, group) in plain_groups(texts).items():
        assert (found[i * 3].n_shingles, found[i * 3].component_id, found[i * 3].kept) == (size, group * 3, i == group)


def test_a_chain_of_near_duplicates_is_one_group(spark):
    """Neighbours in the chain are similar, its ends are not; the smallest id is no hub."""
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*(f"v{k}" for k in range(step * 20)), *words[step * 20 :]]) for step in (3, 0, 1, 2, 4, 5)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(near_duplicates(rows))
    assert {i: r.component_id for i, r in found.items()} == {i: g for i, (_, g) in plain_groups(texts).items()}


def test_rows_that_repeat_or_lack_an_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(5, text), (5, text), (7, text), (None, text)], "doc_id bigint, text string")
    groups = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(rows).collect()), key=str)
    assert groups == [(0, None, True), (5, 5, True), (5, 5, True), (7, 5, False)]
    assert [r.n_removed for r in remove_repeated_passages(rows).collect()] == [60] * 4
    assert sorted(r.n_removed for r in remove_earlier_strings(rows).collect()) == [0] + [len(text)] * 3


@pytest.mark.parametrize("operator", [remove_earlier_strings, remove_repeated_passages, near_duplicates])
def test_empty_table(no_documents, operator):
    assert operator(no_documents).collect() == []


def test_long_words_with_equal_polynomials_differ(spark):
    """Thue-Morse strings of 1,024 letters and their complements agree under any polynomial modulo 2^64."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    rest = prose(77, 34)
    docs = spark.createDataFrame([(1, f"{word} {rest}"), (2, f"{other} {rest}")], "doc_id bigint, text string")
    assert {r.n_removed for r in remove_repeated_passages(docs).collect()} == {0}
