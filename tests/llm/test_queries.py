"""Queries over a data folder, digests included, against plain versions."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from panelstats.llm import queries
from panelstats.llm.bpe import vocabulary_path

from .conftest import WORD
from .test_repeats import plain_groups


@pytest.fixture(scope="module")
def stored(spark, small_dir) -> dict[int, str | None]:
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text for r in sorted(rows)}


def rows_of(frame) -> dict[int, tuple]:
    """The columns after the id, by id."""
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_suffix_array_dedup(spark, small_dir, stored):
    seen, want = set(), {}
    for doc, text in stored.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[doc] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), digest(kept))
    assert rows_of(queries.suffix_array_dedup(spark, small_dir)) == want


def test_near_duplicate_groups(spark, small_dir, stored):
    ids = list(stored)
    want = {ids[i]: (size, ids[group], i == group) for i, (size, group) in plain_groups(stored.values()).items()}
    assert rows_of(queries.near_duplicate_groups(spark, small_dir)) == want


def test_passage_dedup(spark, small_dir, stored):
    words = {doc: WORD.findall(text or "") for doc, text in stored.items()}
    count = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = {}
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - 34):
            if count[tuple(own[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        want[doc] = (len(own), len(gone), digest(" ".join(w for i, w in enumerate(own) if i not in gone)))
    assert rows_of(queries.passage_dedup(spark, small_dir)) == want


def test_quality_rule_ledger(spark, small_dir, stored):
    got = rows_of(queries.quality_rule_ledger(spark, small_dir))
    assert got.keys() == stored.keys()
    for doc, text in stored.items():
        words = WORD.findall(text or "")
        lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[doc][:6] == (len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed)
        assert not (failed and got[doc][6])


def test_bpe_round_trip(spark, small_dir, stored):
    library = Tokenizer.from_file(vocabulary_path())
    library.no_truncation()
    library.no_padding()
    want = {}
    for doc, text in stored.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        want[doc] = (len(ids), digest(packed), digest(library.decode(ids, skip_special_tokens=False)))
    assert rows_of(queries.bpe_round_trip(spark, small_dir)) == want


def test_source_mix(spark, small_dir):
    """No document is used more than twice, nor twice in a pass, and each use has a place of its own."""
    uses = queries.source_mix(spark, small_dir).collect()
    count = Counter(u.doc_id for u in uses)
    assert max(count.values()) <= 2
    assert len({(u["pass"], u.place) for u in uses}) == len(uses)
    assert len({(u["pass"], u.doc_id) for u in uses}) == len(uses)
