"""Remove passages whose words repeat anywhere in the corpus.

Every run of ``window`` consecutive words of a document is hashed with a
rolling (Rabin-Karp) hash.  Spark gathers the hashes by range and finds those
that occur more than once; overlapping repeated windows merge into maximal
intervals, which are cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelstats.llm.exchange import BLOCK, block_count, flags_of, in_blocks, in_order, replaced, shared_hashes, with_columns
from panelstats.llm.hashing import WORD_GAP, blocks, run_hashes, text_hashes, words

WINDOW = 35


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the words that lie in a repeated window.

    All columns stay; ``text_col`` loses every word covered by a window whose
    word sequence also starts elsewhere, in this or another document, and the
    white space after it.  Windows are judged on the input.  ``n_words`` and
    ``n_removed`` are added, replacing columns of those names.

    Words are runs of characters other than space and \\x09-\\x0D, compared
    exactly.  A NULL text stays NULL with 0 words; a text shorter than a window
    is unchanged; copies of a document lose all their windows, each of them.
    Repeated ids are separate documents.  An empty table gives an empty result.
    """
    parts = block_count(docs, text_col)
    grouped = in_blocks(docs, id_col, parts)

    def distinct_of(table: pa.Table) -> np.ndarray:
        return np.unique(np.concatenate([h for *_, h in _windows(in_order(table, id_col, text_col)[1], window)]))

    def cut(table: pa.Table, flags: pa.Table) -> pa.Table:
        table, texts = in_order(table, id_col, text_col)
        found = list(_windows(texts, window))
        distinct, place, count = np.unique(np.concatenate([h for *_, h in found]), return_inverse=True, return_counts=True)
        repeated = (flags_of(distinct, flags, parts) | (count > 1))[place]
        n_words, n_removed, at = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), 0
        for first, origins, starts, owner, begin, hashes in found:
            hit = begin[repeated[at : at + len(hashes)]]
            at += len(hashes)
            gone = covered(hit, window, len(starts))
            size = len(origins)
            n_words[first : first + size] = np.bincount(owner, minlength=size)
            n_removed[first : first + size] = np.bincount(owner[gone], minlength=size)
            edges = np.searchsorted(owner, np.arange(size + 1))
            for i in np.flatnonzero(n_removed[first : first + size]):
                own = slice(edges[i], edges[i + 1])
                texts[first + i] = without(texts[first + i], starts[own] - origins[i], gone[own])
        return replaced(table, {text_col: pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words), "n_removed": pa.array(n_removed)})

    schema = with_columns(grouped, {text_col: "string", "n_words": "bigint", "n_removed": "bigint"})
    flags = shared_hashes(grouped, distinct_of, parts)
    return grouped.groupBy(BLOCK).cogroup(flags.groupBy(BLOCK)).applyInArrow(cut, schema).select(*[c for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")


def _windows(texts: list[bytes | None], window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The windows of each stretch of documents.

    Yields the first document's index, where documents start in the stretch,
    where words start, each word's document, the windows' first words and
    the windows' hashes.
    """
    for first, data, origins, ends in blocks(texts, WORD_GAP):
        starts, stops = words(data)
        owner = np.searchsorted(ends, starts)
        runs = run_hashes(text_hashes(data, starts, stops), window)
        begin = np.flatnonzero(owner[: len(runs)] == owner[window - 1 :]) if len(runs) else np.empty(0, np.int64)
        yield first, origins, starts, owner, begin, runs[begin]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` from one of the starts."""
    change = np.zeros(size + 1, np.int32)
    change[starts] += 1
    np.subtract.at(change, starts + length, 1)
    return np.cumsum(change[:size]) > 0


def without(text: bytes, starts: np.ndarray, gone: np.ndarray) -> bytes:
    """Cut runs of words, each up to where the next kept word starts."""
    edge = np.diff(gone.astype(np.int8), prepend=0, append=0)
    stops = np.append(starts, len(text))
    kept, at = [], 0
    for low, high in zip(starts[np.flatnonzero(edge == 1)], stops[np.flatnonzero(edge == -1)], strict=True):
        kept.append(text[at:low])
        at = high
    return b"".join([*kept, text[at:]])
