"""Remove byte strings that occurred earlier in the corpus, by suffix arrays.

A string of ``length`` bytes can only repeat if its anchor does: the short run of
bytes in it whose hash is smallest.  Blocks of documents first find out which
anchors are shared.  The text around shared anchors is then dealt out by anchor,
so equal strings meet in one shard.  Each shard sorts its suffixes by induced
sorting and reads from the common prefixes which strings are equal; all but the
earliest are removed.  Equal stretches of text enter a shard once, so a passage
that a third of all documents hold is sorted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.exchange import BLOCK, FLAGS, block_count, flags_of, in_blocks, in_order, range_of, replaced, shared_hashes, with_columns
from panelstats.llm.hashing import BYTE_GAP, _sliding, blocks, byte_symbols, mixed, run_hashes, word_hashes
from panelstats.llm.substring_dedup import covered
from panelstats.llm.suffix_arrays import common_prefixes, suffix_array
from panelstats.session import ensure_checkpoint_dir

LENGTH = 100
#: Bytes of an anchor; longer ones repeat less by chance, shorter ones are fewer.
ANCHOR = 32
#: Bytes whose suffixes are sorted at once; an anchor's text is never split.
SHARD_BYTES = 1 << 20
#: Low bits of an anchor's order that hold its position.
_PLACE_BITS = 28

STRETCHES = f"{BLOCK} int, part int, anchors binary, docs binary, starts binary, sizes binary, content binary"


class Stretches(NamedTuple):
    """Runs of strings with the same anchor, in text order."""

    anchors: np.ndarray
    digests: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def remove_earlier_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with ``kept``, their bytes without those of earlier strings.

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a document with a smaller id, or further up in the same one.
    Strings are judged on the input, overlap counts, and no string crosses
    documents.  Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (binary, as a cut may split a character), replacing columns
    of those names.

    A NULL text counts as empty.  Texts shorter than ``length`` are unchanged.
    Rows with the same id count in the order of their texts.  A NULL id comes
    last.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = block_count(docs, text_col)
    grouped = in_blocks(docs, id_col, parts)

    def distinct_of(table: pa.Table) -> np.ndarray:
        return np.unique(_stretches(in_order(table, id_col, text_col)[1], length).anchors)

    def shared_stretches(texts: list[bytes | None], flags: pa.Table) -> tuple[Stretches, np.ndarray, np.ndarray]:
        """Stretches with a shared anchor, which are new to the block, and each one's hash range."""
        found = _stretches(texts, length)
        distinct, place, count = np.unique(found.anchors, return_inverse=True, return_counts=True)
        found = Stretches(*(x[(flags_of(distinct, flags, parts) | (count > 1))[place]] for x in found))
        first = np.zeros(len(found.digests), bool)
        first[np.unique(found.digests, return_index=True)[1]] = True
        return found, first, range_of(found.anchors, parts)

    def deal(table: pa.Table, flags: pa.Table) -> pa.Table:
        table, texts = in_order(table, id_col, text_col)
        found, first, part = shared_stretches(texts, flags)
        # NULL ids come last; equal ids in the order of their rows
        ids = table[id_col].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        rows = []
        for p, own in _by_part(part, first):
            owners, starts, sizes = found.owners[own], found.starts[own], found.sizes[own]
            content = b"".join(texts[o][s : s + n] for o, s, n in zip(owners.tolist(), starts.tolist(), sizes.tolist(), strict=True))
            rows.append((table[BLOCK][0].as_py(), p, found.anchors[own].tobytes(), ids[owners].tobytes(), starts.tobytes(), sizes.tobytes(), content))
        return pa.table(dict(zip((BLOCK, "part", "anchors", "docs", "starts", "sizes", "content"), zip(*rows, strict=True), strict=True)), _STRETCH_SCHEMA) if rows else _STRETCH_SCHEMA.empty_table()

    def earlier(table: pa.Table) -> pa.Table:
        return _earlier_in_part(table, length)

    def cut(table: pa.Table, flags: pa.Table) -> pa.Table:
        table, texts = in_order(table, id_col, text_col)
        seen = pa.compute.field("seen")
        found, first, part = shared_stretches(texts, flags.filter(~seen))
        n_strings = found.sizes - length + 1
        edges = np.cumsum(n_strings) - n_strings
        gone = np.ones(int(n_strings.sum()), bool)  # a stretch that is not the block's first is all repeated
        answers = flags.filter(seen)
        answers = dict(zip(answers["part"].to_pylist(), answers["flags"].to_pylist(), strict=True))
        for p, own in _by_part(part, first):
            where = _spread(edges[own], n_strings[own])
            gone[where] = np.unpackbits(np.frombuffer(answers[p], np.uint8), count=len(where)) if p in answers else False
        owners = np.repeat(found.owners, n_strings)[gone]
        starts = _spread(found.starts, n_strings)[gone]
        limits = np.searchsorted(owners, np.arange(len(texts) + 1))
        n_removed, n_spans = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for i in np.flatnonzero(np.diff(limits)):
            removed = covered(starts[limits[i] : limits[i + 1]], length, len(texts[i]))
            n_removed[i] = removed.sum()
            n_spans[i] = removed[0] + np.count_nonzero(removed[1:] & ~removed[:-1])
            texts[i] = np.frombuffer(texts[i], np.uint8)[~removed].tobytes()
        kept = [t or b"" for t in texts]
        n_bytes = np.array([len(t) for t in kept], np.int64) + n_removed
        return replaced(table, {"n_bytes": pa.array(n_bytes), "n_removed": pa.array(n_removed), "n_spans": pa.array(n_spans), "kept": pa.array(kept, pa.binary())})

    anchors = shared_hashes(grouped, distinct_of, parts).checkpoint()
    dealt = grouped.groupBy(BLOCK).cogroup(anchors.groupBy(BLOCK)).applyInArrow(deal, STRETCHES)
    found = dealt.groupBy("part").applyInArrow(earlier, FLAGS).withColumn("seen", F.lit(True))
    answers = anchors.withColumn("seen", F.lit(False)).unionByName(found)
    added = {"n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept": "binary"}
    return grouped.groupBy(BLOCK).cogroup(answers.groupBy(BLOCK)).applyInArrow(cut, with_columns(grouped, added))


_STRETCH_SCHEMA = pa.schema([(BLOCK, pa.int32()), ("part", pa.int32()), *((c, pa.binary()) for c in ("anchors", "docs", "starts", "sizes", "content"))])


def _stretches(texts: list[bytes | None], length: int) -> Stretches:
    """Runs of consecutive strings of ``length`` bytes that have the same anchor."""
    width = length - ANCHOR + 1
    found = [Stretches(*(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)))]
    for first, data, origins, ends in blocks(texts, BYTE_GAP):
        runs = run_hashes(byte_symbols(data), ANCHOR)
        if len(runs) < width:
            continue
        mask = np.uint64((1 << _PLACE_BITS) - 1)
        keys = (mixed(runs) & ~mask) | np.arange(len(runs), dtype=np.uint64)
        anchor = (_sliding(keys, width, np.minimum) & mask).astype(np.int64)
        owner = np.repeat(np.arange(len(ends)), np.diff(ends + 1, prepend=0))
        inside = owner[: len(anchor)] == owner[length - 1 : length - 1 + len(anchor)]
        inside &= data[length - 1 : length - 1 + len(anchor)] != BYTE_GAP[0]
        anchor[~inside] = -1
        begin = np.flatnonzero(np.diff(anchor, prepend=-2))
        stop = np.append(begin[1:], len(anchor)) + length - 1
        begin, stop = begin[anchor[begin] >= 0], stop[anchor[begin] >= 0]
        own = owner[begin]
        found.append(Stretches(runs[anchor[begin]], word_hashes(data, begin, stop, byte_symbols(np.arange(256))), own + first, begin - origins[own], stop - begin))
    return Stretches(*map(np.concatenate, zip(*found, strict=True)))


def _by_part(part: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The stretches new to a block, by hash range and in text order."""
    own = np.flatnonzero(first)
    own = own[np.argsort(part[own], kind="stable")]
    parts, edges = np.unique(part[own], return_index=True)
    return zip(parts.tolist(), np.split(own, edges[1:]), strict=True)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]`` on."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _earlier_in_part(table: pa.Table, length: int) -> pa.Table:
    """For each string of a hash range's stretches, whether it also starts earlier."""

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    anchors, docs, starts, sizes, content = (joined(c, t) for c, t in (("anchors", np.uint64), ("docs", np.int64), ("starts", np.int64), ("sizes", np.int64), ("content", np.uint8)))
    origins = np.cumsum(sizes) - sizes
    digests = word_hashes(content, origins, origins + sizes, byte_symbols(np.arange(256)))
    # of equal stretches only the earliest is sorted
    order = np.lexsort((starts, docs, digests, anchors))
    new = np.append(True, (digests[order][1:] != digests[order][:-1]) | (anchors[order][1:] != anchors[order][:-1]))
    chosen = order[new]
    counts = sizes - length + 1
    edges = np.cumsum(counts) - counts
    gone = np.ones(int(counts.sum()), bool)
    fresh = np.append(True, anchors[chosen][1:] != anchors[chosen][:-1])
    # shards end where an anchor does
    shard = np.maximum.accumulate(np.where(fresh, (np.cumsum(sizes[chosen]) - 1) // SHARD_BYTES, 0))
    for own in np.split(chosen, np.flatnonzero(np.diff(shard)) + 1):
        gone[_spread(edges[own], counts[own])] = _earlier_in_shard(content[_spread(origins[own], sizes[own])], docs[own], starts[own], sizes[own], length)
    ends = np.cumsum([counts[a:b].sum() for a, b in _row_limits(table)])
    flags = [np.packbits(x).tobytes() for x in np.split(gone, ends[:-1])]
    return table.select([BLOCK, "part"]).append_column("flags", pa.array(flags, pa.binary()))


def _row_limits(table: pa.Table) -> Iterator[tuple[int, int]]:
    ends = np.cumsum([len(x) // 8 for x in table["sizes"].to_pylist()]).tolist()
    return zip([0, *ends[:-1]], ends, strict=True)


def _earlier_in_shard(content: np.ndarray, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Whether each string of the stretches equals one that starts earlier."""
    # a gap after each stretch keeps strings from crossing it
    places = _spread(np.cumsum(sizes + 1) - sizes - 1, sizes)
    text = np.full(len(content) + len(sizes), BYTE_GAP[0], np.uint8)
    text[places] = content
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order)[order] < length)

    counts = sizes - length + 1
    strings = _spread(np.cumsum(sizes + 1) - sizes - 1, counts)
    which = np.empty(len(text), np.int64)
    which[order] = group
    which = which[strings]
    by_age = np.lexsort((_spread(starts, counts), np.repeat(docs, counts)))
    gone = np.ones(len(strings), bool)
    gone[by_age[np.unique(which[by_age], return_index=True)[1]]] = False
    return gone
