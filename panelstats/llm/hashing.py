"""Vectorised hashing of texts: blocks of documents, words, runs of symbols, anchors.

Texts are handled as UTF-8 bytes in numpy arrays.  Small documents are joined
into blocks so that numpy works on long arrays; each array stays a few MB.
Words are maximal runs of bytes other than space and \\x09-\\x0D.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

BLOCK_BYTES = 1 << 20
#: Between the documents of a block; never part of UTF-8 text.
BYTE_GAP = b"\xff"
#: Between the documents of a block of words.
WORD_GAP = b"\n"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def lowered_symbols() -> np.ndarray:
    """Symbol values under which A-Z hash as a-z."""
    table = _SYMBOLS.copy()
    table[65:91] = table[97:123]
    return table


def blocks(texts: Sequence[bytes | None], gap: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Join consecutive texts into blocks of about ``BLOCK_BYTES``.

    Yields the index of the block's first text, the joined bytes, and where
    each text starts and ends in them.  NULL counts as empty.  A text longer
    than a block is a block of its own.
    """
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        text = text or b""
        if held and size + len(text) > BLOCK_BYTES:
            yield first, *_joined(held, gap)
            first, size, held = i, 0, []
        held.append(text)
        size += len(text) + 1
    if held:
        yield first, *_joined(held, gap)


def _joined(texts: list[bytes], gap: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + 1) - 1
    return np.frombuffer(gap.join(texts), np.uint8), ends - lengths, ends


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is as good as random."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` symbols, by doubling."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    total, covered = None, 0
    power, size = symbols, 1
    while True:
        if length & size:
            if total is None:
                total, covered = power, size
            else:
                n = len(symbols) - covered - size + 1
                total = total[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + power[covered : covered + n]
                covered += size
        if covered == length:
            return total
        power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
        size *= 2


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _SYMBOLS[data]


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the bytes starts and ends."""
    space = np.ones(len(data) + 2, bool)
    np.take(_IS_SPACE, data, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, symbols: np.ndarray = _SYMBOLS) -> np.ndarray:
    """64-bit hash of each word, equal for equal words wherever they stand."""
    powers = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(symbols[data] * powers[0][: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers[1][starts])


#: From this length on, there are different strings whose polynomials agree whatever the base.
_LONG = 512


def text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each word or line, safe for long ones too; with ``lower``, A-Z hash as a-z."""
    found = word_hashes(data, starts, ends, lowered_symbols() if lower else _SYMBOLS)
    long = np.flatnonzero(ends - starts >= _LONG)
    if len(long):
        text = data.tobytes()
        text = text.lower() if lower else text
        found[long] = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts[long], ends[long], strict=True)]
    return found


_TABLES: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if not _TABLES or len(_TABLES[0]) < n:
        size = max(n, BLOCK_BYTES + 4096)
        _TABLES[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)])) for base in (_BASE, _INVERSE)]
    return _TABLES[0], _TABLES[1]


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(runs: np.ndarray, width: int, valid: np.ndarray) -> np.ndarray:
    """Positions whose run hash is least in a valid window of ``width`` runs.

    ``valid`` marks the windows, by start, that lie within one document.
    Equal windows have their anchors at equal places, whatever surrounds
    them, so two windows can only be equal if they share an anchor's hash.
    """
    if len(runs) < width:
        return np.empty(0, np.int64)
    order = (mixed(runs) >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
    least = _sliding(order, width, np.minimum)
    least = np.where(valid[: len(least)], least, np.uint32(0))
    edge = np.zeros(width - 1, np.uint32)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == order)
