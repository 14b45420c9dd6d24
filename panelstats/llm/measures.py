"""Counts that describe the form of a text, for many texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from panelstats.llm.hashing import WORD_GAP, blocks, mixed, run_hashes, text_hashes, words
from panelstats.llm.substring_dedup import covered

#: Characters that prose rarely holds.
SYMBOLS = b"#*$%&|<>"

#: What ``measured`` returns, each a count per text.
MEASURES = {
    "n_words": "runs of characters other than white space",
    "word_chars": "characters (code points) in words",
    "n_symbols": "characters of SYMBOLS",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of three that occur twice or more in the text",
    "n_distinct": "distinct words",
    "n_upper": "letters A-Z",
    "n_exclaimed": "exclamation marks",
    "n_stops": "sentence ends and commas",
    "n_digits": "digits 0-9",
}


def measured(texts: Sequence[bytes | None]) -> dict[str, np.ndarray]:
    """The measures of each text; NULL counts as empty."""
    out = {name: np.zeros(len(texts), np.int64) for name in MEASURES}
    for first, data, origins, ends in blocks(texts, WORD_GAP):
        size = len(origins)
        own = slice(first, first + size)

        def total(hit: np.ndarray, origins: np.ndarray = origins, ends: np.ndarray = ends) -> np.ndarray:
            sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(hit)])
            return sums[ends] - sums[origins]

        starts, stops = words(data)
        owner = np.searchsorted(ends, starts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        out["n_words"][own] = np.bincount(owner, minlength=size)
        out["word_chars"][own] = total(in_word & ((data & 0xC0) != 0x80))
        out["n_symbols"][own] = total(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
        out["n_upper"][own] = total((data >= 0x41) & (data <= 0x5A))
        out["n_exclaimed"][own] = total(data == 0x21)
        out["n_stops"][own] = total((data == 0x2E) | (data == 0x2C))
        out["n_digits"][own] = total((data >= 0x30) & (data <= 0x39))

        breaks = np.flatnonzero(data == 0x0A)
        line_starts, line_stops = np.append(0, breaks + 1), np.append(breaks, len(data))
        filled = np.searchsorted(starts, line_stops) > np.searchsorted(starts, line_starts)
        line_starts, line_stops = line_starts[filled], line_stops[filled]
        line_owner = np.searchsorted(ends, line_starts)
        out["n_lines"][own] = np.bincount(line_owner, minlength=size)
        out["n_dup_lines"][own] = out["n_lines"][own] - _distinct(text_hashes(data, line_starts, line_stops), line_owner, size)

        hashes = text_hashes(data, starts, stops)
        out["n_distinct"][own] = _distinct(hashes, owner, size)
        runs = run_hashes(hashes, 3)
        begin = np.flatnonzero(owner[: len(runs)] == owner[2:]) if len(runs) else np.empty(0, np.int64)
        _, place, count = np.unique(_within(runs[begin], owner[begin]), return_inverse=True, return_counts=True)
        out["n_repeat_words"][own] = np.bincount(owner[covered(begin[count[place] > 1], 3, len(starts))], minlength=size)
    return out


def _within(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within the same text."""
    return mixed(hashes + mixed(owner.astype(np.uint64) + np.uint64(1)))


def _distinct(hashes: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    _, first = np.unique(_within(hashes, owner), return_index=True)
    return np.bincount(owner[first], minlength=size)
