"""Tokens with their places in the text, from a byte-level rank file."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


#: White space that a regular expression cannot look past in one step.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class SpanEncoder:
    """Encodes a text once and tells where in its UTF-8 bytes each token ends."""

    def __init__(self, ranks: bytes, special: tuple[str, ...] = ()) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        strings = {base64.b64decode(token): int(rank) for token, rank in pairs}
        added = {s: max(strings.values()) + 1 + i for i, s in enumerate(special)}
        self.encoding = tiktoken.Encoding("spans", pat_str=SPLIT, mergeable_ranks=strings, special_tokens=added)
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=strings, special_tokens={})
        self.special = set(special)
        self.lengths = np.zeros(max([*strings.values(), *added.values()]) + 1, np.int64)
        for token, rank in [*strings.items(), *((s.encode(), i) for s, i in added.items())]:
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids, and the byte at which each token ends."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # the pattern takes a run as one piece, but leaves its last character to a word after it
            before_word = run.end() < len(text) and not text.startswith(tuple(self.special), run.end())
            stop = run.end() - before_word
            ids += self._plain(text[at : run.start()]) + self.spaces.encode_ordinary(text[run.start() : stop])
            at = stop
        ids = np.asarray(ids + self._plain(text[at:]), np.uint32)
        return ids, np.cumsum(self.lengths[ids])

    def _plain(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special=self.special, disallowed_special=())
