"""Byte-pair encoding and decoding with a published vocabulary.

Reads vocabularies of the kind that marks word ends: texts are normalised,
lower-cased and split into words, digits and runs of signs, white space is
dropped, and each piece is merged by rank.  Merging keeps the symbols in a
doubly linked list and the possible merges in a priority queue; entries that an
earlier merge made stale are skipped when they come up.
"""

from __future__ import annotations

import json
import os
import struct
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from panelstats.llm.exchange import replaced, with_columns

VOCABULARY = "word_bpe_49k.json"
#: Encoded stretches that a task keeps for reuse.
KEPT_STRETCHES = 500_000
#: Letters and digits that Unicode gained after version 16; the vocabulary's
#: tokenizer takes them for signs, though ``regex`` may know them.
NEWER_CHARACTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF
A7D2 A7D4 A7DD-A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EEE 11B0A
11DB0-11DF1 1246F-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2
1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-3FC3F
"""


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_signs() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoder(dict):
    """Encodes texts to packed ids and back.

    As a dict it maps lower-cased stretches without spaces to packed ids; no
    piece crosses a space, so each stretch is split and merged once.
    """

    def __init__(self, vocabulary: str) -> None:
        content = json.loads(vocabulary)
        model = content["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.inner = [ids.get(sign) for sign in byte_signs()]
        self.last = [ids.get(sign + end) for sign in byte_signs()]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(ids[a] << 32) + ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.strings = {i: s for s, i in ids.items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.added = {s: struct.pack("<I", i) for s, i in added.items()}
        self.at_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.pattern = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        ranges = (r.split("-") for r in NEWER_CHARACTERS.split())
        self.newer = regex.compile("[" + "".join(f"{chr(int(r[0], 16))}-{chr(int(r[-1], 16))}" for r in ranges) + "]")

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        parts = self.at_added.split(text) if self.at_added else [text]
        return b"".join(self.added[p] if i % 2 else self._plain(p) for i, p in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        # each letter is lowered by itself: a last sigma is no special case
        lowered = normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, lowered.replace("\n", " ").split(" ")))

    def decode(self, packed: bytes) -> str:
        """The vocabulary's strings for the ids, with a space between them."""
        return " ".join(map(self.strings.__getitem__, memoryview(packed).cast("I")))

    def pieces(self, stretch: str) -> list[str]:
        """Words, digits and runs of signs."""
        if stretch.isascii():
            return self.pattern.findall(stretch)
        known = self.newer.sub("\uffff", stretch)
        return [stretch[m.start() : m.end()] for m in self.pattern.finditer(known)]

    def __missing__(self, stretch: str) -> bytes:
        pieces = self.pieces(stretch)
        if pieces == [stretch]:
            found = array("I", self.merge(stretch.encode())).tobytes()
        else:
            found = b"".join(map(self.__getitem__, pieces))
        if len(self) >= KEPT_STRETCHES:
            self.clear()
        if len(stretch) <= 64:
            self[stretch] = found
        return found

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        symbols = [*map(self.inner.__getitem__, piece[:-1]), self.last[piece[-1]]]
        if None in symbols:
            symbols = [s for s in symbols if s is not None]
        n, rank_of, merged = len(symbols), self.ranks.get, self.merged
        # a pair is (left << 32) + right, a merge its (rank << 32) + place
        queue = [(rank << 32) + i for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of((pair[0] << 32) + pair[1])) is not None]
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            left, j = symbols[i], after[i]
            if left < 0 or j >= n or rank_of((left << 32) + symbols[j]) != rank:
                continue  # stale: one of the two is part of another merge
            symbols[i], symbols[j] = new, _ = merged[rank], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of((new << 32) + symbols[k])) is not None:
                    heappush(queue, (rank << 32) + i)
            h = before[i]
            if h >= 0 and (rank := rank_of((symbols[h] << 32) + new)) is not None:
                heappush(queue, (rank << 32) + h)
        return [s for s in symbols if s >= 0]


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None) -> DataFrame:
    """Add each whole text's token ids, and the text decoded from them if asked.

    ``vocabulary`` is the path of a vocabulary file, read once by the caller.
    ``ids_col`` packs the ids as little-endian unsigned 32-bit integers, as
    training files hold them; ``decoded_col`` decodes them again.  Existing
    columns of those names are replaced.  NULL counts as an empty text, which
    has no ids.  Strings of special tokens in a text become those tokens.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()
    added = {ids_col: "binary"} | ({decoded_col: "string"} if decoded_col else {})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(content)
        for batch in batches:
            for start in range(0, len(batch), 256):  # decoded texts are large
                part = batch.slice(start, 256)
                ids = [encoder.encode(text or "") for text in part[text_col].to_pylist()]
                columns = {ids_col: pa.array(ids, pa.binary())}
                if decoded_col:
                    columns[decoded_col] = pa.array(map(encoder.decode, ids), pa.string())
                yield from replaced(pa.Table.from_batches([part]), columns, ()).to_batches()

    return docs.mapInArrow(encoded, with_columns(docs, added, ()))
