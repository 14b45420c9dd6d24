"""Blocks of documents, and hashes exchanged between them.

Operators that look for repeats across a corpus work on blocks: groups of
documents small enough for one task.  A block sends each of its distinct
hashes once, packed into one row per hash range; the task of a range tells
every block which of its hashes other blocks hold too.  A hash that a third of
all documents share therefore counts once per block, never once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "__block"
SMALLEST_BLOCK = 4 << 20
LARGEST_BLOCK = 16 << 20

PACKED = f"{BLOCK} int, part int, hashes binary"
FLAGS = f"{BLOCK} int, part int, flags binary"


def block_count(docs: DataFrame, text_col: str) -> int:
    """Number of blocks, and of hash ranges, for texts of this total size."""
    total = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    return int(total // min(LARGEST_BLOCK, max(SMALLEST_BLOCK, total // 200))) + 1


def in_blocks(docs: DataFrame, id_col: str, blocks: int) -> DataFrame:
    """Documents with their block's number, dealt by a hash of the id."""
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int"))


def in_order(table: pa.Table, id_col: str, text_col: str) -> tuple[pa.Table, list[bytes | None]]:
    """A block's documents by id and text, the same however its rows arrive."""
    table = table.sort_by([(id_col, "ascending"), (text_col, "ascending")]).combine_chunks()
    return table, table[text_col].cast(pa.binary()).to_pylist()


def range_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal hash ranges each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def shared_hashes(blocks: DataFrame, distinct_of: Callable[[pa.Table], np.ndarray], parts: int) -> DataFrame:
    """Which of its distinct hashes each block shares with another block.

    ``distinct_of`` gives the sorted distinct hashes of a block.  The result
    has a row per block and hash range in which some hash is shared.
    """

    def packed(table: pa.Table) -> pa.Table:
        block = table[BLOCK][0].as_py()
        distinct = distinct_of(table)
        filled, edges = np.unique(range_of(distinct, parts), return_index=True)
        return pa.table(
            {
                BLOCK: pa.array(np.full(len(filled), block, np.int32)),
                "part": pa.array(filled),
                "hashes": pa.array([own.tobytes() for own in np.split(distinct, edges[1:])][: len(filled)], pa.binary()),
            }
        )

    return blocks.groupBy(BLOCK).applyInArrow(packed, PACKED).groupBy("part").applyInArrow(_in_two_blocks, FLAGS)


def _in_two_blocks(table: pa.Table) -> pa.Table:
    rows = table["hashes"].to_pylist()
    hashes = np.frombuffer(b"".join(rows), np.uint64)
    order = np.argsort(hashes)
    in_turn = hashes[order]
    same = np.zeros(len(hashes) + 1, bool)
    np.equal(in_turn[1:], in_turn[:-1], out=same[1:-1])
    shared = np.zeros(len(hashes), bool)
    shared[order] = same[1:] | same[:-1]
    ends = np.cumsum([len(r) // 8 for r in rows])
    flags = [np.packbits(x).tobytes() if x.any() else None for x in np.split(shared, ends[:-1])]
    found = table.select([BLOCK, "part"]).append_column("flags", pa.array(flags, pa.binary()))
    return found.filter(found["flags"].is_valid())


def flags_of(distinct: np.ndarray, flags: pa.Table, parts: int) -> np.ndarray:
    """A block's rows of ``shared_hashes`` as one flag per distinct hash."""
    part = flags["part"].to_numpy()
    own = range_of(distinct, parts)
    shared = np.zeros(len(distinct), bool)
    limits = zip(np.searchsorted(own, part), np.searchsorted(own, part, "right"), strict=True)
    for (low, high), bits in zip(limits, flags["flags"].to_pylist(), strict=True):
        shared[low:high] = np.unpackbits(np.frombuffer(bits, np.uint8), count=high - low)
    return shared


def with_columns(schema_of: DataFrame, added: dict[str, str], dropped: Sequence[str] = (BLOCK,)) -> str:
    """Schema text of a DataFrame's columns, with some added or replaced at the end."""
    kept = [f for f in schema_of.schema.fields if f.name not in {*added, *dropped}]
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{k}` {v}" for k, v in added.items()])


def replaced(table: pa.Table, added: dict[str, pa.Array], dropped: Sequence[str] = (BLOCK,)) -> pa.Table:
    """A table laid out as ``with_columns`` says."""
    table = table.select([c for c in table.column_names if c not in {*added, *dropped}])
    for name, values in added.items():
        table = table.append_column(name, values)
    return table
