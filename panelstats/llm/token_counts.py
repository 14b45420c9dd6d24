"""Count tokens per field of a document, encoding the whole document once.

Encoding fields one by one counts other tokens than the model will see, as tokens
may cross from one field into the next.  Here the fields are joined first; the
places of the tokens then tell which field each belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.token_spans import SpanEncoder

RULES = ("first", "last", "most")


def tokens_by_field(ends: np.ndarray, fields: np.ndarray, rule: str = "first") -> np.ndarray:
    """How many tokens belong to each field.

    ``ends`` and ``fields`` are the bytes at which tokens and fields end.  A
    token that crosses a boundary belongs to the field of its first byte, of its
    last byte, or of most of its bytes (the earlier one if equal), by ``rule``.
    """
    starts = np.append(0, ends[:-1])[: len(ends)]
    first, last = np.searchsorted(fields, starts, "right"), np.searchsorted(fields, ends - 1, "right")
    if rule == "most":
        own, most = first.copy(), np.zeros(len(ends), np.int64)
        lows = np.append(0, fields[:-1])
        for step in range(int((last - first).max(initial=0)) + 1):
            at = np.minimum(first + step, last)
            held = np.minimum(ends, fields[at]) - np.maximum(starts, lows[at])
            own, most = np.where(held > most, at, own), np.maximum(held, most)
    else:
        own = first if rule == "first" else last
    return np.bincount(own, minlength=len(fields))


def count_tokens(docs: DataFrame, fields: dict[str, Column], ranks: bytes, rule: str = "first", id_col: str = "doc_id", separator: str = "\n") -> DataFrame:
    """Per document: id, ``n_tokens``, and ``tokens_<field>`` for each field.

    Fields are joined in order, ``separator`` between them, and encoded as one
    text; the separator belongs to the field before it.  ``rule`` is one of
    ``RULES``; ``tokens_by_field`` explains them.  The counts of the fields add
    up to ``n_tokens``.  A NULL field counts as empty.  Rows with the same
    id stay separate.  An empty table gives an empty result.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    names = list(fields)
    kind = docs.schema[id_col].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpanEncoder(ranks)
        for batch in batches:
            counts = np.zeros((len(batch), len(names)), np.int64)
            for i, values in enumerate(zip(*(batch[f"field_{k}"].to_pylist() for k in range(len(names))), strict=True)):
                parts = [value + separator for value in values[:-1]] + [values[-1]]
                _, ends = encoder.encode("".join(parts))
                counts[i] = tokens_by_field(ends, np.cumsum([len(p.encode()) for p in parts]), rule)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts.sum(axis=1)), *map(pa.array, counts.T.copy())], names=["id", "n_tokens", *names])

    texts = [F.coalesce(column.cast("string"), F.lit("")).alias(f"field_{k}") for k, column in enumerate(fields.values())]
    found = docs.select(F.col(id_col).alias("id"), *texts).mapInArrow(counted, f"id {kind}, n_tokens bigint, " + ", ".join(f"`{n}` bigint" for n in names))
    return found.select(F.col("id").alias(id_col), "n_tokens", *(F.col(f"`{n}`").alias(f"tokens_{n}") for n in names))
