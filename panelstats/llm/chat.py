"""Render conversations for training, with a loss mask aligned to tokens.

A conversation is rendered whole and encoded once.  The template's marks are
tokens of their own, so no token crosses from a mark into a text; which tokens lie
in an assistant's text follows by binary search.  Marks that appear inside a text
are escaped, and can be restored exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.token_spans import SpanEncoder

#: A turn reads <|turn|>role<|text|>text<|end|>.
TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
LEARNED_ROLE = "assistant"

FORMATTED = "formatted string, ids binary, loss binary"


def escaped(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def restored(text: str) -> str:
    """Undo ``escaped``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def rendered(turns: Sequence[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The conversation as one text, and the bytes between which each learned text lies."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        at += len(head.encode())
        stop = at + len(body.encode())
        if role == LEARNED_ROLE:
            spans.append((at, stop))
        parts += [head, body, END]
        at = stop + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted spans."""
    starts = np.append(0, ends[:-1])
    span = np.searchsorted(spans[:, 0], starts, "right") - 1
    return (span >= 0) & (ends <= np.append(spans[:, 1], -1)[span])


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts, read back from a rendered conversation."""
    turns = (turn.removesuffix(END).split(TEXT) for turn in formatted.split(TURN)[1:])
    return [(restored(role), restored(text)) for role, text in turns]


def learned_texts(ids: np.ndarray, loss: np.ndarray, encoder: SpanEncoder) -> list[str]:
    """The texts under the loss mask, read back from the tokens."""
    edges = np.flatnonzero(np.diff(loss.astype(np.int8), prepend=0, append=0))
    return [restored(encoder.encoding.decode(ids[a:b].tolist())) for a, b in edges.reshape(-1, 2)]


def format_conversations(rows: DataFrame, ranks: bytes) -> DataFrame:
    """One row per conversation: conv_id, ``formatted``, ``ids`` and ``loss``.

    ``rows`` has conv_id, turn, role and text.  Turns are ordered by turn; rows
    with the same turn all stay, by role and text.  NULL roles and texts count as
    empty; a NULL turn comes first; rows without a conv_id are one conversation.
    ``ids`` packs token ids as little-endian unsigned 32-bit integers and
    ``loss`` has a byte per token, 1 where an assistant's text is learned.  An
    empty table gives an empty result.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpanEncoder(ranks, MARKS)
        for batch in batches:
            texts, ids, masks = [], [], []
            for turns in batch["turns"].to_pylist():
                text, spans = rendered([(t["role"], t["text"]) for t in turns])
                tokens, ends = encoder.encode(text)
                texts.append(text)
                ids.append(tokens.tobytes())
                masks.append(loss_mask(ends, spans).tobytes())
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(texts, pa.string()), pa.array(ids, pa.binary()), pa.array(masks, pa.binary())], names=["conv_id", "formatted", "ids", "loss"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    turn = F.struct("turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).mapInArrow(formatted, f"conv_id {kind}, {FORMATTED}")


def read_back(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """What formatted conversations hold: their turns, and the texts under the mask.

    Returns conv_id, ``turns`` (role, text) and ``learned`` (texts), from the
    columns of ``format_conversations`` alone.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpanEncoder(ranks, MARKS)
        for batch in batches:
            turns = [[{"role": r, "text": t} for r, t in turns_of(x)] for x in batch["formatted"].to_pylist()]
            learned = [learned_texts(np.frombuffer(i, np.uint32), np.frombuffer(m, np.uint8), encoder) for i, m in zip(batch["ids"].to_pylist(), batch["loss"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["formatted"], pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(learned, pa.list_(pa.string()))], names=["conv_id", "formatted", "turns", "learned"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.mapInArrow(parsed, f"conv_id {kind}, formatted string, turns array<struct<role:string,text:string>>, learned array<string>")
