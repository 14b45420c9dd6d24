"""Small tables of odd documents, and plain versions of what operators share."""

from __future__ import annotations

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, size: int) -> str:
    """Made-up words, the same for the same seed."""
    own = random.Random(seed)
    return " ".join("".join(own.choices("abcdeé", k=own.randint(2, 6))) for _ in range(size))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages, runs of one letter, and texts without words."""
    base, other, passage = prose(1, 120), prose(2, 90), prose(3, 45)
    words = base.split(" ")
    return [
        base,
        base,
        " ".join([*words[:60], "changed", *words[61:]]),
        " ".join(w if i % 4 else "other" for i, w in enumerate(words)),
        f"{prose(4, 30)}\n{passage}\t{prose(5, 20)}",
        f"{prose(6, 10)}  {passage}\n\n{prose(7, 12)} ",
        f"{other} {other}",
        "a" * 700,
        "b " * 80,
        prose(8, 4),
        prose(8, 4).upper(),
        "one",
        "",
        " \n\t ",
        None,
        prose(9, 6000),
        "ends with the passage " + passage,
    ]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as documents, with columns whose names operators use themselves."""
    rows = [(i * 3, t, f"s{i % 3}" if i % 5 else None, i, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words int, part string, score string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}
