"""Quality rules kept as a ledger: measure once, decide later.

Every rule is evaluated once per document; the ledger stores the measurements
and one bit per failed rule.  A policy is a set of rules, so a new policy, or
the effect of leaving out a rule, needs only the ledger's bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.measures import measured

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_exclaimed")

#: Rules in the order of their bits; true means that the document fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
    "upper_case": "2 * n_upper > word_chars",
    "exclamations": "5 * n_exclaimed > n_words",
}

#: Policies by version: the rules that reject a document.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: tuple(RULES),
}


def bits_of(rules: tuple[str, ...]) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the counts and ``failed``, a bit per failed rule.

    A NULL text counts as empty; it has no words and fails ``few_words``.  Rows
    with the same id stay separate.  An empty table gives an empty ledger.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = measured(batch["text"].cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(counts[c]) for c in COUNTS)], names=["id", *COUNTS])

    kind = docs.schema[id_col].dataType.simpleString()
    counts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(counted, f"id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS))
    failed = sum((F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())), F.lit(0))
    return counts.withColumn("failed", failed.cast("int")).withColumnRenamed("id", id_col)


def fails(policy: int) -> Column:
    """Whether a ledger row fails any rule of a policy version."""
    return F.col("failed").bitwiseAND(bits_of(POLICIES[policy])) != 0


def ablations(ledger: DataFrame, policy: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and that only it rejects.

    The second count is what the policy would keep in addition without the
    rule.  One pass of bitwise aggregates over the ledger gives all rows.
    """
    rules = POLICIES[policy]
    held = F.col("failed").bitwiseAND(bits_of(rules))
    totals = ledger.agg(*(F.struct(F.count_if(held.bitwiseAND(bits_of((r,))) != 0).alias("failed"), F.count_if(held == bits_of((r,))).alias("only_this")).alias(r) for r in rules))
    rows = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(f"{r}.failed"), F.col(f"{r}.only_this")) for r in rules)))
    return totals.select(rows.alias("row")).select("row.*")
