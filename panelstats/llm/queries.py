"""The operators applied to the tables of a data folder.

Each function takes a session and the folder, reads whole tables and returns one
row per document, vector match or conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm import (
    bpe,
    chat,
    decontamination,
    hard_negatives,
    mixing,
    near_dedup,
    neighbours,
    quality_model,
    quality_rules,
    substring_dedup,
    suffix_dedup,
    token_counts,
    token_spans,
    whitening,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document that repeat earlier strings of 100 bytes, and a digest of the rest."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = suffix_dedup.remove_earlier_strings(docs)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each document, of which the smallest id stays."""
    return near_dedup.near_duplicates(_table(spark, sf_dir, "documents"))


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document in passages of 35 words that repeat, and a digest of the rest."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = substring_dedup.remove_repeated_passages(docs)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of each document, from a model that saw three quarters of the labels."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality_model.learn_quality(docs, _table(spark, sf_dir, "labels"))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", quality_model.held_out().alias("held_out"), "score", (F.col("score") >= quality_model.GOOD).cast("int").alias("predicted"))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and learned texts, read back from the formatted text."""
    ranks = token_spans.read_ranks()
    held = chat.read_back(chat.format_conversations(rows, ranks), ranks)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return held.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), _digest(turns).alias("turns_sha256"), F.length(learned).cast("bigint").alias("loss_chars"), _digest(learned).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every use of a document in the flattest mix that repeats no source more than twice."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents")).select("doc_id", "source", "pass", "place", "n_chars")


def quality_rule_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and failed rules of each document, and the current policy's verdict."""
    ledger = quality_rules.rule_ledger(_table(spark, sf_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", quality_rules.fails(1).alias("base_failed"), (~quality_rules.fails(2)).alias("kept"), "failed")


def field_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document by source, title (the first line with its break) and body."""
    title = F.regexp_extract("text", r"^[^\n]*\n?", 0)
    fields = {"source": F.concat("source", F.lit("\n")), "title": title, "body": F.substr("text", F.length(title) + 1)}
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), fields, token_spans.read_ranks(), separator="")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them, as digests."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, bpe.vocabulary_path(), decoded_col="decoded")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth vector, three for each of its five nearest positives."""
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's whitened components, one row per component, numbered by falling variance."""
    found = whitening.whiten(_table(spark, sf_dir, "embeddings"))
    rows = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"), F.get("explained", "place").alias("explained"), "identity_error")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document in passages of benchmark items, and a digest of those items."""
    found = decontamination.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    listed = _digest(F.array_join("items", ","))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), listed.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
