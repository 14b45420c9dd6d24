"""From raw documents to token ids: five stages, each over all that the last one kept."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm import bpe, mixing, near_dedup, quality_model, substring_dedup
from panelstats.session import shared_root
from panelstats.sources.sinks import delete_written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    model = quality_model.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality_model.score_quality(docs, model, score_col="__score")
    return scored.where(F.col("__score") >= quality_model.GOOD).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out near duplicates but for the one with the smallest id.

    Rows that repeat an id and its text stay once; otherwise the next stage would
    take them for repeated passages and cut them all.
    """
    dropped = near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id")
    return near_dedup.rows_once(docs).join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that repeat anywhere."""
    cut = substring_dedup.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use documents of small sources up to twice."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, packed as little-endian unsigned 32-bit integers."""
    return bpe.encode_texts(docs, bpe.vocabulary_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a data folder.

    Each stage's result is written to the shared folder and read again, so a later
    stage never repeats an earlier one when executors are lost.  Once the next stage is
    written it is deleted; the last result stays.
    """
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            delete_written(spark, f"{folder}/{number - 1}")
    return docs
