"""Writing results: whole-table replacement and keyed upserts on Parquet.

``write_table`` replaces a folder and returns the table as read back, which
also cuts the lineage of long plans.  ``upsert`` merges new rows into a keyed
table partitioned by a coarse column (a month, say): only the partitions the
new rows touch are read, merged and rewritten, so a daily batch costs a few
partitions, not the whole table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Codec of written tables; about a fifth smaller than Spark's default.
COMPRESSION = "zstd"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a folder or file exists at ``path`` on any Hadoop file system."""
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a complete Parquet table (one with a success marker) is at ``path``."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def delete_written(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for one that the caller wrote in the same run."""
    fs, folder = _jvm_fs(spark, path)
    fs.delete(folder, True)


def cluster_for_write(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by ``cols`` ahead of a write partitioned by them.

    The REBALANCE hint shuffles by ``cols`` like ``repartition`` would, but
    adaptive execution then splits a partition value that is too large for
    one task into several tasks (and files) and merges small ones, so a large
    month or load day never lands on a single task.
    """
    return df.hint("rebalance", *cols)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    files_per_partition: int | None = None,
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return it read back.

    With ``sorted_by``, each file holds a range of those columns within its
    partition, so a reader that asks for some of their values skips most files.
    """
    spark = df.sparkSession
    out = df
    if sorted_by:
        order = [*partition_by, *sorted_by]
        out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    elif partition_by:
        out = cluster_for_write(out, *partition_by)
    elif files_per_partition:
        out = out.coalesce(files_per_partition)
    writer = out.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def in_partitions(partition_col: str, values: Sequence) -> Column:
    """Whether a row lies in one of the partitions with these values.

    A missing value is a partition too.  An empty text shares it, since a path
    cannot tell the two apart.
    """
    c = F.col(partition_col)
    named = [v for v in values if v is not None and v != ""]
    found = c.isin(named) if named else F.lit(False)
    return found if len(named) == len(values) else F.coalesce(found, F.lit(False)) | c.isNull()


def upsert(
    updates: DataFrame,
    path: str,
    key: Sequence[str],
    precedence: Sequence[Column | str] | None,
    partition_col: str,
) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``path`` and return the table.

    For each key the row with the highest ``precedence`` (compared as a tuple)
    survives, whether it was already stored or is new.  With ``precedence``
    None, the new rows of a key replace all its stored rows.  Merging the
    same rows twice changes nothing, so a batch replayed after a failure is
    harmless.
    """

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        if precedence is not None:
            return _reduce(new if stored is None else stored.unionByName(new), key, precedence, new.columns)
        return new if stored is None else _without_keys(stored, new, key).unionByName(new)

    return merge_partitions(updates, path, partition_col, merge, sorted_by=key)


def merge_partitions(
    updates: DataFrame,
    path: str,
    partition_col: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Merge ``updates`` into the partitions that they touch and return the table.

    ``merge`` gets the stored rows of those partitions (None before the first
    write) and the new rows, and returns what the partitions shall hold, laid out
    like the new rows.

    The table is partitioned by ``partition_col``, which has few values (months,
    say); only the partitions present in ``updates`` are read and rewritten.
    Their merged rows are first written to a pending folder beside the table,
    so a stop while partitions are being replaced loses nothing: the next
    merge starts by replacing them again from there.

    The first write takes the rows as their merge left them, spread over its tasks,
    instead of shuffling the whole table once more; each task then writes its own
    file per partition, ordered by ``sorted_by``.
    """
    spark = updates.sparkSession
    columns = updates.columns
    if not table_exists(spark, path):
        first = merge(None, updates).sortWithinPartitions(partition_col, *sorted_by)
        first.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(partition_col).parquet(path)
        return spark.read.schema(updates.schema).parquet(path).select(*columns)

    pending = pending_path(path)
    if table_exists(spark, pending):
        _replace_partitions(spark.read.schema(updates.schema).parquet(pending), path, partition_col)
    # The new rows feed both the list of touched partitions and the merge;
    # keep them rather than computing them twice.
    updates = updates.persist()
    try:
        touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
        if touched:
            stored = spark.read.schema(updates.schema).parquet(path).where(in_partitions(partition_col, touched))
            merged = merge(stored.select(*columns), updates)
            merged.write.mode("overwrite").option("compression", COMPRESSION).parquet(pending)
            _replace_partitions(spark.read.schema(updates.schema).parquet(pending), path, partition_col)
            delete_written(spark, pending)
    finally:
        updates.unpersist()
    return spark.read.schema(updates.schema).parquet(path).select(*columns)


def pending_path(path: str) -> str:
    """Where an upsert keeps the partitions that it is about to replace."""
    return f"{path.rstrip('/')}_pending"


def _replace_partitions(merged: DataFrame, path: str, partition_col: str) -> None:
    (
        cluster_for_write(merged, partition_col)
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def _without_keys(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not among the new rows."""
    keys = updates.select(*[F.col(k).alias(f"_k_{k}") for k in key]).distinct()
    # Null-safe equality: a NULL key part (an unassigned county, say) is a key too.
    same = [stored[k].eqNullSafe(keys[f"_k_{k}"]) for k in key]
    return stored.join(keys, same, "left_anti")


def _reduce(
    df: DataFrame, key: Sequence[str], precedence: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Keep one row per key: the one with the highest precedence tuple."""
    named = [p for p in precedence if isinstance(p, str)]
    rest = [c for c in columns if c not in key and c not in named]
    order = [F.col(p) if isinstance(p, str) else p.alias(f"_p{i}") for i, p in enumerate(precedence)]
    # Ties on the precedence tuple fall back to the remaining columns, so the
    # survivor never depends on arrival order.  Each column is shuffled once.
    best = F.max(F.struct(*order, *rest))
    return df.groupBy(*key).agg(best.alias("_best")).select(*[F.col(c if c in key else f"_best.{c}").alias(c) for c in columns])

