"""Where jobs keep what they write.

Written tables, quarantine tables, commit logs and streaming checkpoints live
under one shared folder.  On a cluster that is the folder the cluster names in
``spark.checkpoint.dir`` (or ``spark.panelstats.outputDir`` when set).  Only a
local session without either setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.panelstats.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_local_roots: dict[str, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key)
    if value:
        return value
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  A local session without
    it gets a new temporary folder, which also becomes its checkpoint folder;
    a cluster session without it is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    root = _conf(spark, OUTPUT_DIR_CONF) or _conf(spark, CHECKPOINT_DIR_CONF)
    if root:
        ensure_checkpoint_dir(spark)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach"
        )
    app = spark.sparkContext.applicationId
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="panelstats-")
        spark.sparkContext.setCheckpointDir(os.path.join(_local_roots[app], "checkpoints"))
    return _local_roots[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the shared folder if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = _conf(spark, CHECKPOINT_DIR_CONF)
    output = _conf(spark, OUTPUT_DIR_CONF)
    if configured or output:
        sc.setCheckpointDir(configured or os.path.join(output, "checkpoints"))
    else:
        shared_root(spark)


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for jobs over one input folder.

    Different input folders get different output folders, so the reports of
    one dataset never replace those of another.
    """
    clean = os.path.normpath(data_dir)
    tag = f"{os.path.basename(clean)}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"
    return os.path.join(shared_root(spark), "panelstats", tag)


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Output folder of one job over one input folder."""
    return os.path.join(dataset_root(spark, data_dir), job)
