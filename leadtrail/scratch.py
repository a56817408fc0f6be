"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from leadtrail.session import default_options

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or _get_temp_dir(
            sc.master
        )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs without an output location."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, for reuse or to truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning.
    """
    path = new_scratch_dir(df.sparkSession, prefix)
    df.write.option("parquet.block.size", 16 * 2**20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_shuffle_cleanup(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``stored``, but have Spark delete the upstream shuffle files after the write.

    Otherwise they remain until garbage collection, and the job needs disk for all steps at once.
    """
    with default_options(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        return stored(df, prefix)


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="leadtrail-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
