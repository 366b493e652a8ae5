"""Persist intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hearthbook.storage import Location

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the configured scratch directory, and use it as the checkpoint directory if none is set.

    Only a local session may leave it unconfigured, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="hearthbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return the fully qualified URI of a new, unique path under the scratch directory."""
    return Location(spark, f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}").uri


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. The result has stable partitions and row order."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back. The files are deleted on application exit.

    Unlike a checkpoint, the result has size statistics and supports column pruning. Spark therefore
    broadcasts it when it is under the session's broadcast threshold, and shuffles it otherwise.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    Location(spark, path).expire_on_exit()
    return spark.read.schema(df.schema).parquet(path)
