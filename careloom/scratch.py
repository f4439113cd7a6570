"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from careloom.session import run_concurrently, is_local_mode
from careloom.sources import files

# Sequential ids make up much of a fact table, and Spark's default codec compresses them poorly.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_shared_folder_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-process session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="careloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(
        get_checkpoint_dir(spark), "careloom", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating lineage and preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on application exit.

    Use this for the derived side of a join with a large table, so that Spark plans the join from
    the actual size. Below ``spark.sql.autoBroadcastJoinThreshold`` it broadcasts without shuffling
    the large table; above it, it uses a shuffle join. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    rows.write.options(**options).parquet(staging_dir)
    file_system, path = files.resolve_path(spark, staging_dir)
    file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(staging_dir)


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
