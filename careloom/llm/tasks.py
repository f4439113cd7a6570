"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from careloom.llm.arrays import slice_by_size
from careloom.llm.corpus import text_or_empty
from careloom.scratch import new_scratch_path, materialize
from careloom.session import default_settings
from careloom.sources import files

# Sized so that a slice's arrays fit in the CPU cache. A larger document gets its own slice.
SLICE_BYTES = 1 << 18
_ROW_BYTES = 256

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_texts(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: pa.Schema,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of texts to produce the output columns, without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _batch_slices(batch["text"], max_bytes):
                yield pa.record_batch(func(batch[chunk]), schema=schema)

    return map_partitions(texts, run, schema)


def map_text_column(
    spark: SparkSession, func: Callable[[list[str]], Sequence], return_type: pa.DataType
) -> Column:
    """Return a column expression that applies ``func`` to ``text`` as an Arrow UDF."""

    def run(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[chunk].to_pylist())
            for chunk in _batch_slices(texts, SLICE_BYTES)
        )
        return pa.chunked_array(
            [pa.array(result, return_type) for result in results], return_type
        ).combine_chunks()

    ship_package_to_executors(spark)
    return arrow_udf(run, from_arrow_type(return_type))(text_or_empty())


def map_partitions(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package_to_executors(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], dict], schema: pa.Schema
) -> DataFrame:
    """Map each group to the columns returned by ``func``. The caller must bound the group size."""

    def run(group: pa.Table) -> pa.Table:
        return pa.table(func(group), schema=schema)

    ship_package_to_executors(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(run, from_arrow_schema(schema))


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete its shuffle files to free disk space."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`checkpoint_and_clean_shuffles` for temporary tables.

    Staged files are deleted on exit, so the tables can only be read inside the ``with`` block.
    """

    def stage(df: DataFrame) -> DataFrame:
        staging_dir = new_scratch_path(spark, "stage")
        with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(staging_dir)
        file_system, path = files.resolve_path(spark, staging_dir)
        cleanup_stack.callback(file_system.delete, path, True)
        return spark.read.schema(df.schema).parquet(staging_dir)

    with ExitStack() as cleanup_stack:
        yield stage


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package once per SparkContext, so executors do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    file_system, path = files.resolve_path(
        spark, new_scratch_path(spark, "code") + ".zip"
    )
    with closing(file_system.create(path, False)) as stream:
        stream.write(bytearray(zip_buffer.getvalue()))
    file_system.deleteOnExit(path)
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
    _contexts_with_package.add(spark.sparkContext)


def _batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, max_bytes)
