"""Stream Parquet files from a landing directory and process each micro-batch exactly once."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from careloom.schemas import SOURCE_SCHEMAS
from careloom.scratch import checkpoint
from careloom.session import default_settings, get_shuffle_partitions
from careloom.sources import files
from careloom.sources.keyed_table import KeyedTable
from careloom.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

# State never expires here, so store it on disk rather than on the heap. Row count tracking for
# progress metrics is disabled because it adds a read to every write.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A stateful task aggregates its partition of a batch in memory, at over 10x its Parquet size.
BYTES_PER_TASK = 8 << 20


def read_file_stream(
    spark: SparkSession,
    table: str,
    path: str,
    *,
    max_files_per_batch: int | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Stream files recursively from ``path`` using the schema of the source ``table``.

    If no file limit is set, a ``bounded`` stream splits a backlog into batches limited to
    ``BYTES_PER_TASK`` per shuffle partition. A file is never split across batches. This suits
    stateful streams, whose partition count is fixed when they first start.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    # By default Spark ignores files over a week older than the newest, even if they just arrived.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    elif bounded:
        reader = reader.option(
            "maxBytesPerTrigger", BYTES_PER_TASK * get_shuffle_partitions(spark)
        )
    return reader.parquet(path)


def start(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[Draft, DataFrame], int],
    interval: str | None,
) -> StreamingQuery:
    """Start a stream where ``write_batch`` writes each batch to a draft and returns a row count.

    A batch's tables and its batch id are published in one release. Spark replays the last batch
    after a crash, and the id shows whether it was already committed. The checkpoint is stored in
    the warehouse so that it stays in sync with the tables.

    With an ``interval`` such as ``"1 minute"`` the stream runs until it is stopped; without one
    it processes all available data and terminates.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        last_published_id = draft.stream_batches.get(name, -1)
        if batch_id < last_published_id:
            raise RuntimeError(
                f"The checkpoint of {name} is older than the tables it has written"
            )
        if batch_id == last_published_id:
            # A replayed batch must still be evaluated so that the state store is updated.
            batch.write.format("noop").save(mode="append")
            return
        n_rows = write_batch(draft, batch)
        draft.stream_batches[name] = batch_id
        draft.publish()
        log.info("Batch %d of %s wrote %d rows", batch_id, name, n_rows)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", files.join(warehouse.root, "_streams", name))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(publish_batch)
    )
    spark = stream.sparkSession
    read_parallelism_settings = {
        "spark.sql.files.minPartitionNum": str(get_shuffle_partitions(spark))
    }
    # The query copies the session configuration when it starts.
    with default_settings(spark, _STATE_STORE_SETTINGS | read_parallelism_settings):
        return writer.start()


def start_upsert_stream(
    table: KeyedTable,
    stream: DataFrame,
    warehouse: Warehouse,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Aggregate each batch, merge it with existing rows by key, and upsert into ``table``."""

    def upsert_batch(draft: Draft, batch: DataFrame) -> int:
        updates = checkpoint(aggregate_batch(batch))
        return table.upsert(
            draft, merge(updates.unionByName(table.stored_for(draft, updates)))
        )

    return start(table.name, stream, warehouse, upsert_batch, interval)
