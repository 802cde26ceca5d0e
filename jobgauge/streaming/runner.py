"""Read file streams and write them to a folder of tables with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobgauge.schema import TABLE_SCHEMAS
from jobgauge.sources.scratch import short_lived_scratch
from jobgauge.sources.store import TableStore

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30

# State grows with the number of postings and never expires, so store it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Read Parquet files arriving at ``path`` as a ``jobs_raw`` or ``job_updates`` stream."""
    size_limit = {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    rate_limit = {"maxFilesPerTrigger": max_files} if max_files else size_limit
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**rate_limit)
        .parquet(path)
    )


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Trigger a batch every ``interval`` or, if it is unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs so a new query inherits them."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def publish_changes(
    stream_df: DataFrame,
    folder: str,
    apply_changes: Callable[[TableStore, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Merge each batch's new or updated rows into the tables in ``folder`` via ``apply_changes``.

    The tables are published together with the batch id, so a batch replayed after a restart
    isn't applied twice. ``apply_changes`` must read the rows exactly once.
    """
    spark = stream_df.sparkSession
    store = TableStore(spark, folder)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        if store.batch_id == batch_id:
            # Spark commits a batch's state only if its rows are consumed.
            changes.write.format("noop").mode("append").save()
            return
        if store.batch_id is not None and store.batch_id > batch_id:
            raise RuntimeError(f"The checkpoint in {folder} is older than its tables")
        with short_lived_scratch(spark):
            apply_changes(store, changes)
        store.publish(batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    with _state_store_defaults(spark):
        return start(writer, f"{folder}/_checkpoint", interval)
