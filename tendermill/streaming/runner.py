"""Run streaming queries that commit each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.session import default_settings
from tendermill.storage.store import WriteTransaction, Store

# State grows with the feed, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    name: str,
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[WriteTransaction, DataFrame], object],
    every: str | None = None,
    after_commit: Callable[[], object] = lambda: None,
) -> None:
    """Pass each micro-batch's new or updated rows to `apply_batch`, and commit its writes.

    The stream processes all available data and stops, unless `every` sets a trigger interval such as "5 minutes".
    The checkpoint is kept in the store. Each batch ID is committed together with its changes, so a batch that Spark
    replays after a restart is detected and skipped. `after_commit` runs after each batch is committed.
    """
    checkpoint = store.root / "checkpoints" / name
    if store.has_applied({name: 0}) and not checkpoint.names("offsets"):
        # Spark would restart batch IDs at 0, and new batches would be skipped as replays.
        raise RuntimeError(
            f"The store has batches of stream {name}, but its checkpoint {checkpoint} is gone."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_applied({name: batch_id}):
            # Consume the replayed batch anyway so that Spark's state store advances.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.update({name: batch_id}) as txn:
            apply_batch(txn, batch_df)
        after_commit()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
    )
    with default_settings(store.spark, STATE_SETTINGS):
        query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if not store.has_applied({name: 0}):
        # No data has arrived yet. Apply an empty batch so readers find empty tables instead of missing ones.
        with store.update() as txn:
            apply_batch(txn, store.spark.createDataFrame([], stream_df.schema))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a message stream by `update_id`.

    Spark's streaming deduplication has no map-side step. To avoid skew, first deduplicate per input partition,
    so that even a heavily redelivered message reaches its final task at most once per input partition.
    """
    partially_deduped_df = messages.withColumn(
        "_reader", F.spark_partition_id()
    ).dropDuplicates(["update_id", "_reader"])
    return partially_deduped_df.drop("_reader").dropDuplicates(["update_id"])
