"""Build exactly-once table sinks and run streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fareloom.runtime import cached, scratch_scope, session_settings
from fareloom.sources.tables import Table

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition of a stream-stream join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

BatchTransform = Callable[[DataFrame], DataFrame]


def write_to(
    stream_df: DataFrame, table: Table, job_name: str, mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that appends each micro-batch to a table. With `update` mode and a `KeyedTable`, it upserts."""
    return build_multi_table_writer(stream_df, {table: lambda df: df}, job_name, mode)


def build_multi_table_writer(
    stream_df: DataFrame,
    outputs: Mapping[Table, BatchTransform],
    job_name: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that applies each table's transform to every micro-batch and appends the result to that table.

    Batches are identified by job name and batch ID, so replays after a restart are idempotent. The checkpoint is
    stored in the first table's folder to keep the batch IDs in sync with the table.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession), (
            cached(batch_df) if len(outputs) > 1 else nullcontext()
        ):
            appended = [
                table.append(transform(batch_df), f"{job_name}-{batch_id}")
                for table, transform in outputs.items()
            ]
        if not any(appended):
            # Spark commits a batch's state only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    checkpoint = next(iter(outputs)).folder / "_checkpoints" / job_name
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint.path)
        .foreachBatch(write_batch)
    )


def run_streams(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    every: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run writers until all available data is processed, or indefinitely at an interval such as `every="1 minute"`.

    If one query fails, all are stopped. `state_partitions` defaults to the session's shuffle partitions and cannot
    change after a query's first run.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    active_queries = []
    try:
        with session_settings(spark, STATE_STORE_CONF | partition_conf):
            for writer in writers:
                active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
