"""Parquet streaming sources and a writer that applies each micro-batch to tables exactly once.

Recounts and redeliveries can arrive arbitrarily late and must still be handled, so these streams
have no watermark. State grows with the number of keys; on a cluster, use the RocksDB state store.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.sources import files
from shelfcast.sources.versioned import VersionedTable
from shelfcast.sources.workspace import Workspace

REPLAY_BATCHES = 3
MAX_BATCH_BYTES = 2**30


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``. Each micro-batch reads as many files as
    fit in ``batch_bytes``, and at least one."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def replay_as_stream(
    path: str, schema: StructType, workspace: Workspace, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in at least ``batches`` micro-batches to backfill downstream tables.

    The stream reads from one workspace directory, regardless of the table's layout. Each call
    copies in the files added since the previous call, split so that they span several batches.
    """
    spark = workspace.spark
    landing_dir = workspace.path("feed")
    new_files = files.listing(spark, path)
    if files.glob_paths(spark, landing_dir, "*"):
        copied_files = spark.read.schema(new_files.schema).parquet(
            f"{landing_dir}/*/files"
        )
        new_files = new_files.join(
            copied_files.hint("shuffle_hash"), new_files.columns, "left_anti"
        )
    paths = [file.path for file in new_files.collect()]

    def copy_new_files(folder: str) -> None:
        df = spark.read.schema(schema).parquet(*paths)
        writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches))
        writer.parquet(f"{folder}/rows")
        new_files.write.parquet(f"{folder}/files")

    if paths:
        workspace.stage(f"feed/{uuid4().hex}", copy_new_files)
    (total_bytes,) = (
        files.listing(spark, f"{landing_dir}/*/rows").groupBy().sum("length").first()
    )
    return read_parquet_stream(
        spark,
        f"{landing_dir}/*/rows",
        schema,
        min(math.ceil(total_bytes / batches), MAX_BATCH_BYTES),
    )


@dataclass(frozen=True)
class StreamingTableWriter:
    """Updates ``table`` by calling ``apply(batch, version)`` for each micro-batch of ``updates``.

    ``apply`` writes to its tables under that version, which makes the writes idempotent. Version 0
    is reserved for their initial contents. Batches of a ``stateful`` stream are cached so that
    its state is updated only once per batch.
    """

    updates: DataFrame
    apply: Callable[[DataFrame, int], object]
    table: VersionedTable
    stateful: bool = True

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        return (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}_checkpoint")
            .foreachBatch(self._apply_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all currently available input and return a snapshot of the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.stateful:
            self.apply(batch, batch_id + 1)
            return
        # A batch's output ordering can reference columns of the streaming plan, and Spark 4.1 then
        # fails to cache it. Coalescing to the same number of partitions clears that ordering.
        batch = batch.coalesce(batch.rdd.getNumPartitions()).persist()
        try:
            # Materialize the whole batch to commit the streaming state, even when a replay skips
            # all of its writes.
            batch.count()
            self.apply(batch, batch_id + 1)
        finally:
            batch.unpersist()
