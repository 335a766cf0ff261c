"""Idempotent landing of micro-batches.

Each micro-batch is written to ``{table}/batch_id={id}`` with overwrite, so a
batch that is replayed after a failure or restart rewrites the same folder
and adds nothing.  Readers deduplicate across batches by the table's key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch_id={int(batch_id)}"


def land_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write one micro-batch to its own folder, replacing a replayed copy."""
    batch.write.mode("overwrite").parquet(batch_folder(table_dir, batch_id))


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                  checkpoint_dir: str, name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Process everything that has arrived, then stop.

    The checkpoint records which files were taken in which batch, so the
    next run resumes after them; a restart replays at most the last
    uncommitted batch, which ``land_batch`` makes harmless."""
    writer = (stream.writeStream.foreachBatch(on_batch).outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_landed(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """All landed batches with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_dir)
