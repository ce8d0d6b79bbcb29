"""Streaming sources and the run loop shared by the streaming jobs.

An export arrives as Parquet files of ``(line_no, ingested_at, doc)`` in a
landing folder; the file source picks up new files in arrival order and records
which it has read in the query's checkpoint, so a restarted query resumes after
the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from receiptlens.sources.exports import DOC_SCHEMA


def export_stream(
    spark: SparkSession, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read export files in ``folder`` (optionally only names matching ``file_pattern``) as a stream."""
    reader = spark.readStream.schema(DOC_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query until it has consumed everything available now, then stop.

    Progress is committed to ``checkpoint`` after every batch; running the same
    writer again with the same checkpoint resumes where it stopped.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def versioned_batches(path: str, mode: str = "overwrite") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each batch to ``path/batch_id=N``.

    Rewriting a replayed batch overwrites its own folder, so the sink is
    idempotent and the table is exactly-once together with the checkpoint.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode(mode).parquet(f"{path}/batch_id={batch_id}")
    return write
