"""Structured Streaming readers for landed feed files.

Files land in a folder as Parquet; each stream reads them with a declared schema,
oldest first, and keeps its progress (which files each batch covered) in its own
checkpoint folder, so a restarted stream resumes after the last committed batch.
A landing folder may be given as a pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citescope import schemas


def _stream(spark: SparkSession, schema, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def publication_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The publication feed as a stream of delivered records."""
    return _stream(spark, schemas.PUBLICATIONS, landing, max_files_per_trigger)


def extract_line_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Extract lines (line_id, file, line) as a stream."""
    return _stream(spark, schemas.EXTRACT_LINES, landing, max_files_per_trigger)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, name: str, mode: str = "append") -> None:
    """Process everything landed so far in micro-batches through ``handler(batch, epoch)``, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
