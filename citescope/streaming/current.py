"""Keep the current-publications table up to date from the feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citescope.plans.current_table import merge_into_current, read_current
from citescope.streaming.feeds import publication_stream, run_until_caught_up


def run_current_publications(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge every landed, not yet processed feed file into the current table, then return the table.

    A row replaces the stored one only with a later ``ingested_at``. Each micro-batch is one
    merge named after its batch id, so a replayed batch changes nothing twice.
    """
    stream = publication_stream(spark, landing, max_files_per_trigger)

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_into_current(spark, batch, table, str(epoch))

    run_until_caught_up(stream, merge, checkpoint, "current_publications")
    return read_current(spark, table)
