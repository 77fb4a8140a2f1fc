"""Ingest landed extract files exactly once, and keep the dashboard reports current.

Each micro-batch writes its parsed lines, malformed lines and prepared rows as parts named
after its batch id. A replayed batch skips the parts that are complete and writes the others
anew, and readers see complete parts only: no line is lost and none is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope import schemas
from citescope.operators.prepare import prepare_extract
from citescope.plans.ingest import PARTITIONS, parse_lines, parsed_rows, quarantined
from citescope.plans.refresh import dashboard_reports, write_reports
from citescope.storage import complete_parts, fresh_dir, read_parts, read_table, write_part
from citescope.streaming.feeds import extract_line_stream, run_until_caught_up


def run_export_ingest(
    spark: SparkSession, landing: str, iso: DataFrame, out_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Parse, quarantine and prepare every landed, not yet processed extract file."""
    stream = extract_line_stream(spark, landing, max_files_per_trigger)

    def ingest(batch: DataFrame, epoch: int) -> None:
        parsed = write_part(parse_lines(batch), f"{out_dir}/parsed", str(epoch), PARTITIONS)
        write_part(quarantined(spark, parsed), f"{out_dir}/quarantine", str(epoch))
        write_part(prepare_extract(parsed_rows(spark, parsed), iso), f"{out_dir}/prepared_extract", str(epoch))

    run_until_caught_up(stream, ingest, checkpoint, "export_ingest")


def _all_batches(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(*complete_parts(spark, root).values())


def prepared_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All prepared rows ingested so far, in the prepared-extract column order."""
    return _all_batches(spark, f"{out_dir}/prepared_extract").select(*schemas.PREPARED_COLUMNS)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All quarantined lines ingested so far."""
    return read_parts(spark, list(complete_parts(spark, f"{out_dir}/quarantine").values()), schemas.EXTRACT_LINES)


def refresh_reports_incrementally(
    spark: SparkSession, landing: str, iso: DataFrame, out_dir: str, checkpoint: str,
    metric: str = "publications", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the files that arrived since the last run, then write the seven reports afresh.

    Returns one row per table (``prepared_extract`` and each report) with its row count. The
    reports of a run count as current (see :func:`current_report`) once all of them are written.
    """
    builders = dashboard_reports(metric)
    run_export_ingest(spark, landing, iso, out_dir, checkpoint, max_files_per_trigger)
    runs = f"{out_dir}/report_runs"
    number = 1 + max(map(int, complete_parts(spark, runs)), default=-1)
    folder = fresh_dir(spark, "reports")
    written = write_reports(spark, prepared_table(spark, out_dir), "prepared_extract", builders, folder)
    write_part(written.withColumn("folder", F.lit(folder)), runs, str(number))
    return written


def current_report(spark: SparkSession, out_dir: str, report: str) -> DataFrame:
    """One report table as the last complete run wrote it."""
    runs = complete_parts(spark, f"{out_dir}/report_runs")
    folder = read_table(spark, runs[str(max(map(int, runs)))]).first()["folder"]
    return read_table(spark, f"{folder}/{report}")
