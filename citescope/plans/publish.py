"""Publish the prepared extract all or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope import schemas
from citescope.functions.dates import parse_date
from citescope.operators.prepare import prepare_extract
from citescope.plans.ingest import PARTITIONS, parse_lines, parsed_rows, quarantined
from citescope.storage import complete_parts, read_table, write_part, write_table


def failing_fields(rows: DataFrame, iso: DataFrame) -> DataFrame:
    """(line_id, field, value) of every unreadable date and every missing or unknown country code."""
    codes = F.broadcast(iso.select(F.col("alpha2").alias("_known")))
    bad_date = F.col("date").isNotNull() & parse_date("date").isNull()
    checks = F.array(
        F.struct(F.lit("date").alias("field"), F.col("date").alias("value"), bad_date.alias("fails")),
        F.struct(F.lit("country_code").alias("field"), F.col("country_code").alias("value"), F.col("_known").isNull().alias("fails")),
    )
    checked = rows.join(codes, F.col("country_code") == F.col("_known"), "left").select("line_id", F.inline(checks))
    return checked.where("fails").drop("fails")


def publish_strict_extract(spark: SparkSession, lines: DataFrame, iso: DataFrame, out_dir: str, published: str) -> DataFrame:
    """Publish the prepared extract to ``published`` if every date and country is readable; return the failures.

    Parsed lines, the quarantine of malformed ones and the failures are written under ``out_dir``. With any
    failure nothing is published, and :func:`published_extract` keeps giving the earlier extract.
    """
    parsed = f"{out_dir}/parsed"
    write_table(parse_lines(lines), parsed, partition_by=PARTITIONS)
    write_table(quarantined(spark, parsed), f"{out_dir}/quarantine")
    rows = parsed_rows(spark, parsed)
    write_table(failing_fields(rows, iso), f"{out_dir}/failures")
    failures = read_table(spark, f"{out_dir}/failures")
    if failures.isEmpty():
        number = 1 + max(map(int, complete_parts(spark, published)), default=-1)
        write_part(prepare_extract(rows, iso), published, str(number))
    return failures


def published_extract(spark: SparkSession, published: str) -> DataFrame:
    """The extract published last."""
    parts = complete_parts(spark, published)
    return read_table(spark, parts[str(max(map(int, parts)))]).select(*schemas.PREPARED_COLUMNS)
