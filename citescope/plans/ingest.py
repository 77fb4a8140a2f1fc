"""Loading extract lines into the prepared-extract and quarantine tables.

Lines are parsed once: the parse result is written as one table partitioned by the
kind of line, so well-formed rows and quarantined lines come out of the same pass
and every line lands in exactly one place (blank lines are dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citescope import schemas
from citescope.operators.prepare import prepare_extract
from citescope.sources.jsonl import typed_fields, classify_lines
from citescope.storage import write_table

PARSED = "parsed"
PARTITIONS = ["kind"]
PREPARED = "prepared_extract"
QUARANTINE = "quarantine"
QUARANTINE_KIND = "malformed"

# Layout of a parsed table; declared so that a table with no rows still reads.
PARSED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("file", T.StringType()), T.StructField("line", T.StringType())]
    + schemas.EXTRACT.fields
    + [T.StructField("kind", T.StringType())]
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (line_id, file, line) parsed, with ``kind`` = row or malformed; blank lines are left out."""
    tagged = classify_lines(lines).where(F.col("_kind") != "blank")
    is_row = F.col("_kind") == "row"
    return tagged.select(
        "line_id",
        "file",
        F.when(~is_row, F.col("line")).alias("line"),
        *[F.when(is_row, c).alias(f.name) for c, f in zip(typed_fields(F.col("_j")), schemas.EXTRACT.fields)],
        F.col("_kind").alias("kind"),
    )


def parsed_rows(spark: SparkSession, path: str) -> DataFrame:
    """The well-formed rows of a parsed table: line_id and the 21 extract columns."""
    return spark.read.schema(PARSED_SCHEMA).parquet(path).where(F.col("kind") == "row").select("line_id", *schemas.EXTRACT_COLUMNS)


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines of a parsed table, columns as stored."""
    return spark.read.schema(PARSED_SCHEMA).parquet(path).where(F.col("kind") == QUARANTINE_KIND).select("line_id", "file", "line")


def ingest_extract_lines(
    spark: SparkSession, lines: DataFrame, iso: DataFrame, out_dir: str, mode: str = "errorifexists", strict: bool = False
) -> dict[str, str]:
    """Parse, quarantine and prepare extract lines into tables under ``out_dir``.

    Returns the paths of the parsed table, the quarantine table (the malformed lines,
    copied out of the parsed table's small ``kind=malformed`` partition) and the
    prepared extract table. With ``strict``, an unreadable date or an unknown country fails the job.
    """
    parsed_path = f"{out_dir}/{PARSED}"
    quarantine_path = f"{out_dir}/{QUARANTINE}"
    prepared_path = f"{out_dir}/{PREPARED}"
    write_table(parse_lines(lines), parsed_path, mode, PARTITIONS)
    write_table(quarantined(spark, parsed_path), quarantine_path, mode)
    write_table(prepare_extract(parsed_rows(spark, parsed_path), iso, "error" if strict else "null", strict), prepared_path, mode)
    return {"parsed": parsed_path, "quarantine": quarantine_path, "prepared": prepared_path}
