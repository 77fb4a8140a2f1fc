"""Readers for the source tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citescope import schemas


def scan_publications(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The raw publication feed: one row per delivered record, nested fields intact."""
    return spark.read.schema(schemas.PUBLICATIONS).format(format).load(path)


def scan_organizations(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The organization registry, one row per id with a nested address."""
    return spark.read.schema(schemas.ORGANIZATIONS).format(format).load(path)


def scan_organization_history(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Dated versions of the registry, one row per organization id and first day."""
    return spark.read.schema(schemas.ORGANIZATION_HISTORY).format(format).load(path)


def scan_country_codes(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The ISO 3166-1 lookup: alpha-2 code, alpha-3 code and English short name."""
    return spark.read.schema(schemas.COUNTRY_CODES).format(format).load(path)


def scan_extract_lines(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Stored extract lines: ``line_id``, the extract ``file`` and the raw ``line`` text."""
    return spark.read.schema(schemas.EXTRACT_LINES).format(format).load(path)
