"""Preparing parsed extract rows for the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope import schemas
from citescope.functions.dates import month_of_year, parse_date
from citescope.operators.countries import normalize_country_code
from citescope.operators.projections import rename_columns


def prepare_extract(rows: DataFrame, iso: DataFrame, on_unknown: str = "null", strict_dates: bool = False) -> DataFrame:
    """Rename, parse and normalize extract rows as the reports expect them.

    ``title`` becomes ``journal_name`` and ``name_1`` becomes ``publisher``; ``date`` is
    read by the trimmed ISO rule (unreadable text gives null); ``month`` is its month
    number; ``country_code`` turns from alpha-2 into alpha-3 while ``country`` keeps the
    registry's text. A NaN score counts as missing. Extra leading columns such as
    ``line_id`` are kept.
    """
    renamed = rename_columns(rows, {"title": "journal_name", "name_1": "publisher"})
    s = F.col("score")
    typed = renamed.withColumns(
        {
            "date": parse_date(F.col("date"), strict=strict_dates),
            "score": F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(s),
        }
    ).withColumn("month", month_of_year(F.col("date")))
    normalized = normalize_country_code(typed, iso, "country_code", on_unknown)
    order = [c for c in schemas.PREPARED_COLUMNS if c in normalized.columns]
    extra = [c for c in normalized.columns if c not in order]
    return normalized.select(*extra, *order)
