"""Extract files saved as CSV with a header row.

CSV has no arrays, so the array columns travel as JSON array text. Null is an empty
field and empty text a quoted empty value, so the two stay apart on the way back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citescope import schemas

#: About 128 MB of extract rows.
ROWS_PER_FILE = 200_000
_ARRAYS = ("concept", "research_orgs")

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def scan_extract_csv(spark: SparkSession, path: str, leading: tuple[str, ...] = ()) -> DataFrame:
    """Read CSV extract files with a header row back into the extract types.

    Every field is read as text, then numbers are cast and the array columns are parsed
    from their JSON text. ``leading`` names extra bigint columns written before the
    extract columns (such as a line id).
    """
    columns = list(leading) + schemas.EXTRACT_COLUMNS
    # A null marker that never occurs keeps a quoted empty value as empty text; empty fields read as null.
    raw = spark.read.options(**CSV_OPTIONS).option("nullValue", "\u0000").schema(_text_schema(columns)).csv(path)
    out = [F.col(c).try_cast("bigint").alias(c) for c in leading]
    for f in schemas.EXTRACT.fields:
        c = F.col(f.name)
        if f.name in _ARRAYS:
            c = F.from_json(c, T.ArrayType(T.StringType()))
        elif f.dataType != T.StringType():
            c = c.try_cast(f.dataType.simpleString())
        out.append(c.alias(f.name))
    return raw.select(*out)


def sink_extract_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write extract rows as CSV with a header; arrays become JSON array text.

    Fields may hold line breaks, so a reader cannot split a file: its size is what one task has to read.
    """
    cols = [F.to_json(F.col(c)).alias(c) if c in _ARRAYS else F.col(c) for c in df.columns]
    df.select(*cols).write.mode(mode).options(**CSV_OPTIONS).option("emptyValue", '""').option("maxRecordsPerFile", rows_per_file).csv(path)
