"""JSON-lines extract files: tolerant parsing, quarantine of malformed lines, and export.

Extract files are written by hand-run exports, so lines arrive padded, blank,
truncated, with numbers written as quoted text and with keys missing. Parsing stays
on the JVM: ``from_json`` reads every numeric field as text so that ``12`` and
``"12"`` both survive, and a wrapped structure check rejects trailing text, which
``from_json`` alone would ignore.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citescope import schemas

_CORRUPT = "_corrupt_record"

# Parse schema: every field as text (converted afterwards), so a field of an unexpected type costs only itself.
_PARSE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in schemas.EXTRACT.fields]
    + [T.StructField(_CORRUPT, T.StringType())]
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Spark's own JSON writer puts these in quotes.
_SPECIAL_REALS = ("NaN", "Infinity", "-Infinity")


def is_blank(line: Column) -> Column:
    """Null, empty or white-space-only line text."""
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))


def is_single_object(line: Column) -> Column:
    """True when the text, ignoring surrounding white space, is exactly one JSON object.

    The text must open with ``{``, and wrapped as ``[text,0]`` it must be an array of
    exactly two elements: trailing text that starts with ``]`` closes the array early
    and a second value adds an element. As text that closes the array may be followed by
    anything, the line must also fit as a value between two keys of an object. The strict
    ``from_json`` parse then rejects what the lenient structure check lets through,
    such as single-quoted strings.
    """
    wrapped = F.concat(F.lit("["), line, F.lit(",0]"))
    keyed = F.concat(F.lit('{"a":'), line, F.lit(',"b":0}'))
    one = (F.json_array_length(wrapped) == 2) & (F.size(F.json_object_keys(keyed)) == 2)
    return F.coalesce(line.rlike(r"^\s*\{") & one, F.lit(False))


def _parsed(line: Column) -> Column:
    return F.from_json(line, _PARSE_SCHEMA, _JSON_OPTIONS)


def typed_fields(parsed: Column) -> list[Column]:
    out = []
    for f in schemas.EXTRACT.fields:
        v = parsed.getField(f.name)
        if f.name in schemas.INTEGER_COLUMNS:
            whole = F.trim(v).try_cast("decimal(38,18)")
            v = F.when(v.rlike(_NUMBER_TEXT) & (whole == F.floor(whole)), whole.try_cast("bigint"))
        elif f.name in schemas.REAL_COLUMNS:
            v = F.when(v.rlike(_NUMBER_TEXT) | v.isin(*_SPECIAL_REALS), v.try_cast("double"))
        elif isinstance(f.dataType, T.ArrayType):
            v = F.from_json(v, f.dataType)
        out.append(v.alias(f.name))
    return out


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tag each line with ``_kind`` (blank, row or malformed) and its parse result ``_j``."""
    line = F.col(line_col)
    kind = (
        F.when(is_blank(line), F.lit("blank"))
        .when(is_single_object(line) & _parsed(line).getField(_CORRUPT).isNull(), F.lit("row"))
        .otherwise(F.lit("malformed"))
    )
    return lines.withColumn("_kind", kind).withColumn("_j", _parsed(line))


def parse_extract_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Rows of the well-formed lines, with the extract schema.

    One row per line whose trimmed text is one JSON object; blank and malformed lines
    give no row and repeated lines give repeated rows. ``year``, ``times_cited`` and
    ``recent_citations`` become bigint and ``score``, ``latitude``, ``longitude`` double,
    from JSON numbers or quoted numeric text; other text gives null. The ``keep``
    columns of ``lines`` (the line id) lead the output.
    """
    tagged = classify_lines(lines, line_col).where(F.col("_kind") == "row")
    return tagged.select(*[F.col(k) for k in keep], *typed_fields(F.col("_j")))


def quarantine_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The non-blank lines that are not exactly one JSON object, columns as stored."""
    tagged = classify_lines(lines, line_col).where(F.col("_kind") == "malformed")
    return tagged.drop("_j", "_kind")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of JSON-lines files, with the file each came from."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def scan_extract_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines extract files into the 21 extract columns, tolerating quoted numbers."""
    return parse_extract_lines(read_text_lines(spark, path), keep=())


def sink_extract_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the extract as JSON-lines files; an existing folder fails unless ``mode`` says otherwise.

    Nulls are written as JSON null so that every object carries every key.
    """
    df.select(*schemas.EXTRACT_COLUMNS).write.mode(mode).option("ignoreNullFields", "false").json(path)
