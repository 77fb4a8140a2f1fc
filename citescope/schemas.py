"""Declared schemas of the source tables and of the pair extract.

Declaring schemas instead of inferring them saves an inference pass over the
data and pins the column types the reports rely on.
"""

from pyspark.sql import types as T

PUBLICATIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StructType([T.StructField("preferred", T.StringType())])),
    T.StructField("year", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("journal", T.StructType([T.StructField("title", T.StringType())])),
    T.StructField("publisher", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("type", T.StringType()),
    T.StructField("concepts", T.ArrayType(T.StructType([T.StructField("concept", T.StringType())]))),
    T.StructField("research_orgs", T.ArrayType(T.StringType())),
    T.StructField("metrics", T.StructType([
        T.StructField("times_cited", T.LongType()),
        T.StructField("recent_citations", T.LongType()),
    ])),
    T.StructField("altmetrics", T.StructType([T.StructField("score", T.DoubleType())])),
    T.StructField("ingested_at", T.TimestampType()),
])

ADDRESS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("state_code", T.StringType()),
])

ORGANIZATIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", ADDRESS),
])

ORGANIZATION_HISTORY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", ADDRESS),
])

COUNTRY_CODES = T.StructType([
    T.StructField("alpha2", T.StringType()),
    T.StructField("alpha3", T.StringType()),
    T.StructField("country_name", T.StringType()),
])

EXTRACT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

# The 21 extract columns, in order: one row per (publication, organization id).
EXTRACT = T.StructType([
    T.StructField("pubid", T.StringType()),
    T.StructField("preferred", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("name_1", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("concept", T.ArrayType(T.StringType())),
    T.StructField("research_orgs", T.ArrayType(T.StringType())),
    T.StructField("times_cited", T.LongType()),
    T.StructField("recent_citations", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("org_id", T.StringType()),
])

EXTRACT_COLUMNS = [f.name for f in EXTRACT.fields]
INTEGER_COLUMNS = ["year", "times_cited", "recent_citations"]
REAL_COLUMNS = ["score", "latitude", "longitude"]

# Column order of the prepared extract (the input of every dashboard report).
PREPARED_COLUMNS = [
    "line_id", "pubid", "preferred", "year", "date", "journal_name", "name", "publisher", "type",
    "concept", "research_orgs", "times_cited", "recent_citations", "score", "country", "state",
    "city", "latitude", "longitude", "country_code", "state_code", "org_id", "month",
]

# Numeric columns of the prepared extract, summarised by the profile jobs.
NUMERIC_PREPARED_COLUMNS = ["year", "times_cited", "recent_citations", "score", "latitude", "longitude", "month"]
