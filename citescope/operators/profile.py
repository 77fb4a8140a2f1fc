"""Data checks over a table: null counts per column and numeric summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.operators.ordering import running_total

QUANTILES = (0.25, 0.5, 0.75)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column with the number of rows where it is null, in one aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column", "nulls").select("column", F.col("nulls").cast("bigint"))


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) rows of the non-null values of the numeric columns, as doubles."""
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot([], list(columns), "column", "value").where(F.col("value").isNotNull())


def _finish(df_columns: Sequence[str], stats: DataFrame, spark) -> DataFrame:
    names = spark.createDataFrame([(c, i) for i, c in enumerate(df_columns)], "column string, _i int")
    joined = F.broadcast(names).join(stats, "column", "left")
    return joined.orderBy("_i").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def describe_numeric_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample std, min, approximate quartiles and max per numeric column.

    Quartiles come from ``percentile_approx`` sketches, which merge map-side and keep a
    bounded summary per column, so no task holds a column's values.
    """
    stats = _long_values(df, columns).groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", list(QUANTILES), accuracy).alias("_q"),
    )
    quartiles = {n: F.col("_q")[i] for i, n in enumerate(("p25", "p50", "p75"))}
    return _finish(columns, stats.withColumns(quartiles), df.sparkSession)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column.

    A quartile is the linear interpolation between the sorted values at ranks
    floor(q(n-1)) and ceil(q(n-1)). The values are first counted per distinct value,
    then a distributed running total over (column, value) gives each distinct value
    its rank range, and only the values covering the wanted ranks are kept. No task
    ever holds a whole column.
    """
    distinct = _long_values(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_total(distinct, [F.col("column"), F.col("value")], F.col("_c"), "_cum")
    # The running total is a stored table of value counts, so the moments come from it without another read.
    means = ranked.groupBy("column").agg(
        F.sum("_c").alias("count"), (F.sum(F.col("value") * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    off = F.col("value") - F.col("mean")
    stats = ranked.join(F.broadcast(means), "column").groupBy("column", "count", "mean", "min", "max").agg(
        F.when(F.col("count") > 1, F.sqrt(F.sum(F.col("_c") * off * off) / F.nullif(F.col("count") - 1, F.lit(0)))).alias("std")
    )
    # Per column: the running total where the column starts, and its count.
    col_start = (
        ranked.groupBy("column").agg(F.sum("_c").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(
            Window.orderBy("column").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    targets = col_start.select(
        "column", "_start", "_n", F.explode(F.array(*[F.lit(q) for q in QUANTILES])).alias("_q")
    ).withColumn("_pos", F.col("_q") * (F.col("_n") - 1))
    targets = targets.withColumns({"_lo": F.floor("_pos"), "_hi": F.ceil("_pos")})
    # One row per (column, quantile, end), end being the lower or upper rank.
    ends = targets.select(
        "column", "_start", "_q", "_pos",
        F.explode(F.array(
            F.struct(F.lit("lo").alias("end"), F.col("_lo").alias("rank")),
            F.struct(F.lit("hi").alias("end"), F.col("_hi").alias("rank")),
        )).alias("_e"),
    ).select("column", "_start", "_q", "_pos", "_e.end", "_e.rank")
    # At most 2 x 3 rows per numeric column: a bounded broadcast.
    hit = ranked.join(F.broadcast(ends), "column").where(
        (F.col("_cum") - F.col("_start") - F.col("_c") <= F.col("rank"))
        & (F.col("rank") < F.col("_cum") - F.col("_start"))
    )
    picked = hit.groupBy("column", "_q", "_pos").agg(
        F.first(F.when(F.col("end") == "lo", F.col("value")), ignorenulls=True).alias("_vlo"),
        F.first(F.when(F.col("end") == "hi", F.col("value")), ignorenulls=True).alias("_vhi"),
    )
    interp = picked.select(
        "column", "_q",
        (F.col("_vlo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_vhi") - F.col("_vlo"))).alias("_v"),
    )
    quartiles = interp.groupBy("column").agg(
        *[F.max(F.when(F.col("_q") == q, F.col("_v"))).alias(n) for q, n in zip(QUANTILES, ("p25", "p50", "p75"))]
    )
    return _finish(columns, stats.join(quartiles, "column", "left"), df.sparkSession)
