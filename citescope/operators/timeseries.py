"""Daily and monthly publication series over pair rows with a ``date`` column.

The series tables hold one row per day or month, so they are bounded by the calendar
whatever the corpus size; the single-partition windows below only ever see them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions.dates import month_label


def daily_counts(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Pairs with a non-null pubid per non-null date; days without rows are absent.

    With ``weight``, each row stands for that many pairs (a publication row weighted
    by the length of its organization array counts its pairs without unnesting them).
    """
    counted = F.count("pubid") if weight is None else F.sum(weight)
    return (
        df.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(counted.cast("bigint").alias("publications"))
    )


def cumulative_counts(daily: DataFrame) -> DataFrame:
    """Running total of the daily counts in date order."""
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("date", F.sum("publications").over(w).cast("bigint").alias("cumulative_publications"))


def monthly_counts(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Rows per calendar month (pubid null or not), zero for empty months between the first and last.

    With ``weight``, each row stands for that many pairs.
    """
    w = F.lit(1) if weight is None else weight
    dated = df.where(F.col("date").isNotNull()).select(F.trunc("date", "MM").alias("month_start"), w.alias("_w"))
    return fill_months(dated.groupBy("month_start").agg(F.sum("_w").cast("bigint").alias("publications")))


def fill_months(counts: DataFrame) -> DataFrame:
    """Monthly counts with the months missing between the first and the last as zero.

    The counts, one per calendar month, are gathered into one map, so their input is read once.
    """
    months = F.map_from_entries(F.collect_list(F.struct("month_start", "publications"))).alias("_by_month")
    span = F.sequence(F.array_min(F.map_keys("_by_month")), F.array_max(F.map_keys("_by_month")), F.expr("INTERVAL 1 MONTH"))
    return counts.agg(months).select(F.explode(span).alias("month_start"), "_by_month").select(
        "month_start", F.coalesce(F.try_element_at("_by_month", "month_start"), F.lit(0)).cast("bigint").alias("publications")
    )


def with_monthly_median(monthly: DataFrame) -> DataFrame:
    """Attach the exact median of the monthly counts, zero months included, to every month."""
    everything = Window.partitionBy(F.lit(0))
    return monthly.withColumn(
        "median_publications", F.median("publications").over(everything).cast("double")
    )


def monthly_publications(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """``month`` as YYYY-MM, ``publications`` with zero months, and the median month on every row."""
    series = with_monthly_median(monthly_counts(df, weight))
    return series.select(
        month_label("month_start").alias("month"), "publications", "median_publications"
    )


def cumulative_publications(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Running total of pairs with a non-null pubid by date."""
    return cumulative_counts(daily_counts(df, weight))
