"""Global ordering helpers: running totals and row positions without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task. Here
the rows are range-partitioned on the order instead; each range partition computes
its own running total, a table with one row per partition (bounded by the partition
count) gives each partition its offset, and a broadcast join adds it. The staged rows
are checkpointed so that partition assignment cannot change between the two uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.storage import checkpoint_root


def running_total(df: DataFrame, order: Sequence[Column], weight: Column, output: str) -> DataFrame:
    """Add ``output`` = sum of ``weight`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order (no ties) for the result to be well defined.
    """
    checkpoint_root(df.sparkSession)
    staged = (
        df.withColumn("_w", weight)
        .repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
    )
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_local", F.sum("_w").over(local)).checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        staged.groupBy("_part")
        .agg(F.sum("_w").alias("_t"))
        .select("_part", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    )
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn(output, F.col("_off") + F.col("_local"))
        .drop("_w", "_part", "_local", "_off")
    )


# monotonically_increasing_id keeps the row number within a partition in its low 33 bits.
_ROW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], output: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (a total order) as an int column ``output``, leading the columns.

    After range partitioning and a sort within each partition, a row's number within
    its partition is the low part of ``monotonically_increasing_id``, so no second
    shuffle is needed; the partition offsets come from one row per partition.
    """
    cols = df.columns
    checkpoint_root(df.sparkSession)
    staged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    staged = staged.withColumns({
        "_part": F.shiftright("_id", _ROW_BITS),
        "_local": F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + F.lit(1),
    })
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded broadcast.
    offsets = (
        staged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_t"))
        .select("_part", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    )
    ranked = staged.join(F.broadcast(offsets), "_part")
    return ranked.select((F.col("_off") + F.col("_local")).cast("int").alias(output), *cols)


def top_rows(df: DataFrame, order: Sequence[Column], n: int, output: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position; a top-k, so only n rows reach one task."""
    cols = df.columns
    head = df.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one partition is bounded.
    numbered = head.withColumn(output, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(F.col(output).cast("int").alias(output), *cols)
