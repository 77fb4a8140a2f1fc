"""How complete recent months are: publications still to come, estimated from earlier months' delays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions.dates import month_label
from citescope.operators.deliveries import first_deliveries, months_of


def _growth(known: DataFrame, last: int) -> DataFrame:
    """Growth of a month's publications from delay to delay: (delay, growth).

    Growth from delay k to k+1 is taken over the months that were old enough for k+1 at the cutoff.
    """
    delays = known.groupBy("month").agg(F.map_from_entries(F.collect_list(F.struct("delay", "publications"))).alias("by_delay"))
    upto = delays.select("month", "by_delay", F.explode(F.expr(f"sequence(0, {last} - month)")).alias("delay"))
    arrived = F.coalesce(F.try_element_at("by_delay", F.col("delay")), F.lit(0))
    running = F.sum(arrived).over(Window.partitionBy("month").orderBy("delay"))
    steps = upto.select("month", "delay", running.alias("n")).withColumn(
        "next", F.lead("n").over(Window.partitionBy("month").orderBy("delay"))
    )
    ratio = F.coalesce(F.try_divide(F.sum("next"), F.sum("n")), F.lit(1.0))
    return steps.where("next is not null").groupBy("delay").agg(ratio.alias("growth"))


def expected_final_months(pubs: DataFrame, cutoff: datetime) -> DataFrame:
    """Publications of each month known at ``cutoff``, expected in the end, and arrived by now.

    ``cutoff`` is the start of a month with its time zone. A publication counts once, in the month of its date,
    by its first delivery; one whose date names no month is left out, as is a month without known publications. How much
    later deliveries add is learned from what had arrived by the cutoff alone: for every delay in months,
    earlier months tell by which factor a month still grows, and the factors of the delays ahead multiply.

    Everything after the first count has a row per month of publication and arrival.
    """
    last = cutoff.year * 12 + cutoff.month - 1
    first = first_deliveries(pubs).where("dated is not null")
    before = F.col("ingested_at") < F.lit(cutoff)
    delay = F.greatest(months_of(F.col("arrived")) - months_of(F.col("dated")), F.lit(0))
    counts = first.groupBy("dated", delay.alias("delay"), before.alias("known")).agg(F.count("*").alias("publications"))
    counts = counts.withColumn("month", months_of(F.col("dated")))
    known = counts.where(F.col("known") & (F.col("month") <= last)).select("month", "delay", "publications")

    months = counts.groupBy("dated", "month").agg(
        F.sum(F.when(F.col("known"), F.col("publications"))).alias("publications"), F.sum("publications").alias("arrived")
    ).where((F.col("month") <= last) & F.col("publications").isNotNull())
    ahead = F.col("delay") >= last - F.col("month")
    # Few factors, one per delay; a month without any ahead is final.
    grown = months.join(F.broadcast(_growth(known, last)), ahead, "left")
    total = F.aggregate(F.array_sort(F.collect_list("growth")), F.lit(1.0), lambda product, g: product * g)
    return grown.groupBy("dated", "publications", "arrived").agg(total.alias("factor")).select(
        month_label("dated").alias("month"), "publications", (F.col("publications") * F.col("factor")).alias("expected"), "arrived"
    )
