"""Months in which a concept was named far more often than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions.dates import month_label, names_month, parse_date
from citescope.operators.timeseries import fill_months


def _cheapest_states(months: Column, rise: Column) -> Column:
    """For each month 1 if it belongs to a burst in the cheapest sequence, else 0.

    A fold over the months keeps, for either state, the cheapest way to end in it: its cost, number of bursting months
    and states so far. Comparing them in that order prefers fewer bursting months among equal costs.
    """
    def way(cost: Column, bursting: Column, states: Column) -> Column:
        return F.struct(cost.alias("cost"), bursting.alias("bursting"), states.alias("states"))

    def month_in(before: Column, cost: Column, state: int) -> Column:
        return way(before["cost"] + cost, before["bursting"] + state, F.concat(before["states"], F.array(F.lit(state))))

    def step(ways: Column, month: Column) -> Column:
        calm, burst = ways["calm"], ways["burst"]
        risen = way(calm["cost"] + rise, calm["bursting"], calm["states"])
        return F.struct(
            month_in(F.least(calm, burst), month["calm"], 0).alias("calm"), month_in(F.least(risen, burst), month["burst"], 1).alias("burst")
        )

    none = F.array().cast("array<int>")
    start = F.struct(way(F.lit(0.0), F.lit(0), none).alias("calm"), way(F.lit(float("inf")), F.lit(0), none).alias("burst"))
    return F.aggregate(months, start, step, lambda ways: F.least(ways["calm"], ways["burst"])["states"])


def concept_bursts(current: DataFrame) -> DataFrame:
    """Bursts of every concept: (concept, first_month, last_month, publications, strength).

    In a calm month a concept is named at its overall rate, in a burst at twice that rate, and starting a
    burst has a price that grows with the number of months (Kleinberg's model with two states). The most
    likely sequence of states gives the bursts; ``strength`` is how much better a burst explains its months than calm does.
    Months without publications count as such. A term counts once per publication; one that half of all
    publications or more name has no bursts. Publications whose date names no month are left out.

    A concept has one row with a value per month, so no group grows with the corpus.
    """
    month = F.trunc(parse_date(F.col("date")), "MM")
    dated = current.select(
        F.when(names_month(F.col("date")), month).alias("month_start"), F.array_distinct("concepts.concept").alias("terms")
    ).where("month_start is not null")
    totals = fill_months(dated.groupBy("month_start").agg(F.count("*").alias("publications")))
    calendar = totals.agg(F.array_sort(F.collect_list(F.struct("month_start", "publications"))).alias("calendar"))
    named = dated.select("month_start", F.explode("terms").alias("concept")).where("concept is not null")
    counts = named.groupBy("concept", "month_start").agg(F.count("*").alias("n"))
    series = counts.groupBy("concept").agg(
        F.map_from_entries(F.collect_list(F.struct("month_start", "n"))).alias("by_month"), F.sum("n").alias("total")
    ).crossJoin(F.broadcast(calendar))  # a single row

    everything = F.aggregate("calendar", F.lit(0).cast("bigint"), lambda total, m: total + m["publications"])
    rated = series.withColumn("rate", F.col("total") / everything).where("rate < 0.5")

    def cost(r: Column, d: Column, rate: Column) -> Column:
        return -r * F.ln(rate) - (d - r) * F.ln(1 - rate)

    def costs(m: Column) -> Column:
        r, d = F.coalesce(F.try_element_at("by_month", m["month_start"]), F.lit(0)), m["publications"]
        return F.struct(
            m["month_start"].alias("month_start"), r.alias("n"), cost(r, d, F.col("rate")).alias("calm"), cost(r, d, 2 * F.col("rate")).alias("burst")
        )

    costed = rated.select("concept", F.transform("calendar", costs).alias("months"))
    states = costed.withColumn("states", _cheapest_states(F.col("months"), F.ln(F.size("months"))))
    bursting = states.select("concept", F.posexplode(F.arrays_zip("months", "states")).alias("at", "m")).where("m.states = 1")
    run = F.col("at") - F.row_number().over(Window.partitionBy("concept").orderBy("at"))
    return bursting.select("concept", "m.months.*", run.alias("run")).groupBy("concept", "run").agg(
        month_label(F.min("month_start")).alias("first_month"), month_label(F.max("month_start")).alias("last_month"),
        F.sum("n").alias("publications"), F.sum(F.col("calm") - F.col("burst")).alias("strength"),
    ).drop("run")
