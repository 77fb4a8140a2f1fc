"""Mix documents from several sources to target weights by hash thresholds.

Every document has a fixed position in its source: a hash of its id. Taking all documents
below a threshold takes a share of the source, and a larger budget takes a superset of a
smaller one. The threshold for a word budget comes from histograms of words by source and hash
bucket: the bucket in which the running total passes the budget is split into finer buckets,
and only that one, until it holds a single document. Documents are then filtered by comparing
their hash, without a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.llm.common import stored, word_count
from citescope.operators.ordering import with_position

HASH_BITS = 48
#: Each histogram splits a bucket into 2 ** STEP_BITS.
STEP_BITS = 12


def place(doc_id: Column) -> Column:
    """A document's fixed position among its source's, from 0 to 2 ** HASH_BITS - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has source and size. Sources by code point, null last, get the ``weights`` in
    turn and divide ``share`` of all words among them; a target stops at ``repeats`` times its
    source's size and the excess goes to the other sources by weight, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_position(totals, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights) + 1)
    table = stored(ranked.select("source", "source_size", weight.alias("weight")), "source_sizes")
    limit = F.col("source_size") * F.lit(float(repeats))
    rate, full = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(rate) >= limit
        row = table.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(over, limit).otherwise(0.0)).alias("stopped"),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.count_if(over).alias("full"),
        ).first()
        if not row["open"] or row["full"] == full:
            break
        full, rate = row["full"], (share * row["words"] - row["stopped"]) / row["open"]
    return table.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(rate)).alias("target"))


def source_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How often to take each source's documents: all ``whole`` times, those placed below ``threshold`` once more.

    ``sizes`` has source, size and place. A source without words is not taken.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(targets.withColumn("whole", whole.cast("int")), "mix_targets")
    part = F.col("target") - F.col("whole") * F.col("source_size")
    cut = plan.where(part > 0).select("source", F.lit(0).cast("long").alias("prefix"), part.alias("budget"))
    for bits in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        edge = cut.select(F.col("source").alias("of"), "prefix", "budget")
        inside = sizes.join(edge, F.col("source").eqNullSafe(F.col("of")) & (
            F.shiftrightunsigned("place", HASH_BITS - bits + STEP_BITS) == F.col("prefix")
        ))
        bucket = F.shiftrightunsigned("place", HASH_BITS - bits).alias("bucket")
        histogram = inside.groupBy("source", bucket, "budget").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        before = F.col("upto") - F.col("size")
        cut = stored(
            histogram.withColumn("upto", upto)
            .where((before <= F.col("budget")) & (F.col("budget") < F.col("upto")))
            .select("source", F.col("bucket").alias("prefix"), (F.col("budget") - before).alias("budget"), "size", "n"),
            "mix_edges",
        )
        if cut.where("n > 1").isEmpty():
            break
    # The documents left at the edge are taken if that comes nearer to the budget.
    nearest = F.col("prefix") + F.when(F.col("budget") * 2 >= F.col("size"), 1).otherwise(0)
    edge = cut.select(F.col("source").alias("of"), F.shiftleft(nearest, HASH_BITS - bits).alias("threshold"))
    return stored(
        plan.join(edge, F.col("source").eqNullSafe(F.col("of")), "left")
        .select("source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")),
        "mix_thresholds",
    )


def mix_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """How the mix treats each document: (doc_id, size, source_size, target, copies).

    ``docs`` has doc_id, source and text; other columns are ignored. ``size`` is the text's
    number of words (null: 0) and ``copies``, at most ``repeats``, how often the mix takes the
    document. Documents with the same doc_id in one source are taken equally often. A run
    on the same documents gives the same mix; an empty table gives an empty one.
    """
    sizes = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place(F.col("doc_id")).alias("place")), "sizes"
    )
    thresholds = source_thresholds(sizes, source_targets(sizes, weights, share, repeats)).withColumnRenamed("source", "of")
    return sizes.join(thresholds, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "size", "source_size", "target", _copies().alias("copies")
    )


def _copies() -> Column:
    return F.col("whole") + (F.col("place") < F.col("threshold")).cast("int")


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The mixed documents, each row as often as the mix takes it; columns as in ``docs``."""
    placed = docs.select(F.struct(*docs.columns).alias("row"), place(F.col("doc_id")).alias("place"), F.col("source").alias("source"))
    sizes = stored(docs.select("source", word_count(F.col("text")).alias("size"), place(F.col("doc_id")).alias("place")), "sizes")
    thresholds = source_thresholds(sizes, source_targets(sizes, weights, share, repeats)).withColumnRenamed("source", "of")
    taken = placed.join(thresholds, F.col("source").eqNullSafe(F.col("of"))).select("row", _copies().alias("copies"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
