"""Divide documents into shards of a limited size by extendible hashing.

A shard is named by the leading bits of its documents' hashes. All documents start in one
shard; a shard over the limit is split on the next bit, the others stay. The directory maps
hash prefixes to shards. It is worked out from byte totals per prefix, a few bits at a time,
so documents themselves are read once and only the prefixes still too large are refined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.llm.common import stored
from citescope.operators.ordering import running_total

HASH_BITS = 60
#: Bits that one directory level adds.
STEP_BITS = 12
DEFAULT_BYTES = 64 << 20


def _prefix(hash_: str, bits: int) -> Column:
    return F.shiftrightunsigned(hash_, HASH_BITS - bits)


def _bits(prefix: Column, depth: Column) -> Column:
    """A shard's name: ``h`` and the prefix as ``depth`` binary digits."""
    return F.concat(F.lit("h"), F.when(depth == 0, "").otherwise(F.lpad(F.bin(prefix), depth, F.lit("0"))))


def shard_directory(sizes: DataFrame, max_bytes: int) -> tuple[list[tuple[int, DataFrame]], DataFrame]:
    """Directory levels as (bits, entries), entries being (entry, shard, shard_bytes), and the rows without an entry.

    ``sizes`` has hash and bytes. Only rows whose hash is the same to the last bit and that exceed the limit together
    get no entry.
    """
    levels: list[tuple[int, DataFrame]] = []
    left = sizes
    for bits in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        fine = left.groupBy(_prefix("hash", bits).alias("fine")).agg(F.sum("bytes").alias("bytes"))
        up = fine.select("fine", "bytes", F.explode(F.sequence(F.lit(0), F.lit(STEP_BITS))).alias("up"))
        totals = stored(
            up.groupBy((F.lit(bits) - F.col("up")).alias("depth"), F.expr("shiftrightunsigned(fine, up)").alias("prefix"))
            .agg(F.sum("bytes").alias("bytes")),
            "shard_totals",
        )
        large = totals.where(F.col("bytes") > max_bytes)
        split = large.select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        leaves = totals.join(split, ["depth", "prefix"], "left_semi").where(F.col("bytes") <= max_bytes)
        leaves = leaves.union(totals.where((F.col("depth") == 0) & (F.col("bytes") <= max_bytes)))
        first = F.expr(f"shiftleft(prefix, {bits} - depth)")
        entries = leaves.select(
            F.explode(F.sequence(first, first + F.expr(f"shiftleft(1L, {bits} - depth)") - 1)).alias("entry"),
            _bits(F.col("prefix"), F.col("depth")).alias("shard"),
            F.col("bytes").alias("shard_bytes"),
        )
        levels.append((bits, stored(entries, "shard_directory")))
        open_ = large.where(F.col("depth") == bits).select("prefix")
        left = left.join(open_, _prefix("hash", bits) == F.col("prefix"), "left_semi")
        if open_.isEmpty():
            break
    return levels, left


def _dealt(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Shards for rows (row, hash, bytes) that hashes can't separate, named by the hash and a number.

    Rows are dealt by running size. Those above half the limit come first and get a shard each; the others start
    another shard after every half, so that the last row of a shard still fits.
    """
    half = max(1, max_bytes // 2)
    large = F.col("bytes") > half
    # The last column spreads copies of one row over tasks.
    order = [large.desc(), F.col("hash"), F.col("bytes"), F.xxhash64("row.text"), F.col("at")]
    weight = F.when(large, half).otherwise(F.col("bytes"))
    total = running_total(rows.withColumn("at", F.monotonically_increasing_id()), order, weight, "total")
    name = F.when(F.col("bytes") > max_bytes, F.concat(F.lit("x"), F.lower(F.hex("hash")))).otherwise(_bits(F.col("hash"), F.lit(HASH_BITS)))
    named = total.withColumn("shard", F.concat(name, F.lit("-"), F.floor((F.col("total") - weight) / half)))
    return named.join(named.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes")), "shard").select("row", "shard", "shard_bytes", "bytes")


def assign_shards(docs: DataFrame, max_bytes: int = DEFAULT_BYTES) -> DataFrame:
    """``docs`` with the shard of each row: its columns, then shard, shard_bytes and doc_bytes.

    ``docs`` has doc_id and text. No shard's texts exceed ``max_bytes`` in UTF-8 together, unless a single text does:
    that text gets a shard of its own, also if it occurs several times. Repeated rows each count with their size, and
    those that exceed the limit together are dealt over several shards. Null and empty texts count as 0 bytes, and rows
    with a null doc_id share one hash. An empty table gives an empty result. Columns of ``docs`` with the names of the
    new ones are replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    hash_ = F.shiftrightunsigned(F.xxhash64(F.lit("shard"), F.col("doc_id")), 64 - HASH_BITS)
    sizes = stored(docs.select(hash_.alias("hash"), size.alias("bytes")), "doc_sizes")
    levels, crowded = shard_directory(sizes.where(F.col("bytes") <= max_bytes), max_bytes)
    kept = [c for c in docs.columns if c.lower() not in ("shard", "shard_bytes", "doc_bytes")]
    rows = docs.select(F.struct(*kept).alias("row"), hash_.alias("hash"), size.alias("bytes"))
    for i, (bits, entries) in enumerate(levels):
        named = entries.select(*[F.col(c).alias(f"{c}{i}") for c in entries.columns])
        rows = rows.join(named, _prefix("hash", bits) == F.col(f"entry{i}"), "left")
    shard, total = (F.coalesce(*[F.col(f"{c}{i}") for i in range(len(levels))]) for c in ("shard", "shard_bytes"))
    placed = rows.select("row", shard.alias("shard"), total.alias("shard_bytes"), "bytes", "hash")
    if not (crowded.isEmpty() and sizes.where(F.col("bytes") > max_bytes).isEmpty()):
        fits = F.col("shard").isNotNull() & (F.col("bytes") <= max_bytes)
        placed = placed.where(fits).drop("hash").union(_dealt(placed.where(~fits).select("row", "hash", "bytes"), max_bytes))
    return placed.select("row.*", "shard", "shard_bytes", F.col("bytes").alias("doc_bytes"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as one folder per shard, each by a single task."""
    sharded.drop("shard_bytes", "doc_bytes").repartition("shard").write.partitionBy("shard").parquet(path)
