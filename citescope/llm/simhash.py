"""Near-duplicate documents by SimHash fingerprints, found through pivot distance tables.

A document's fingerprint has 64 bits; bit i is set when more than half of the hashes of
its word shingles have it set. Documents whose fingerprints differ in two bits or fewer are
linked, and linked documents form groups.

Candidate pairs come from Hamming distances to fixed reference fingerprints. The 64 bits fall
into four parts, and each reference differs from the all-zero one in a single part, so how much
farther it lies than zero depends on that part's bits alone. Two changed bits leave at least two
parts as they were: linked fingerprints have the same distance profile in two parts, which is an
equality join. Pairs with any distance more than two apart cannot be links and are discarded
before the fingerprints themselves are compared.

A profile shared by very many fingerprints would give a quadratic number of pairs. Such crowded
fingerprints are linked without pairs: two of them are within two bits exactly when changing at
most one bit of each can make them equal, so each joins the 65 fingerprints around it.
"""

from __future__ import annotations

import random
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.llm.common import connected_components, stored, word_blocks

MAX_BITS = 2
PARTS = 4
PART_BITS = 64 // PARTS
#: References per part. Sixteen random ones tell nearly all values of a part apart.
REFERENCES = 16
#: Fingerprints that share a profile are compared pair by pair up to this many.
CROWD = 64


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _references() -> list[list[int]]:
    """Random reference fingerprints of each part, the same in every run."""
    rng = random.Random(64)
    return [[_signed(rng.getrandbits(PART_BITS) << (part * PART_BITS)) for _ in range(REFERENCES)] for part in range(PARTS)]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 for a text without words.

    A text with fewer words than a shingle counts as one shingle.
    """
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for words in word_blocks(text):
        words = tail + words
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(hashes)
        tail = words[max(0, len(words) - shingle + 1):]
    if not total and tail:
        return _signed(xxhash.xxh64_intdigest(b" ".join(tail), 42))
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within two bits.

    ``prints`` has one column ``fp`` without repeats. Fingerprints in crowded profiles may be
    linked through an intermediate value that is no fingerprint itself.
    """
    references = _references()
    flat = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(r))) for part in references for r in part]
    table = prints.select("fp", F.bit_count("fp").alias("zero"), F.array(*[d.cast("tinyint") for d in flat]).alias("far"))
    profile = [
        [F.col("far")[part * REFERENCES + i] - F.col("zero") for i in range(REFERENCES)] for part in range(PARTS)
    ]
    keys = [F.xxhash64(F.lit(f"{i}{j}"), *profile[i], *profile[j]) for i, j in combinations(range(PARTS), 2)]
    entries = table.select("fp", "far", F.explode(F.array(*keys)).alias("profile"))
    shared = stored(entries.groupBy("profile").agg(F.count("*").alias("n")).where("n > 1"), "profiles")
    candidates = stored(entries.join(shared, "profile"), "candidates")

    few = candidates.where(F.col("n") <= CROWD)
    other = few.select("profile", F.col("fp").alias("fp2"), F.col("far").alias("far2"))
    apart = F.zip_with("far", "far2", lambda x, y: F.abs(x - y) <= MAX_BITS)
    pairs = (
        few.join(other, "profile")
        .where(F.col("fp") < F.col("fp2"))
        .where(F.forall(apart, lambda near: near))
        .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= MAX_BITS)
        .select(F.col("fp").alias("a"), F.col("fp2").alias("b"))
    )
    crowded = candidates.where(F.col("n") > CROWD).select("fp").distinct()
    around = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    steps = crowded.select("fp", F.explode(F.transform(around, lambda bit: F.col("fp").bitwiseXOR(bit))).alias("via"))
    meeting = steps.groupBy("via").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
    met = steps.join(meeting, "via").select("a", F.col("fp").alias("b")).where("a != b")
    return pairs.union(met).distinct()


def simhash_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    ``docs`` has doc_id and text; other columns are ignored. ``fingerprint`` is 16 lower-case
    hex digits, ``component_id`` the smallest doc_id reachable through links, the document's
    own included. Null and empty texts have fingerprint zero and are linked like any other;
    repeated rows give repeated rows. An empty table gives an empty result.
    """
    marked = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")), "fingerprints")
    prints = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "distinct_prints")
    groups = connected_components(fingerprint_links(prints.select("fp"))).withColumnRenamed("node", "fp")
    linked = prints.join(groups, "fp", "left")
    firsts = linked.where("component is not null").groupBy("component").agg(F.min("first").alias("smallest"))
    # Fingerprints of a single unlinked document need no entry: the document is its own group.
    entries = stored(
        linked.where("n > 1 or component is not null").join(firsts, "component", "left")
        .select("fp", F.coalesce("smallest", "first").alias("component_id")),
        "groups",
    )
    return marked.join(entries, "fp", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id.

    A doc_id on several rows keeps one of them; rows without a doc_id all stay.
    """
    groups = stored(simhash_groups(docs, shingle), "simhash_groups")
    per_id = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("component_id"))
    repeated = stored(per_id.where("n > 1 and doc_id is not null"), "repeated_ids")
    dropped = groups.where("doc_id != component_id").select("doc_id").union(repeated.select("doc_id")).distinct()
    kept = docs.join(stored(dropped, "dropped_ids"), "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return kept.union(once.select(*docs.columns).dropDuplicates(["doc_id"]))
