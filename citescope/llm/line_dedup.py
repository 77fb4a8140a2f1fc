"""Repeated lines across documents, also those that differ in one or two characters.

Equal lines are reduced to one. For the rest, a line is cut into one segment more than the edits
allowed, so at least one segment of a similar line is unchanged. Segments are indexed with the
line's length and their place; other lines probe the index with the substrings that can match
given both lengths. Lines that share a segment must also use nearly the same
letters, as an edit adds and removes one at most. The pairs left are verified by their edit
distance, computed only in the band that the allowed edits leave.

Only built-in SQL functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.llm.common import connected_components, stored
from citescope.llm.prefilter import keep_possible, mark_possible

#: Edits allowed, and the length of the shorter line from which on they are. Lines shorter than all of these must be equal:
#: an edit would turn one short word into another.
EDITS = ((1, 12), (2, 24))
#: Letters and digits looked for in two lines before they are compared.
LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789"


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) of the lines that are not blank, numbered from 0 and without white space around."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\x0c"))).where("line != ''")


def _segment(length: Column, i: Column, segments: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of a line of ``length``; longer segments come last."""
    short = segments - length % segments
    base = F.floor(length / segments).cast("int")
    return i * base + F.greatest(i - short, F.lit(0)), base + (i >= short).cast("int")


def letters_of(line: Column) -> Column:
    """A bit for each of LETTERS that the line has."""
    return sum((F.when(F.contains(line, F.lit(letter)), F.lit(1 << i)).otherwise(F.lit(0)) for i, letter in enumerate(LETTERS)), F.lit(0).cast("long"))


def _candidates(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs (a, b) of lines that share a segment where ``edits`` edits can leave it."""
    length, segments = F.col("length"), edits + 1
    pieces = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("i"))
    start, size = _segment(length, F.col("i"), segments)
    index = pieces.select(F.xxhash64("length", "i", F.substring("line", start + 1, size)).alias("signature"), "key", "line")
    counted = stored(index.groupBy("signature").agg(F.count("*").alias("n")), "segments")

    # A segment moves by the edits before it, and edits after it make up the difference in length. Where neither
    # happens, the lines meet in the index itself.
    places = F.array(*[
        F.struct(F.lit(less).alias("less"), F.lit(i).alias("i"), F.lit(move).alias("move"))
        for less in range(edits + 1) for i in range(segments) for move in range(-edits, edits + 1)
        if abs(move) <= i and abs(move - less) <= edits - i and (less or move)
    ])
    other = (length - F.col("p.less")).alias("other")
    probe = lines.select("*", F.explode(places).alias("p")).select("*", other)
    start, size = _segment(F.col("other"), F.col("p.i"), segments)
    at = start + F.col("p.move")
    probe = probe.where((at >= 0) & (at + size <= length)).select(
        F.xxhash64("other", "p.i", F.substring("line", at + 1, size)).alias("signature"), "key", "line"
    )
    with_letters = ["signature", "key", letters_of(F.col("line")).alias("letters")]
    # Nearly all probes meet no line, and nearly all segments neither a probe nor each other: they are dropped before they are shuffled.
    probe = stored(keep_possible(probe, "signature", counted.select("signature")).select(*with_letters), "probes")
    wanted = probe.select("signature").union(counted.where("n > 1").select("signature"))
    met = stored(keep_possible(index, "signature", wanted).select(*with_letters), "met_segments")

    def meeting(left: DataFrame, right: DataFrame, once: Column) -> DataFrame:
        both = left.toDF("signature", "a", "letters_a").join(right.toDF("signature", "b", "letters_b"), "signature")
        near = F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2 * edits
        return both.where(once & near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    a, b = F.col("a"), F.col("b")
    return meeting(met, probe, a != b).union(meeting(met, met, a < b)).distinct()


def similar_lines(lines: DataFrame) -> DataFrame:
    """Pairs (a, b) of different lines within the edits that EDITS allows for the shorter one; a comes before b.

    ``lines`` is a stored table of key and line without repeats.
    """
    measured = lines.select("key", "line", F.length("line").alias("length"))
    pairs = []
    for (edits, shortest), longer in zip(EDITS, [*(least for _, least in EDITS[1:]), None]):
        fitting = measured.where(F.col("length") >= shortest)
        if longer:  # a line as long as the next limit allows may still have a shorter partner
            fitting = fitting.where(F.col("length") < longer + edits)
        found = stored(_candidates(fitting, edits), "line_candidates")
        ends = stored(found.select("a").union(found.select("b")).distinct(), "candidate_lines")
        texts = stored(keep_possible(lines.select("key", "line"), "key", ends), "candidate_texts")
        both = found.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
        pairs.append(both.where(F.levenshtein("line_a", "line_b", edits) >= 0).select("a", "b"))
    return reduce(DataFrame.union, pairs).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove from each document: (doc_id, lines, repeated).

    ``docs`` has doc_id and text; other columns are ignored. Lines of any length are compared whole. Similar lines form classes, and the
    first line of a class by doc_id and place stays. ``lines`` counts a document's lines that
    are not blank and ``repeated`` lists the numbers, from 0, of those that repeat another. Every
    doc_id has a row; null and empty texts have no lines. Equal rows count once each, with the same
    numbers. An empty table gives an empty result.
    """
    lines = lines_of(docs).withColumn("key", F.xxhash64("line"))
    where = F.struct("doc_id", "line_no")
    once = stored(lines.groupBy("key").agg(F.min(where).alias("first"), F.count("*").alias("n")), "line_keys")
    # Only keys are grouped; of lines that occur again, the first place keeps the text. The texts of others don't move.
    again = stored(once.where("n > 1").select("key", "first"), "line_places")
    marked = mark_possible(lines, "key", again.select("key"), "maybe_again")
    first_places = marked.where("maybe_again").join(again, "key", "left").where(F.col("first").isNull() | (where == F.col("first")))
    firsts = marked.where("not maybe_again").select("key", "line").union(first_places.select("key", "line"))
    distinct = stored(firsts, "lines")
    groups = connected_components(similar_lines(distinct)).withColumnRenamed("node", "key")
    classes = once.join(groups, "key", "left")
    firsts = classes.where("component is not null").groupBy("component").agg(F.min("first").alias("class_first"))
    # Lines that occur once and resemble no other need no entry.
    entries = stored(
        classes.where("n > 1 or component is not null").join(firsts, "component", "left")
        .select("key", F.coalesce("class_first", "first").alias("first")),
        "line_classes",
    )
    again = lines.select("doc_id", "line_no", "key").join(entries, "key").where(where != F.col("first"))
    removed = again.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("repeated"))
    counted = docs.select("doc_id", F.size(F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c")) != ""
    )).alias("lines"))
    return counted.join(stored(removed, "repeated_lines"), "doc_id", "left").select(
        "doc_id", "lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; columns and rows stay."""
    removed = repeated_lines(docs).select("doc_id", "repeated").where(F.size("repeated") > 0).distinct()
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_repeated", i))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(removed.toDF("doc_id", "_repeated"), "doc_id", "left")
    return joined.withColumn("text", text).select(*docs.columns)
