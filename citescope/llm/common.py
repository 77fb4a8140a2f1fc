"""What several text operators share: words, stored intermediate tables and connected components."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citescope.storage import fresh_dir

#: A word is a run of bytes other than ASCII white space; ``bytes.split()`` cuts the same way.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Texts are read in blocks of about this many bytes, so memory does not follow a text's length.
BLOCK_BYTES = 1 << 20


def word_blocks(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text with A-Z in lower case, some at a time; no word is divided."""
    raw = (text or "").encode("utf-8", "replace").lower()
    start = 0
    while start < len(raw):
        space = SPACE.search(raw, start + BLOCK_BYTES)
        end = space.start() if space else len(raw)
        if words := raw[start:end].split():
            yield words
        start = end


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    The table cuts the lineage, survives lost executors and has a known size, so Spark
    broadcasts it where it is small and shuffles it where it is not.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, fields: str) -> T.StructType:
    """The schema of ``df`` with more fields, given as in a table definition."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(fields).fields])


def _rank(node: str, step: int) -> Column:
    return F.struct(F.xxhash64(F.col(node), F.lit(step)).alias("h"), F.col(node).alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph as (node, component): the smallest node reachable.

    ``edges`` has two bigint columns; loops and repeated edges do no harm, and nodes
    without an edge to another node are not returned. Each step moves every node to
    the neighbour that comes first in a random order and redraws the edges between
    the nodes that are left, so the graph shrinks by a constant factor whatever its
    shape, and long chains need few steps.
    """
    a, b = (F.col(c) for c in edges.columns)
    left = stored(edges.select(a.alias("a"), b.alias("b")).where(a != b).distinct(), "links")
    moves: list[DataFrame] = []
    while not left.isEmpty():
        step = len(moves)
        both = left.union(left.select("b", "a"))
        first = both.groupBy("a").agg(F.min(_rank("b", step)).alias("near"))
        move = stored(first.select(F.col("a").alias("node"), F.least(_rank("a", step), "near")["v"].alias("to")), "moves")
        moves.append(move)
        ends = left.join(move.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        ends = ends.join(move.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        left = stored(ends.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not moves:
        return edges.sparkSession.createDataFrame([], "node long, component long")
    reached = moves[-1]
    for move in reversed(moves[:-1]):
        later = reached.select(F.col("node").alias("to"), F.col("to").alias("end"))
        reached = move.join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    smallest = reached.groupBy("to").agg(F.min("node").alias("component"))
    return stored(reached.join(smallest, "to").select("node", "component"), "components")
