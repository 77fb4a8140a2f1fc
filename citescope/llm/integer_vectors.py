"""Vectors with integer components: exact sums and distances whatever the order of the additions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def floored(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x); null for a vector that is null or holds a null, non-finite or too large one.

    Components are too large from the power of two on at which the squared distance of two vectors, times
    the length of the vectors, may no longer fit into a bigint: 2^27 for 64 of them.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    bits = F.floor((61 - 2 * F.ceil(F.log2(F.size(vector)))) / 2)
    fits = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < F.pow(F.lit(2.0), bits), F.lit(False)))
    return F.when(fits, F.transform(scaled, lambda x: F.floor(x)))


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The vectors of a batch, all of one length and none null, as rows."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def tallies(vectors: DataFrame, members: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]], groups: int) -> dict[int, tuple[int, list[int]]]:
    """Number and componentwise sum of the vectors of each group that has any.

    ``members`` gives for a batch pairs of group numbers and vectors. Every task returns one row
    per group at most, so what is shuffled depends on the number of tasks, not of vectors.
    """
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(groups, np.int64), None
        for batch in batches:
            for group, values in members(batch):
                if sums is None:
                    sums = np.zeros((groups, values.shape[1]), np.int64)
                if len(group):
                    order = np.argsort(group, kind="stable")
                    present, starts = np.unique(group[order], return_index=True)
                    counts += np.bincount(group, minlength=groups)
                    sums[present] += np.add.reduceat(values[order], starts)
        used = np.flatnonzero(counts)
        if len(used):
            yield pa.RecordBatch.from_pydict({"group": used, "n": counts[used], "sums": sums[used].tolist()})

    parts = vectors.mapInArrow(of_task, "group long, n long, sums array<long>")
    rows = parts.select("group", "n", F.posexplode("sums").alias("at", "part")).groupBy("group", "at").agg(
        F.sum("n").alias("n"), F.sum("part").alias("total")
    ).orderBy("group", "at").collect()  # groups times vector length
    found: dict[int, tuple[int, list[int]]] = {}
    for r in rows:
        found.setdefault(r.group, (r.n, []))[1].append(r.total)
    return found


def first_of_each(row: np.ndarray, column: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column and distance of each row's nearest entry, the lowest column of equal ones.

    The pairs come in order of row and column, and every row has one.
    """
    starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    least = np.minimum.reduceat(distance, starts) if len(row) else distance
    hits = np.flatnonzero(distance == least[row]) if len(row) else row
    first = hits[np.r_[True, row[hits][1:] != row[hits][:-1]]] if len(row) else row
    return column[first], least
