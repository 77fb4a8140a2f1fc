"""Compression of vectors into short codes, one codebook entry per part (product quantisation).

Each vector is cut into equal parts and every part replaced by the index of the nearest of a few
codebook entries. All arithmetic is on integers, so codes and codebooks are the same in
every run, whatever the order in which tasks end.

The nearest entry is found in the Walsh-Hadamard transform of parts and entries, padded with zeros
to a power of two: it multiplies every squared distance by the padded length, and its
first coefficients, in order of sign changes (sequency), usually hold most of the distance. Squared
differences are added coefficient by coefficient, and an entry is out as soon as its sum exceeds the
distance to an entry already measured in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.llm.common import schema_with, stored
from citescope.llm.integer_vectors import first_of_each, floored, matrix, tallies

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Parts are compared in blocks of this many, which bounds a task's memory.
BLOCK = 1 << 14


def _butterflies(x: np.ndarray) -> np.ndarray:
    n, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(n, size // (2 * half), 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        x = np.stack([a + b, a - b], axis=2).reshape(n, size)
        half *= 2
    return x


def walsh_hadamard(parts: np.ndarray) -> np.ndarray:
    """Integer transform of each row, padded with zeros to a power of two, by rising sequency."""
    size = 1 << (parts.shape[1] - 1).bit_length()
    padded = np.zeros((len(parts), size), np.int64)
    padded[:, : parts.shape[1]] = parts
    functions = _butterflies(np.eye(size, dtype=np.int64))
    changes = (functions[:, 1:] != functions[:, :-1]).sum(axis=1)
    return _butterflies(padded)[:, np.argsort(changes)]


def nearest_entry(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each part's nearest entry, the lowest index of equal ones."""
    x, e = walsh_hadamard(parts), walsh_hadamard(entries)
    first = (x[:, :1] - e[:, 0]) ** 2
    bound = ((x - e[first.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(first <= bound[:, None])
    total = first[row, entry]
    for k in range(1, x.shape[1]):
        total = total + (x[row, k] - e[entry, k]) ** 2
        left = total <= bound[row]
        row, entry, total = row[left], entry[left], total[left]
    code, scaled = first_of_each(row, entry, total)
    return code, scaled // x.shape[1]


def _encode(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of every part, and the squared distances summed over a vector's parts."""
    cut = values.reshape(len(values), len(codebooks), -1)
    codes, error = np.zeros(cut.shape[:2], np.int64), np.zeros(len(values), np.int64)
    for start in range(0, len(values), BLOCK):
        rows = slice(start, start + BLOCK)
        for part, entries in enumerate(codebooks):
            codes[rows, part], distance = nearest_entry(cut[rows, part], entries)
            error[rows] += distance
    return codes, error


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> DataFrame:
    """Codes of all vectors: (vec_id, code, error, label_error, codebooks_sha256).

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Components become
    floor(scale * x). The codebooks start from the vectors with the smallest vec_ids and are refined
    in ``rounds`` rounds over all vectors: every entry becomes the floored mean of the parts nearest to it.
    ``code`` has two hex digits per part, ``error`` is the squared distance between a vector and its entries,
    and ``label_error`` its sum over all vectors of the same label, those without one together.

    Left out are vectors that are null, hold a null, non-finite or very large component, have a length that
    ``parts`` does not divide, or another length than the vector with the smallest vec_id. Repeated rows count
    and are returned as often as they occur; fewer vectors than entries give shorter codebooks, and an
    empty table an empty result.
    """
    length = F.size("embedding")
    fitting = vectors.where((length > 0) & (length % parts == 0))
    kept = stored(
        fitting.select("vec_id", "label", floored(F.col("embedding"), scale).alias("v")).where("v is not null"), "integer_vectors"
    )
    by_id = [F.col("vec_id").asc_nulls_last(), F.col("v")]
    first = kept.orderBy(*by_id).select(F.size("v").alias("size")).first()
    if first is None:
        return kept.selectExpr("vec_id", "'' as code", "0L as error", "0L as label_error", "'' as codebooks_sha256")
    kept = kept.where(F.size("v") == first.size)
    start = np.array([r.v for r in kept.orderBy(*by_id).limit(entries).collect()], np.int64)
    books = start.reshape(len(start), parts, -1).swapaxes(0, 1)
    width, size = books.shape[1:]

    for _ in range(rounds):
        def members(batch: pa.RecordBatch, books: np.ndarray = books) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            values = matrix(batch, "v")
            codes, _ = _encode(values, books)
            yield (codes + np.arange(parts) * width).ravel(), values.reshape(-1, size)

        books = books.copy()
        for group, (n, sums) in tallies(kept.select("v"), members, parts * width).items():
            books[group // width, group % width] = [total // n for total in sums]

    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = _encode(matrix(batch, "v"), books)
            text = ["".join(f"{c:02x}" for c in row) for row in codes.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(text, pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )

    schema = schema_with(kept.select("vec_id", "label"), "code string, error long")
    coded = stored(kept.mapInArrow(encoded, schema), "codes")
    per_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    labelled = coded.join(per_label.withColumnRenamed("label", "of"), F.col("label").eqNullSafe(F.col("of")))
    return labelled.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
