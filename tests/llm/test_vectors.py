"""Vector codes and clusters against plain versions of the same rules."""

import hashlib
import math
import random

from citescope.llm.clustering import cluster_vectors
from citescope.llm.vector_codes import compress_vectors, nearest_entry, walsh_hadamard

SCHEMA = "vec_id long, embedding array<double>, label int, v string, size long"


def _rows(n, size, seed):
    """Vectors around a few centres, with ties, repeated rows and unusable ones."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], rng.choice([None, 1, 2]), "x", 0) for i in range(n)]
    zero, same = [0.0] * size, rows[3][1]
    odd = [None, [], [1.0], zero[1:] + [None], zero[1:] + [math.nan], zero[1:] + [math.inf], zero[1:] + [1e30]]
    rows += [(n + i, v, 1, None, 1) for i, v in enumerate([zero, zero, same, *odd])] + [rows[5], rows[5]]
    rng.shuffle(rows)
    return rows


def _usable(rows, size, scale):
    fits = lambda v: v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in v)
    return [(i, [math.floor(x * scale) for x in v], label) for i, v, label, *_ in rows if fits(v)]


def _squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def _nearest(v, entries):
    return min((_squared(v, e), k) for k, e in enumerate(entries))


def _mean(vectors):
    return [sum(column) // len(vectors) for column in zip(*vectors)]


def test_clusters_equal_a_plain_version(spark):
    rows = _rows(300, 64, 1)
    vectors = _usable(rows, 64, 1024)
    centroids = [v for _, v, _ in sorted(vectors, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:8]]
    for _ in range(10):
        of = [_nearest(v, centroids)[1] for _, v, _ in vectors]
        centroids = [_mean(m) if (m := [v for (_, v, _), k in zip(vectors, of) if k == c]) else centroids[c] for c in range(8)]
    final = [(i, *_nearest(v, centroids)[::-1]) for i, v, _ in vectors]
    total = sum(d for *_, d in final)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [(i, k, d, sum(x for _, c, x in final if c == k), total, digest[k]) for i, k, d in final]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_codes_equal_a_plain_version(spark):
    rows = _rows(200, 24, 2)
    vectors = _usable(rows, 24, 4096)
    cut = [[v[p * 3 : p * 3 + 3] for p in range(8)] for _, v, _ in vectors]
    first = sorted(range(len(vectors)), key=lambda i: vectors[i][:2])[:16]
    books = [[cut[i][p] for i in first] for p in range(8)]
    for _ in range(6):
        for p in range(8):
            of = [_nearest(c[p], books[p])[1] for c in cut]
            books[p] = [_mean(m) if (m := [c[p] for c, k in zip(cut, of) if k == e]) else books[p][e] for e in range(16)]
    found = [[_nearest(c[p], books[p]) for p in range(8)] for c in cut]
    error = [sum(d for d, _ in f) for f in found]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    expected = [
        (i, "".join(f"{k:02x}" for _, k in f), e, sum(x for x, (*_, other) in zip(error, vectors) if other == label), digest)
        for (i, _, label), f, e in zip(vectors, found, error)
    ]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_transform_keeps_distances_and_orders_by_sign_changes():
    import numpy as np

    rng = np.random.default_rng(3)
    x, y = rng.integers(-99, 99, (2, 50, 5))
    assert (((walsh_hadamard(x) - walsh_hadamard(y)) ** 2).sum(1) == 8 * ((x - y) ** 2).sum(1)).all()
    units = walsh_hadamard(np.eye(8, dtype=int))
    assert (np.diff(units, axis=0) != 0).sum(0).tolist() == list(range(8))
    code, distance = nearest_entry(np.array([[0, 0], [3, 1]]), np.array([[1, 0], [0, 1], [3, 1], [3, 1]]))
    assert code.tolist() == [0, 2] and distance.tolist() == [1, 0]


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0] * 64, 1, None, 1), (None, [2.0] * 64, None, None, 1)], SCHEMA)
    assert {(r.vec_id, r.distance) for r in cluster_vectors(two).collect()} == {(1, 0), (None, 0)}
    assert {(r.vec_id, r.code, r.error) for r in compress_vectors(two).collect()} == {(1, "00" * 8, 0), (None, "01" * 8, 0)}
    for operator in (cluster_vectors, compress_vectors):
        assert operator(two.limit(0)).collect() == [] and operator(two).columns == operator(two.limit(0)).columns
