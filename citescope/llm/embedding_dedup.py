"""Near-duplicate embeddings by range search in a pruned neighbour graph.

Vectors are divided among cluster shards, each vector going to its two nearest centres, so
neighbours share a shard. Every shard builds a flat graph: a node keeps the neighbours that no
nearer neighbour already leads to. The adjacency lists that a vector has in its shards are united,
and each shard then searches the united graph for every vector: greedily from the shard's medoid
until the search arrives, then outward through everything within range. Each link is verified in
double precision, and a brute-force audit of a fixed number of vectors measures the recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.llm.common import connected_components, stored

#: Vectors a shard holds on average, and the most centres there are.
SHARD_VECTORS, MAX_CENTRES = 1_500, 4_096
#: Centres more alike than this would cut a group of near-duplicates apart.
CENTRE_COSINE = 0.7
DEGREE, BEAM, SLACK = 16, 32, 1.3
#: Vectors whose links the audit counts by brute force.
AUDITED = 256
MEMBERS = "shard int, other int, node long, copies long, vector array<double>"


def _cosines(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Cosine of each query with each of its own candidates."""
    return (candidates @ queries[:, :, None])[:, :, 0]


def greedy_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: int) -> np.ndarray:
    """The BEAM best nodes found for each query, walking from ``start``; -1 where there are fewer."""
    rows = np.arange(len(queries))
    beam = np.full((len(queries), BEAM), -1)
    near = np.full(beam.shape, -np.inf)
    beam[:, 0], near[:, 0] = start, queries @ vectors[start]
    open_ = beam >= 0
    while open_.any():
        best = np.where(open_, near, -np.inf).argmax(axis=1)
        busy = open_[rows, best]
        open_[rows, best] = False
        found = np.where(busy[:, None], graph[beam[rows, best]], -1)
        found[(found[:, :, None] == beam[:, None, :]).any(axis=2)] = -1
        cosine = np.where(found >= 0, _cosines(vectors[found], queries), -np.inf)
        all_, all_near = np.hstack([beam, found]), np.hstack([near, cosine])
        all_open = np.hstack([open_, found >= 0])
        top = np.argpartition(-all_near, BEAM - 1, axis=1)[:, :BEAM]
        beam, near, open_ = (np.take_along_axis(x, top, axis=1) for x in (all_, all_near, all_open))
    return beam


def pruned(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each node the nearest candidates that no chosen one is much closer to; -1 fills the rest."""
    candidates = np.where(candidates == nodes[:, None], -1, candidates)
    ordered = np.sort(candidates, axis=1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    away = np.where(ordered >= 0, 1 - _cosines(vectors[ordered], vectors[nodes]), np.inf)
    by_distance = np.argsort(away, axis=1)
    ordered, away = np.take_along_axis(ordered, by_distance, axis=1), np.take_along_axis(away, by_distance, axis=1)
    between = 1 - vectors[ordered] @ vectors[ordered].transpose(0, 2, 1)
    left, rows = ordered >= 0, np.arange(len(nodes))
    chosen = np.full((len(nodes), DEGREE), -1)
    for k in range(DEGREE):
        first = left.argmax(axis=1)
        some = left[rows, first]
        chosen[some, k] = ordered[rows, first][some]
        left[rows, first] = False
        left &= SLACK * between[rows, first] > away
    return chosen


def build_graph(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Adjacency lists of one shard and its medoid, starting from random lists."""
    n, rng = len(vectors), np.random.default_rng(seed)
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    graph = rng.integers(0, n, (n, DEGREE))
    order = rng.permutation(n)
    for begin in range(0, n, 256):
        nodes = order[begin:begin + 256]
        found = greedy_search(vectors, graph, vectors[nodes], medoid)
        graph[nodes] = pruned(vectors, nodes, np.hstack([found, graph[nodes]]))
        # The chosen neighbours learn of the node; a list that grows too long is pruned again.
        to, back = graph[nodes].ravel(), np.repeat(nodes, DEGREE)
        to, back = to[to >= 0], back[to >= 0]
        by_target = np.argsort(to, kind="stable")
        to, back = to[by_target], back[by_target]
        targets, first = np.unique(to, return_index=True)
        place = np.arange(len(to)) - np.repeat(first, np.diff(np.append(first, len(to))))
        incoming = np.full((len(targets), BEAM), -1)
        fits = place < BEAM
        incoming[np.searchsorted(targets, to[fits]), place[fits]] = back[fits]
        for part in range(0, len(targets), 512):
            some = targets[part:part + 512]
            graph[some] = pruned(vectors, some, np.hstack([graph[some], incoming[part:part + 512]]))
    return np.hstack([graph, _siblings(graph[:, 0])]), medoid


def _siblings(nearest: np.ndarray) -> np.ndarray:
    """Three more neighbours per node: its siblings before and after, and its first child.

    The children of a node are those it is nearest to. In a tight group a few central nodes are
    nearest to all others and have no room to lead back to them; the chain of siblings does.
    """
    more = np.full((len(nearest), 3), -1)
    order = np.argsort(nearest, kind="stable")
    order = order[nearest[order] >= 0]
    same = nearest[order[1:]] == nearest[order[:-1]]
    more[order[1:][same], 0] = order[:-1][same]
    more[order[:-1][same], 1] = order[1:][same]
    heads = order[np.concatenate(([True], ~same))[:len(order)]]
    more[nearest[heads], 2] = heads
    return more


def links_within(vectors: np.ndarray, graph: np.ndarray, medoid: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All found pairs (query, node) at ``cosine`` or more, each in both directions, for some queries at a time."""
    n = len(vectors)
    block = max(1, min(512, (1 << 25) // n))
    for begin in range(0, n, block):
        queries = np.arange(begin, min(n, begin + block))
        beam = greedy_search(vectors, graph, vectors[queries], medoid)
        # The query is itself a node, so the search may also set out from there.
        found = np.hstack([beam, queries[:, None]])
        ids = np.unique((np.arange(len(queries))[:, None] * n + found)[found >= 0])
        seen = np.zeros(len(queries) * n, bool)
        while len(ids):
            seen[ids] = True
            near = np.concatenate([
                np.einsum("pd,pd->p", vectors[part // n + begin], vectors[part % n]) >= cosine
                for part in np.array_split(ids, len(ids) // 100_000 + 1)
            ])
            ids = ids[near]
            yield ids // n + begin, ids % n
            following = [np.empty(0, np.int64)]
            for part in np.array_split(ids, len(ids) // 100_000 + 1):
                neighbours = graph[part % n]
                new = ((part // n * n)[:, None] + neighbours)[neighbours >= 0]
                following.append(np.unique(new[~seen[new]]))
            ids = np.unique(np.concatenate(following))


def _centres(vectors: DataFrame, count: int) -> np.ndarray:
    """Sampled vectors that are not alike, as cluster centres; at most MAX_CENTRES."""
    wanted = min(MAX_CENTRES, -(-count // SHARD_VECTORS))
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(4 * wanted).select("vector").toPandas()["vector"]
    chosen = np.empty((0, len(sample.iloc[0])))
    for vector in sample:
        if len(chosen) < wanted and (not len(chosen) or (chosen @ vector).max() < CENTRE_COSINE):
            chosen = np.vstack([chosen, vector])
    return chosen


def _audit(vectors: DataFrame, found: DataFrame, cosine: float) -> float:
    """Share of the links of AUDITED vectors that were found."""
    sample = vectors.orderBy(F.xxhash64("node", F.lit("audit")), "node").limit(AUDITED).select("node", "vector").toPandas()
    nodes, queries = sample["node"].tolist(), np.stack(sample["vector"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = np.stack(batch["vector"]) @ queries.T >= cosine
            yield pd.DataFrame({"node": nodes, "links": batch["copies"].to_numpy() @ near})

    exact = vectors.select("vector", "copies").mapInPandas(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    row = exact.join(found.select("node", F.col("n_links").alias("found")), "node").agg(F.sum(F.col("links") - 1), F.sum("found")).first()
    return 1.0 if not row[0] else row[1] / row[0]


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.95, min_recall: float = 0.9) -> DataFrame:
    """Links and groups of vectors: (vec_id, n_links, component_id, kept).

    ``embeddings`` has vec_id and embedding, all usable ones of one length; other columns are
    ignored. ``n_links`` counts the other vectors found at ``cosine`` or more, ``component_id`` is
    the smallest vec_id reachable through links and ``kept`` marks that vector. Null, empty and zero
    vectors and those with a null or non-finite component link with nothing. Equal vectors are
    searched for once. Raises ValueError if the audit finds less than ``min_recall`` of the links.
    """
    as_double = F.transform("embedding", lambda x: x.cast("double"))
    rows = embeddings.select("vec_id", as_double.alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.withColumn("norm", norm)
    usable = F.coalesce((F.col("norm") > 0) & (F.col("norm") < float("inf")), F.lit(False))
    equal = stored(
        rows.where(usable).groupBy("v", "norm").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .select("node", "copies", F.transform("v", lambda x: x / F.col("norm")).alias("vector"), F.xxhash64("v").alias("hash")),
        "distinct_vectors",
    )
    alone = embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if equal.isEmpty():
        return alone
    centres = _centres(equal, equal.count())

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nearest = np.argsort(-(np.stack(batch["vector"]) @ centres.T), axis=1)[:, :2]
            for own in range(nearest.shape[1]):
                yield batch.assign(shard=nearest[:, own], other=nearest[:, 1 - own] if nearest.shape[1] > 1 else -1)[
                    ["shard", "other", "node", "copies", "vector"]
                ]

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        graph, _ = build_graph(np.stack(rows["vector"]))
        return pd.DataFrame({"node": nodes, "near": [nodes[own[own >= 0]] for own in graph]})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        nodes, copies, other = rows["node"].to_numpy(), rows["copies"].to_numpy(), rows["other"].to_numpy()
        vectors, shard = np.stack(rows["vector"]), rows["shard"].iloc[0]
        graph = np.full((len(nodes), max(1, rows["near"].map(len).max())), -1)
        for i, near in enumerate(rows["near"]):
            at = np.minimum(np.searchsorted(nodes, near), len(nodes) - 1)
            inside = at[nodes[at] == near]
            graph[i, :len(inside)] = inside
        medoid = int((vectors @ vectors.mean(axis=0)).argmax())
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for a, b in links_within(vectors, graph, medoid, cosine):
            # A pair that shares both shards counts in the first alone.
            counts = (a != b) & ~((other[a] == other[b]) & (other[a] >= 0) & (other[a] < shard))
            links += np.bincount(a[counts], copies[b[counts]], len(nodes)).astype(np.int64)
            while (root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, root[a], low)
                np.minimum.at(root, root[b], low)
                root = root[root]
        return pd.DataFrame({"node": nodes, "links": links, "root": nodes[root]})

    members = stored(equal.select("node", "copies", "vector").mapInPandas(assign, MEMBERS), "shard_members")
    lists = members.groupBy("shard").applyInPandas(build, "node long, near array<long>")
    united = stored(lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "adjacency")
    found = stored(
        members.join(united, "node").groupBy("shard").applyInPandas(search, "node long, links long, root long"), "vector_links"
    )
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = stored(
        equal.select("node", "hash", "copies").join(totals, "node")
        .select("node", "hash", (F.col("links") + F.col("copies") - 1).alias("n_links")),
        "vector_totals",
    )
    recall = _audit(equal, linked, cosine)
    if recall < min_recall:
        raise ValueError(f"the search found {recall:.3f} of the audited links, fewer than {min_recall}")
    groups = connected_components(found.where("node != root").select("node", "root"))
    known = linked.join(groups, "node", "left").select("hash", "n_links", F.coalesce("component", "node").alias("component_id"))
    # Equal vectors share their hash, the others join to nothing.
    hashed = rows.select("vec_id", F.when(usable, F.xxhash64("v")).alias("hash"))
    return hashed.join(known, "hash", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
