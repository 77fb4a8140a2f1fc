"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the bag of its character n-grams (3 to 6 bytes inside one word, white space
marking the word's ends). Every n-gram hashes to one of ``buckets`` embedding rows; the
rows are averaged over the text and a two-class softmax reads the average. Embeddings and
softmax are trained together, so a misspelt or inflected word that was never seen still
shares the n-gram vectors of the words it resembles.

The model is trained on a bounded sample of labelled documents (``sample_size``) in numpy
and has a fixed size (``buckets``). Scoring is one pass over the documents with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.llm.common import word_blocks

NGRAMS = (3, 4, 5, 6)


@dataclass(frozen=True)
class Training:
    """How the classifier is trained; every field is a fixed bound, whatever the corpus holds."""

    buckets: int = 1 << 16
    dimensions: int = 4
    #: Labelled documents to learn from, up to half of them toxic.
    sample_size: int = 6_000
    #: Batches to learn from, so that a small sample is read more often.
    steps: int = 480
    batch: int = 128
    #: A few insults are a small part of a text's average, so their vectors must grow fast.
    rate: float = 2.0
    seed: int = 7


def pieces(text: str | None) -> Iterator[bytes]:
    """The text in lower case with single spaces, each piece opened and closed by a space."""
    for words in word_blocks(text):
        yield b" " + b" ".join(words) + b" "


def ngram_buckets(piece: bytes, buckets: int) -> np.ndarray:
    """Bucket of every n-gram of the piece that lies within one word and its two boundaries."""
    codes = np.frombuffer(piece, dtype=np.uint8)
    spaces = np.concatenate(([0], np.cumsum(codes == 32, dtype=np.int32)))
    rolling = codes.astype(np.uint32)
    found = []
    for n in range(2, max(NGRAMS) + 1):
        count = len(codes) - n + 1
        if count <= 0:
            break
        rolling = rolling[:count] * np.uint32(16777619) ^ codes[n - 1:]
        if n in NGRAMS:
            inside = spaces[n - 1:n - 1 + count] == spaces[1:1 + count]
            hashed = rolling[inside] * np.uint32(2654435761)
            found.append((hashed >> np.uint32(8)) % np.uint32(buckets))
    return np.concatenate(found).astype(np.int32) if found else np.empty(0, np.int32)


def shares_of(text: str | None, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The text's average as sparse weights: bucket ids and their share of all n-grams."""
    ids, counts = np.empty(0, np.int32), np.empty(0, np.float64)
    for piece in pieces(text):
        more, times = np.unique(ngram_buckets(piece, buckets), return_counts=True)
        ids, place = np.unique(np.concatenate([ids, more]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), len(ids))
    return ids.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: each bucket's embedding already read by the softmax, and its bias."""

    logits: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic, from 0 to 1; a text without words gets the bias alone."""
        total, n = 0.0, 0
        for piece in pieces(text):
            found = ngram_buckets(piece, len(self.logits))
            total, n = total + float(self.logits[found].sum(dtype=np.float64)), n + len(found)
        return float(1.0 / (1.0 + np.exp(-np.clip(self.bias + total / max(n, 1), -60, 60))))


def fit(
    ids: list[np.ndarray], shares: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, how: Training
) -> ToxicityModel:
    """Train embeddings and softmax together by AdaGrad on the weighted cross-entropy.

    ``ids`` and ``shares`` are the sparse averages of texts with at least one n-gram.
    """
    rng = np.random.default_rng(how.seed)
    # From zero, so that n-grams never seen in training say nothing.
    embedding = np.zeros((how.buckets, how.dimensions), np.float32)
    softmax = rng.normal(0, 1, (how.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen, seen_softmax, seen_bias = np.full(how.buckets, 1e-8, np.float32), np.float32(1e-8), np.float32(1e-8)
    target = np.stack([1 - toxic, toxic], axis=1).astype(np.float32)
    order = np.empty(0, np.int64)
    for _ in range(how.steps if len(ids) else 0):
        order = order if len(order) else rng.permutation(len(ids))
        chosen, order = order[:how.batch], order[how.batch:]
        lengths = np.array([len(ids[i]) for i in chosen])
        columns, values = np.concatenate([ids[i] for i in chosen]), np.concatenate([shares[i] for i in chosen])
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        average = np.add.reduceat(embedding[columns] * values[:, None], starts, axis=0)
        scores = average @ softmax + bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (scores / scores.sum(axis=1, keepdims=True) - target[chosen]) * weight[chosen, None] / len(chosen)
        back = np.repeat((error @ softmax.T).astype(np.float32), lengths, axis=0) * values[:, None]
        change = np.stack([np.bincount(columns, back[:, k], how.buckets) for k in range(how.dimensions)], axis=1)
        seen += (change**2).mean(axis=1)
        embedding -= (how.rate * change / np.sqrt(seen)[:, None]).astype(np.float32)
        step = average.T @ error
        seen_softmax, seen_bias = seen_softmax + (step**2).mean(), seen_bias + (error.sum(0) ** 2).mean()
        softmax -= (how.rate * step / np.sqrt(seen_softmax)).astype(np.float32)
        bias -= (how.rate * error.sum(0) / np.sqrt(seen_bias)).astype(np.float32)
    return ToxicityModel(embedding @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> ToxicityModel:
    """Fit the classifier on labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1). Labels that are null
    or whose document is missing are passed over, a document labelled more than once counts
    as toxic if any label says so, and texts without words teach nothing. The sample holds up
    to ``how.sample_size`` documents, evenly from both classes and weighted back to the share
    each class has among all labels, so a score reads as a probability. Without any label of
    one kind the model scores by the other alone.
    """
    known = docs.select("doc_id").join(
        labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "doc_id"
    ).distinct()
    totals = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    order = [F.xxhash64("doc_id", F.lit(how.seed)), F.col("doc_id")]
    half = how.sample_size // 2
    room = {1: max(half, how.sample_size - totals.get(0, 0)), 0: max(half, how.sample_size - totals.get(1, 0))}
    sample = known.where("toxic = 1").orderBy(*order).limit(room[1]).union(
        known.where("toxic = 0").orderBy(*order).limit(room[0])
    )
    taken = {k: min(totals.get(k, 0), room[k]) for k in (0, 1)}
    weights = {k: totals.get(k, 0) / sum(totals.values()) * sum(taken.values()) / taken[k] for k in (0, 1) if taken[k]}

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shares_of(t, how.buckets) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"], "ids": [x[0] for x in found], "shares": [x[1] for x in found],
            })

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [r for batch in batches for r in zip(batch["doc_id"], batch["toxic"], batch["ids"], batch["shares"]) if len(r[2])]
        rows.sort(key=lambda r: r[0])
        toxic = np.array([r[1] for r in rows], dtype=np.int64)
        weight = np.array([weights[t] for t in toxic], dtype=np.float32)
        model = fit([r[2] for r in rows], [r[3] for r in rows], toxic, weight, how)
        yield pd.DataFrame({"logits": [model.logits.tolist()], "bias": [model.bias]})

    # At most sample_size ids: a bounded broadcast, and a bounded number of rows for the one training task.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    averages = texts.mapInPandas(features, "doc_id long, toxic int, ids array<int>, shares array<float>")
    row = averages.repartition(1).mapInPandas(train, "logits array<float>, bias double").first()
    return ToxicityModel(np.array(row["logits"], np.float32), row["bias"])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get the model's base rate."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype("float64")

    return score(text)
