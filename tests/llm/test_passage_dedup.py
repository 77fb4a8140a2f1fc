"""Removed passages against a search of every string in every earlier position."""

import hashlib
import random

import numpy as np

from citescope.llm import passage_dedup
from citescope.llm.passage_dedup import has_previous_factor, remove_repeated_passages

SCHEMA = "doc_id long, text string, text_key string, start int"


def _plain(docs, length):
    """Rows as the operator gives them, by a set of all strings seen so far."""
    seen, out = set(), []
    for doc_id, data in docs:
        covered = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                covered[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        spans = sum(c and not before for before, c in zip(b"\0" + covered, covered))
        left = bytes(b for b, c in zip(data, covered) if not c)
        out.append((doc_id, len(data), sum(covered), spans, left, hashlib.sha256(left).hexdigest()))
    return out


def _texts(seed):
    """Random words with shared, changed and overlapping passages, runs of one letter and very short texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(n) for n in (16, 20, 25, 60, 400)]
    texts = ["", "a", "é" * 50, "x" * 99, "x" * 100, "y" * 700, "y" * 130, "ab" * 200, "ba" * 90]
    for _ in range(120):
        parts = [prose(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            a = rng.randrange(len(passage) // 2)
            parts += [passage[a : a + rng.randint(60, 3000)], rng.choice(["", prose(5)])]
        texts.append("".join(parts))
    texts += texts[20:40] + ["z".join(t.split("a")) for t in texts[40:50]]
    rng.shuffle(texts)
    return texts


def _check(spark, texts):
    rows = [(i, t, "clashing name", 7) for i, t in enumerate(texts)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5))
    expected = _plain([(i, (t or "").encode()) for i, t in enumerate(texts)], passage_dedup.LENGTH)
    assert sorted((r[0], r[1], r[2], r[3], bytes(r[4]), r[5]) for r in got.collect()) == expected


def test_removed_bytes_equal_a_plain_search(spark):
    _check(spark, [*_texts(1), None])


def test_a_hash_with_many_stretches_and_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "CROWD", 3)
    monkeypatch.setattr(passage_dedup, "BLOCK", 150)
    monkeypatch.setattr(passage_dedup, "CHUNK_BYTES", 500)
    _check(spark, _texts(2))


def test_previous_factors_of_a_short_text():
    data = np.frombuffer(b"banana bandana banana bandanana banana bananas", np.uint8)
    starts = np.arange(len(data) - 8)
    plain = [data[i : i + 9].tobytes() in {data[j : j + 9].tobytes() for j in range(i)} for i in starts]
    assert has_previous_factor(data, starts, 9).tolist() == plain and any(plain)


def test_repeated_rows_null_ids_and_no_rows(spark):
    long = " ".join(map(str, range(100)))
    rows = [(1, long, "", 0), (1, long, "", 0), (None, long[:150], "", 0), (2, long, "", 0), (3, None, "", 0)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in got.collect()) == [
        (0, 0, 0), (1, 150, 1), (1, 150, 1), (2, len(long), 1), (3, 0, 0),
    ]
    empty = remove_repeated_passages(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == [] and empty.columns == got.columns
