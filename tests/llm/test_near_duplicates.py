"""SimHash groups, embedding groups, repeated lines and components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from citescope.llm import simhash
from citescope.llm.common import connected_components
from citescope.llm.embedding_dedup import near_duplicate_vectors
from citescope.llm.line_dedup import repeated_lines, similar_lines, without_repeated_lines

DOCS = "doc_id long, text string, lang string, fp string"


def _groups(nodes, linked):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-500, 500), 120)
    edges = list(zip(ids[:60], ids[1:61])) + [(ids[70], x) for x in ids[71:100]] + [(ids[110], ids[110])]
    expected = {n: r for n, r in _groups(ids, edges).items() if n != ids[110] and any(n in e for e in edges)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _texts():
    rng = random.Random(5)
    words = [f"word{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice((40, 300)))) for _ in range(25)]
    near = [t.replace(rng.choice(t.split()), "changed", 1) for t in base for _ in range(6)]
    odd = [None, "", "  \t\n", "One", "one", "two words", "É é\x0bÉ", "x" * 5000, base[0], base[0].upper()]
    return base + near + odd


@pytest.mark.parametrize("crowd", [simhash.CROWD, 1])
def test_simhash_groups_equal_brute_force(spark, monkeypatch, crowd):
    # With a crowd of one, every link goes the way that avoids pairs.
    monkeypatch.setattr(simhash, "CROWD", crowd)
    texts = dict(enumerate(_texts(), start=3))
    prints = {i: _plain_fingerprint(t) for i, t in texts.items()}
    linked = [(a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert any(prints[a] != prints[b] for a, b in linked)
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in texts.items()], DOCS)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    roots = _groups(texts, linked)
    assert got == {i: (f"{prints[i]:016x}", roots[i]) for i in texts}


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d", "en", "x"), (2, "A b c d", "en", "y"), (3, "quite another text", None, None), (3, "quite another text", None, None), (None, "z", None, None)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, DOCS))
    assert sorted(kept.collect(), key=str) == sorted([rows[0], rows[2], rows[4]], key=str) and kept.columns == ["doc_id", "text", "lang", "fp"]
    assert simhash.keep_one_per_group(spark.createDataFrame([], DOCS)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = np.vstack([centres, np.repeat(centres[:5], 40, axis=0) + rng.normal(0, 0.12, (200, 16)), centres[:3]])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("nan")] * 16, 1), (904, [], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, node int")
    got = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    exact = vectors.astype(np.float32).astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    near = exact @ exact.T >= 0.95
    roots = _groups(range(len(rows)), [(a, b) for a, b in zip(*np.nonzero(near)) if a < b])
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.9 * (near.sum() - len(rows)) <= found <= near.sum() - len(rows)
    assert all(got[i].n_links < near[i].sum() for i in range(len(rows)))
    assert all(got[i].component_id == roots[i] and got[i].kept == (roots[i] == i) for i in range(len(rows)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 905))
    assert near_duplicate_vectors(df.where("vec_id >= 900")).count() == 5


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_lines_equal_brute_force(spark):
    rng = random.Random(11)
    lines = {"".join(rng.choices("abcé ", k=rng.choice([11, 12, 13, 20, 22, 23, 24, 25, 26, 30, 34]))) for _ in range(40)}
    for line in list(lines):
        for _ in range(6):
            chars = list(line)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(chars))
                chars[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "b"])
            lines.add("".join(chars))
    keyed = dict(enumerate(sorted(lines)))
    rows = spark.createDataFrame(list(keyed.items()), "key long, line string")
    got = {tuple(sorted(r)) for r in similar_lines(rows).collect()}
    allowed = lambda a, b: (min(len(a), len(b)) >= 12) + (min(len(a), len(b)) >= 24)
    near = {(a, b): _distance(keyed[a], keyed[b]) for a in keyed for b in keyed if a < b}
    expected = {(a, b) for (a, b), edits in near.items() if 0 < edits <= allowed(keyed[a], keyed[b])}
    assert got == expected and {near[pair] for pair in expected} == {1, 2}


def test_prefilter_loses_no_match(spark):
    from pyspark.sql import functions as F

    from citescope.llm.prefilter import mark_possible

    values = spark.range(20_000).select(F.xxhash64("id").alias("v"))
    rows = spark.range(100_000).select("id", F.xxhash64("id").alias("h"))
    passed = mark_possible(rows, "h", values, "maybe").where("maybe")
    assert passed.where("id < 20000").count() == 20_000 and passed.count() < 35_000
    assert mark_possible(rows, "h", values.limit(0), "maybe").where("maybe").isEmpty()


def test_repeated_lines_are_taken_out(spark):
    # Made-up notices for the test.
    notice = "All rights reserved by the author, 2020"
    rows = [(1, f"One\n{notice}\n\nend", None, None), (2, f"{notice[:-1]}1 \nTwo\nend", None, None), (3, None, None, None), (4, "", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: (r.lines, r.repeated) for r in repeated_lines(docs).collect()}
    assert got == {1: (3, []), 2: (3, [0, 2]), 3: (0, []), 4: (0, [])}
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == {1: rows[0][1], 2: "Two", 3: None, 4: ""}
    assert repeated_lines(docs.limit(0)).count() == 0
