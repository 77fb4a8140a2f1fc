"""Archives, licences, toxicity, language-model scores, leaks, mix and shards on hand-made rows."""

import base64
import hashlib
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from citescope.llm import decontamination, license_scan, mixing, sharding, toxicity, warc

DOCS = "doc_id long, text string, source string, size string"


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, "clash") for i, t in enumerate(texts)], DOCS)


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/1", "<p>é\r\n\r\n</p>"), (2, "http://a/2\r\nX: y", "<p>é\r\n\r\n</p>"), (3, None, None), (4, "u", ""), (5, "u", "long " * 50_000)]
    df = spark.createDataFrame([(*p, 7) for p in pages], "page_id long, url string, html string, offset long")
    index = warc.write_archives(df, f"{scratch}/all")
    got = {r.page_id: r for r in warc.read_records(index, f"{scratch}/all").collect()}
    refers = {1: 2, 3: 4}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("revisit", refers[page_id]) if page_id in refers else ("response", None))
        assert row.payload == (None if page_id in refers else payload)
    one = warc.read_records(index.where("page_id = 5"), f"{scratch}/all").collect()
    assert [r.page_id for r in one] == [5]
    large_only = warc.write_archives(df, f"{scratch}/large", revisit_from=10)
    assert {r.page_id for r in large_only.where("record_type = 'revisit'").collect()} == {1}
    assert warc.write_archives(df.limit(0), f"{scratch}/none").count() == 0


def test_ranges_close_together_are_read_at_once():
    ranges = [("a", 0, 10), ("a", 20, 10), ("a", 1 << 20, 5), ("b", 0, 9 << 20), ("b", 9 << 20, 1)]
    assert [(f, s, e, len(p)) for f, s, e, p in warc.joined_ranges(ranges)] == [
        ("a", 0, 30, 2), ("a", 1 << 20, (1 << 20) + 5, 1), ("b", 0, 9 << 20, 1), ("b", 9 << 20, (9 << 20) + 1, 1)
    ]


def test_licences_are_stated_or_inherited(spark):
    files = [
        ("p/LICENSE", "Released under the MIT License."), ("p/src/a.txt", "code"), ("p/src/deep/b.txt", None),
        ("p/src/deep/LICENSE.txt", "Licensed under the Apache License, Version 2.0"), ("p/c.txt", "text\nThis work is licensed under the GNU General Public License, version 3."),
        ("pq/d.txt", "The licence of a driver is checked by the public officer."), ("top.txt", ""), (None, "x"),
    ]
    got = {r.path: (r.license, r.inherited_from) for r in license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "p/LICENSE": ("MIT", None), "p/src/a.txt": ("MIT", "p"), "p/src/deep/b.txt": ("Apache-2.0", "p/src/deep"),
        "p/src/deep/LICENSE.txt": ("Apache-2.0", None), "p/c.txt": ("GPL-3.0", None), "pq/d.txt": (None, None), "top.txt": (None, None), None: (None, None),
    }
    assert license_scan.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train_toxicity(docs, labels.where(~held))
    scored = docs.join(labels.where(held), "doc_id").select("toxic", (toxicity.toxicity_score(model, F.col("text")) >= 0.3).alias("hit"))
    n = {(r.toxic, r.hit): r["count"] for r in scored.groupBy("toxic", "hit").count().collect()}
    assert n[1, True] / (n[1, True] + n.get((1, False), 0)) > 0.9
    assert n.get((0, True), 0) / (n.get((0, True), 0) + n[0, False]) < 0.03
    odd = spark.createDataFrame([(None,), ("",), ("a",), ("x" * 2_000_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity_score(model, F.col("text"))).collect())


def test_toxicity_without_labels_scores_all_alike(spark):
    model = toxicity.train_toxicity(_docs(spark, ["a b", None]), spark.createDataFrame([(0, None), (9, 1)], "doc_id long, toxic int"))
    assert 0 <= model.score("any text") <= 1


def test_leaks_also_with_other_values(spark):
    # Made-up questions for the test.
    items = [(0, "If Anna has 12 apples and gives 5 apples to Ben, how many apples does Anna have left now?"), (1, "too short"), (2, None)]
    texts = [
        "intro words " + items[0][1] + " and more", "If Carl has 90 apples and gives 7 apples to Dora, how many apples does Carl have left now?",
        "If Carl has 90 apples and gives 7 apples to Dora, how many apples does Emma have left now?", "too short", None, "",
        "a clean text about apples and how many of them people have left over from the autumn", "gives 5 apples to -- Ben: how MANY apples",
    ]
    got = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_leaks(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert set(got) == {(0, 0), (1, 0), (7, 0)} and got[0, 0] == got[7, 0] == 0 and got[1, 0] > 0
    clean = decontamination.without_leaks(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 5, 6] and clean.columns == ["doc_id", "text", "source", "size"]


def _leaks(spark, texts, items):
    found = decontamination.find_leaks(_docs(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r.doc_id, r.item_id): (r.windows, r.changed) for r in found.collect()}


def test_leaks_in_any_letter_case(spark):
    # A made-up question for the test.
    item = "Anna walks to Rome with Ben and Carl, when does she arrive?"
    assert _leaks(spark, [item, item.upper(), item.lower(), item.title()], [item]) == {(i, 0): (5, 0) for i in range(4)}


def test_equal_passages_leak_whatever_follows(spark):
    # Made-up questions for the test.
    item = "The old mill grinds 12 sacks of grain and 12 sacks of rye. How long does it run?"
    texts = [
        "see how The old mill grinds 12 sacks of grain. Nobody knows why", "sacks of grain and 12 sacks of rye. Who pays?",
        item.replace("and 12", "and 13"), "The old mill grinds 12 sacks of flour and salt",
    ]
    assert {d for d, _ in _leaks(spark, texts, [item])} == {0, 1, 2}


def test_many_leaks_in_a_long_document(spark):
    """Made-up words; the item stands in a text of 66,000 words 200 times."""
    item = " ".join(f"q{i}x" for i in range(30))
    text = " ".join(f"{item} " + " ".join(f"w{part}y{i}" for i in range(300)) for part in range(200))
    assert _leaks(spark, [text], [item]) == {(0, 0): (23, 0)}


def test_lists_leak_only_with_equal_values(spark):
    # Made-up questions and lists for the test.
    items = [
        "what follows 1 2 4 7 11 16 22 29 37 46 56 67 79", "who of Ann and Bob and Cem and Dee and Eve and Flo and Gus wins?",
        "Tom has 3 apples, Ann has 5 apples, Ben has 7 apples",
    ]
    texts = [
        "table " + " ".join(map(str, range(100, 150))), "A TEXT IN CAPITALS THAT GOES ON AND ON FOR MANY MORE WORDS THAN TWELVE",
        "Hal and Ida and Jan and Kim and Lea and Max and Ned and Oda", "row 2 4 7 11 16 22 29 37 end",
        "Hal has 4 apples, Ida has 6 apples, Jan has 8 apples",
    ]
    assert set(_leaks(spark, texts, items)) == {(3, 0), (4, 2)}


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), s, None) for i, s in enumerate(["a"] * 900 + ["b"] * 500 + [None] * 300 + ["é"] * 50)] + [(5000, None, "a", None), (5001, "x", "only", None)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.mix_plan(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    weights = {s: w for s, w in zip(["a", "b", "only", "é", None], [3, 1, 2, 3, 1])}
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    free = {s for s in sizes if target[s] < 2 * sizes[s] - 1e-6}
    assert len({round(target[s] / weights[s], 6) for s in free}) == 1
    assert all(target[s] <= weights[s] * min(target[f] / weights[f] for f in free) + 1e-6 for s in sizes)
    assert all(abs(taken[s] - target[s]) <= 4 for s in sizes)
    mixed = mixing.mix_documents(docs)
    copies = Counter(r.doc_id for r in mixed.collect())
    assert copies == Counter({r.doc_id: r.copies for r in plan if r.copies}) and mixed.columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_shards_fit_and_only_large_ones_split(spark, scratch):
    rows = [(i, "x" * (i % 90), "s", None) for i in range(3000)] + [(7000, "y" * 5000, None, None), (7001, None, None, None)] + [(8000, "z" * 100, None, None)] * 60
    sharded = sharding.assign_shards(spark.createDataFrame(rows, DOCS), 2000)
    got = sharded.collect()
    assert len(got) == len(rows) and sharded.columns == ["doc_id", "text", "source", "size", "shard", "shard_bytes", "doc_bytes"]
    total = Counter()
    for r in got:
        total[r.shard] += len(r.text or "")
    assert [s for s, n in total.items() if n > 2000] == [r.shard for r in got if r.doc_id == 7000]
    for name in (s for s in total if s.startswith("h") and "-" not in s and len(s) > 1):
        # The parent would have been too large.
        assert sum(len(r.text or "") for r in got if r.shard.startswith(name[:-1])) > 2000
    sharding.write_shards(sharded, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)
    assert sharding.assign_shards(spark.createDataFrame([], DOCS)).count() == 0


def test_texts_that_hashes_cannot_separate_keep_the_limit(spark):
    rows = [(1, "a" * 5000, "s", None)] * 3 + [(2, "b" * 900, "s", None)] * 7 + [(2, "c" * 1100, "s", None)] * 2
    rows += [(None, "d" * 300, None, None)] * 20 + [(None, None, None, None)] * 5 + [(i, "e" * 50, "s", None) for i in range(10, 90)]
    docs = spark.createDataFrame(rows, DOCS)
    got = sharding.assign_shards(docs, 2000).collect()
    assert Counter(r[:4] for r in got) == Counter(rows)
    total = Counter()
    for r in got:
        total[r.shard] += r.doc_bytes
    assert all(r.shard_bytes == total[r.shard] for r in got)
    assert sorted(n for n in total.values() if n > 2000) == [5000] * 3
    again = sharding.assign_shards(docs.repartition(5), 2000).collect()
    assert Counter((r.doc_id, r.text, r.shard) for r in again) == Counter((r.doc_id, r.text, r.shard) for r in got)


def test_archives_are_read_by_several_tasks(spark, scratch):
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "repeat(uuid(), 20) AS html")
    records = warc.read_records(warc.write_archives(pages, f"{scratch}/many"), f"{scratch}/many")
    assert records.select(F.spark_partition_id().alias("task"), "page_id").groupBy("task").count().count() > 1
    assert records.select("page_id").distinct().count() == 400
