"""Removal of passages that occur earlier in the corpus, byte by byte, by suffix order.

A byte goes when some string of ``length`` bytes that covers it also starts earlier: in a document with a
smaller doc_id, or further up in the same one. What is left keeps the first copy of everything.

One suffix array over the corpus would need all text in one place. Instead, every window of ``length``
bytes belongs to the lowest of the hashes of the short strings in it, so equal windows belong to
the same hash wherever they occur. Neighbouring windows mostly share their lowest hash and travel as one
*stretch* of text. Hashes found once in the corpus are dropped before any text moves, and of equal stretches
only the first is looked into: all windows of the others are repeats. The stretches left are
dealt out by hash, put into suffix order, and the previous and next smaller position in that order tell
for each suffix whether an earlier one shares ``length`` bytes with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.llm.common import schema_with, stored

LENGTH = 100
#: Bytes of the short strings whose hashes sort the windows.
GRAM = 24
#: Windows of long texts are cut in blocks of this many, which bounds a task's memory.
BLOCK = 1 << 16
#: A hash with more different stretches is not sorted in one task; its windows are compared by digest.
CROWD = 20_000
#: Stretches are put into suffix order in chunks of about this many bytes, a hash always whole. The
#: arrays of a chunk fit into a core's cache.
CHUNK_BYTES = 1 << 18
#: Stretches are looked through for the end of a hash in pieces of this many.
PIECE = 1 << 9

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_PLACE_BITS = np.uint64(20)
_DOC = ["doc_id", "text_key"]


def _words(data: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from each position on as a number; the end is padded with zeros."""
    padded = np.concatenate([data, np.zeros(15, np.uint8)])
    words = np.empty(len(data) + 8, np.uint64)
    for shift in range(8):
        part = padded[shift : shift + (len(padded) - shift) // 8 * 8].view(f"{order}u8")
        words[shift::8][: len(part)] = part[: len(words[shift::8])]
    return words[: len(data)]


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    words = _words(data, "<")
    count = len(data) - GRAM + 1
    mixed = sum((words[8 * i : 8 * i + count] ^ (words[8 * i : 8 * i + count] >> np.uint64(31))) * _ODD[i] for i in range(GRAM // 8))
    mixed ^= mixed >> np.uint64(29)
    mixed *= _ODD[0]
    return mixed ^ (mixed >> np.uint64(32))


@cache
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(_ODD[1])
    up, down = (np.full(size, np.uint64(x)) for x in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    up, down = _power_table(1 << (count - 1).bit_length())
    return up[:count], down[:count]


def stretches(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the windows of a text: hash, digest of the stretch, first window and number of windows.

    The lowest hash counts, of equal ones the first, so the choice depends on a window's bytes alone.
    """
    grams = _gram_hashes(data)
    lowest = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while span < width:
        step = min(span, width - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    place = (lowest & np.uint64((1 << 20) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    windows = np.diff(np.r_[first, len(place)])
    # The sum of a stretch's grams, each times a power for its place in the stretch.
    powers, inverse = _powers(len(grams))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * powers, dtype=np.uint64)])
    digest = (sums[first + windows + width - 1] - sums[first]) * inverse[first]
    return grams[place[first]].view(np.int64), digest.view(np.int64), first, windows


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches of each document: hash, digest, document, start and number of windows."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows, ready = [], [], 0
            for row, text in enumerate(batch.column("text")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for start in range(0, len(data) - length + 1, BLOCK):
                    grams, digest, first, windows = stretches(data[start : start + BLOCK + length - 1], length)
                    found.append((grams, digest, first + start, windows))
                    rows.append(np.full(len(first), row))
                    ready += len(first)
                    if ready > BLOCK:
                        yield _packed(batch, found, rows)
                        found, rows, ready = [], [], 0
            if found:
                yield _packed(batch, found, rows)

    return of_batches


def _packed(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]], rows: list[np.ndarray]) -> pa.RecordBatch:
    at = pa.array(np.concatenate(rows))
    columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(c).take(at) for c in _DOC), *columns], [*_DOC, "gram", "digest", "start", "windows"]
    )


def suffix_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Place of the suffixes at ``starts`` in the order of their first ``length`` bytes; equal ones share it.

    ``length`` is 8 or more. Ranks of short prefixes combine into those of longer ones, so each step sorts plain
    numbers, and only where a longer prefix needs them.
    """
    steps, span = [], 8
    while span < length:
        steps.append(min(span, length - span))
        span += steps[-1]
    needed = [starts]
    for step in reversed(steps):
        marked = np.zeros(len(data), bool)
        marked[needed[0]] = marked[needed[0] + step] = True
        needed.insert(0, np.flatnonzero(marked))
    rank = np.zeros(len(data), np.uint64)
    rank[needed[0]] = np.unique(_words(data, ">")[needed[0]], return_inverse=True)[1]
    for at, step in zip(needed[1:], steps):
        rank[at] = np.unique((rank[at] << np.uint64(32)) | rank[at + step], return_inverse=True)[1]
    return rank[starts]


def _smaller(position: np.ndarray, same: np.ndarray, step: int) -> np.ndarray:
    """For each place in suffix order the nearest one before (or after) it whose position is smaller, -1 if none.

    Only places that share the ranked prefix are looked at. Whatever lies between a place and its
    candidate is larger than both, so a candidate that is too large points to the next one.
    """
    places = np.arange(len(position)) + step
    inside = (places >= 0) & (places < len(position))
    near = np.where(inside & (same[np.clip(places, 0, len(position) - 1)] == same), places, -1)
    wrong = np.flatnonzero((near >= 0) & (position[near] > position))
    while len(wrong):
        near[wrong] = near[near[wrong]]
        wrong = wrong[(near[wrong] >= 0) & (position[near[wrong]] > position[wrong])]
    return near


def has_previous_factor(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the longest previous factor at each start, among the strings at all starts, has ``length`` bytes.

    The longest match with an earlier suffix is with the previous or the next smaller position in
    suffix order. Positions are those in ``data``; every start has ``length`` bytes after it.
    """
    rank = suffix_ranks(data, starts, length)
    order = np.argsort(rank)
    position, same = starts[order], rank[order]
    earlier = np.zeros(len(starts), bool)
    earlier[order] = (_smaller(position, same, -1) >= 0) | (_smaller(position, same, 1) >= 0)
    return earlier


def _runs(covered: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of covered windows that follow one another."""
    at = np.flatnonzero(covered)
    gap = np.flatnonzero(np.r_[True, np.diff(starts[at]) != 1, True]) if len(at) else np.zeros(1, np.int64)
    return at[gap[:-1]], at[gap[1:] - 1]


def _searched(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated windows of the stretches, which arrive in order of hash, document and start."""
    def of_chunk(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        # Equal rows of the input bring their stretches twice, next to each other.
        facts = np.stack([table.column(c).to_numpy() for c in ("gram", "text_key", "start")])
        table = table.filter(pa.array(np.r_[True, (facts[:, 1:] != facts[:, :-1]).any(axis=0)])).combine_chunks()
        texts = table.column("bytes").chunk(0)
        data = np.frombuffer(b"".join(x.as_py() for x in texts), np.uint8)
        sizes = pc.binary_length(texts).to_numpy()
        offsets = np.r_[0, np.cumsum(sizes)[:-1]]
        windows = sizes - length + 1
        owner = np.repeat(np.arange(len(sizes)), windows)
        inside = np.arange(len(owner)) - np.repeat(np.r_[0, np.cumsum(windows)[:-1]], windows)
        starts = offsets[owner] + inside
        first, last = _runs(has_previous_factor(data, starts, length), starts)
        begin = table.column("start").to_numpy()[owner[first]] + inside[first]
        at = pa.array(owner[first])
        return pa.RecordBatch.from_arrays(
            [*(table.column(c).chunk(0).take(at) for c in _DOC), pa.array(begin), pa.array(begin + last - first + length)],
            [*_DOC, "begin", "end"],
        )

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for piece in (batch.slice(i, PIECE) for batch in batches for i in range(0, batch.num_rows, PIECE)):
            waiting.append(piece)
            size += pc.sum(pc.binary_length(piece.column("bytes"))).as_py()
            grams = piece.column("gram").to_numpy()
            if size >= CHUNK_BYTES and grams[0] != grams[-1]:
                # The last hash may go on in the next piece.
                done = int(np.flatnonzero(grams != grams[-1])[-1]) + 1
                yield of_chunk([*waiting[:-1], piece.slice(0, done)])
                waiting, size = [piece.slice(done)], 0
        if waiting:
            yield of_chunk(waiting)

    return of_batches


def _texts_of(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes of stretches, cut from their documents."""
    def packed(batch: pa.RecordBatch, rows: list[int], facts: list[pa.Array], cuts: list[bytes]) -> pa.RecordBatch:
        at, wanted = pa.array(rows), pa.concat_arrays(facts)
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(at) for c in _DOC), *(wanted.field(c) for c in ("gram", "kinds", "start")), pa.array(cuts, pa.binary())],
            [*_DOC, "gram", "kinds", "start", "bytes"],
        )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, facts, cuts = [], [], []
            for row, (text, places) in enumerate(zip(batch.column("text"), batch.column("places"))):
                data, wanted = memoryview(text.as_buffer()), places.values
                starts, windows = (wanted.field(c).to_numpy() for c in ("start", "windows"))
                cuts += [bytes(data[a:b]) for a, b in zip(starts.tolist(), (starts + windows + length - 1).tolist())]
                facts.append(wanted)
                rows += [row] * len(wanted)
                if len(cuts) > BLOCK:
                    yield packed(batch, rows, facts, cuts)
                    rows, facts, cuts = [], [], []
            if cuts:
                yield packed(batch, rows, facts, cuts)

    per_doc = places.groupBy(*_DOC).agg(F.collect_list(F.struct("gram", "kinds", "start", "windows")).alias("places"))
    schema = schema_with(docs.select(*_DOC), "gram long, kinds long, start long, bytes binary")
    return _with(docs, per_doc, "inner").mapInArrow(cut_out, schema)


def _with(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the document, where null doc_ids are equal."""
    other = right.withColumnsRenamed({c: f"_{c}" for c in _DOC})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key"))
    return left.join(other, same, how).drop("_doc_id", "_text_key")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of bytes that also occur earlier: (doc_id, text_key, begin, end), which may overlap.

    ``docs`` has doc_id, text_key and text as bytes.
    """
    cut = docs.mapInArrow(_cut(length), schema_with(docs.select(*_DOC), "gram long, digest long, start long, windows long"))
    shared = stored(cut.select("gram").groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "shared_grams")
    repeats = stored(cut.join(shared, "gram"), "stretches")
    here = F.struct(*_DOC, "start")
    firsts = stored(
        repeats.groupBy("gram", "digest").agg(F.min(F.struct(here.alias("at"), "windows")).alias("first"), F.count("*").alias("n")),
        "first_stretches",
    )
    copies = repeats.join(firsts.where("n > 1").select("gram", "digest", "first.at"), ["gram", "digest"]).where(here > F.col("at"))
    whole = copies.select(*_DOC, F.col("start").alias("begin"), (F.col("start") + F.col("windows") + length - 1).alias("end"))

    kinds = stored(firsts.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1"), "mixed_grams")
    mixed = firsts.join(kinds, "gram").select("gram", "kinds", "first.at.*", "first.windows")
    texts = stored(_texts_of(docs, mixed, length), "stretch_texts")
    span_schema = schema_with(docs.select(*_DOC), "begin long, end long")
    few = texts.where(F.col("kinds") <= CROWD).drop("kinds")
    dealt = few.repartition("gram").sortWithinPartitions("gram", *_DOC, "start")
    sorted_out = dealt.mapInArrow(_searched(length), span_schema)
    return whole.unionByName(sorted_out).unionByName(_crowded_spans(texts.where(F.col("kinds") > CROWD), length))


def _crowded_spans(texts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of hashes with very many different stretches, compared one by one by their digest."""
    shifts = texts.select(*_DOC, "start", "bytes", F.explode(F.expr(f"sequence(0, length(bytes) - {length})")).alias("shift"))
    windows = stored(
        shifts.select(*_DOC, (F.col("start") + F.col("shift")).alias("begin"), F.md5(F.expr(f"substring(bytes, shift + 1, {length})")).alias("window")),
        "windows",
    )
    here = F.struct(*_DOC, "begin")
    first = windows.groupBy("window").agg(F.min(here).alias("at"), F.count("*").alias("n")).where("n > 1")
    return windows.join(first, "window").where(here > F.col("at")).select(*_DOC, "begin", (F.col("begin") + length).alias("end"))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without the bytes that earlier text repeats: (doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256).

    ``docs`` has doc_id and text; other columns are ignored. ``length`` is at least 25. ``kept`` holds the remaining bytes, which may cut a
    character in two, ``n_spans`` the number of separate pieces removed. Strings are judged on the input,
    so a passage goes even if its earlier copy is removed as well for another reason.

    Null and empty texts, and texts under ``length`` bytes, lose nothing. Texts of any length are searched whole.
    Equal rows count as one document and do not remove each other; different texts with one doc_id come in a
    fixed order. A null doc_id comes before all others. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = docs.select("doc_id", F.hash("text").alias("text_key"), text.alias("text"))
    spans = repeated_spans(docs, length)
    per_doc = spans.groupBy(*_DOC).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, bytes, str]] = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data, kept, end, n_spans = text.as_py(), [], 0, 0
                for begin, until in sorted((s["begin"], s["end"]) for s in spans.as_py() or ()):
                    if begin > end or not n_spans:
                        kept.append(data[end:begin])
                        n_spans += 1
                    end = max(end, until)
                kept.append(data[end:])
                left = b"".join(kept)
                rows.append((len(data), len(data) - len(left), n_spans, left, hashlib.sha256(left).hexdigest()))
            names = ["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    schema = schema_with(docs.select("doc_id"), "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    return _with(docs, per_doc, "left").mapInArrow(removed, schema)
