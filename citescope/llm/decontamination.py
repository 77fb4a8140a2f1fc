"""Find documents that hold benchmark items, also items with other numbers, names or units.

Texts are reduced to templates: words in lower case without punctuation, with typed
placeholders for numbers, capitalised words and units of measure. Windows of eight words are
hash-joined to those of the benchmark twice: by the words in lower case, which finds copies in any
letter case, and by their template. The words behind the placeholders are then compared: a
re-parameterised question replaces each value by one other value throughout, while chance matches
replace them at random.

Only built-in SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.llm.common import stored

WINDOW = 8
#: A passage with changed values must share this many consecutive windows, or all of a shorter item's.
CHANGED_WINDOWS = 5
#: One of its windows must hold this many words that are no placeholders, not all the same, as
#: lists of numbers or names would match any other list.
FIXED_WORDS = 3
#: Benchmark passages are joined in blocks of about this many, which bounds each broadcast.
BLOCK_PASSAGES = 100_000

# Placeholders are private-use characters, which no regular text holds.
NUMBER, NAME, UNIT = "\ue001", "\ue002", "\ue003"
#: Units of measure and money, recognised after a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches feet yards miles meters metres kilometers kilometres "
    "mg g kg lb lbs oz tons tonnes grams kilograms pounds ounces ml l liters litres gallons "
    "s sec min h hr hrs ms seconds minutes hours days weeks months years "
    "mph kmh k c f degrees percent v w kw kwh j n pa hz usd eur gbp dollars cents euros"
).split()


def _spaced(text: Column) -> Column:
    """Words between single spaces, opening and closing with one, without punctuation around words."""
    gap = r"[\p{P}\p{S}]*[\x20\x09-\x0D][\p{P}\p{S}\x20\x09-\x0D]*"
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), gap, " ")


def with_templates(texts: DataFrame, key: str, text: str = "text") -> DataFrame:
    """(key, words, template): the words of each text and, at the same places, its template."""
    spaced = texts.select(F.col(key), _spaced(F.col(text)).alias("spaced"))
    template = F.regexp_replace("spaced", r" \p{Lu}[^ ]*", f" {NAME}")
    template = F.regexp_replace(template, r" \p{N}[^ ]*", f" {NUMBER}")
    template = F.regexp_replace(F.lower(template), f"{NUMBER} (?:{'|'.join(UNITS)})(?= )", f"{NUMBER} {UNIT}")
    cut = lambda c: F.split(F.btrim(c), " ")
    return spaced.select(key, cut(F.lower("spaced")).alias("words"), cut(template).alias("template"))


def _hash(words: str, at: Column) -> Column:
    """Hash of the window that starts at ``at`` (from 0)."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(WINDOW)])


def window_hashes(templates: DataFrame) -> DataFrame:
    """Each text's windows by start ``at`` (from 0) and ``hash``: of the words, and of the template where it differs."""
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - WINDOW))
    rows = templates.where(F.size("words") >= WINDOW).select("*", starts.alias("at"))
    rows = rows.select("*", _hash("words", F.col("at")).alias("by_words"), _hash("template", F.col("at")).alias("by_template"))
    both = F.array("by_words", F.when(F.col("by_template") != F.col("by_words"), F.col("by_template")))
    return rows.select(*templates.columns, "at", F.explode(both).alias("hash")).where("hash is not null")


def item_passages(benchmark: DataFrame) -> DataFrame:
    """Passages to look for: (item_id, item_at, item_words, item_template, ahead, hash).

    They are all windows, by the hash of their words, and all passages long enough to be known with
    changed values, by the template of their window with the most fixed words, ``ahead`` words on.
    """
    texts = with_templates(benchmark, "item_id").where(F.size("words") >= WINDOW)

    def passages(length: Column) -> DataFrame:
        starts = texts.select("*", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("item_at"))
        part = lambda c: F.slice(c, F.col("item_at") + 1, F.col("length")).alias(f"item_{c}")
        return starts.select("item_id", "item_at", part("words"), part("template"))

    def fixed(start: Column) -> Column:
        words = F.filter(F.slice("item_template", start + 1, WINDOW), lambda w: ~w.isin(NUMBER, NAME, UNIT))
        return F.struct(F.size(F.array_distinct(words)).alias("different"), F.size(words).alias("words"), start.alias("ahead"))

    equal = passages(F.lit(WINDOW)).select("*", F.lit(0).alias("ahead"), _hash("item_words", F.lit(0)).alias("hash"))
    changed = passages(F.least(F.lit(WINDOW + CHANGED_WINDOWS - 1), F.size("words")))
    windows = F.sequence(F.lit(0), F.size("item_template") - WINDOW)
    changed = changed.withColumn("most", F.array_max(F.transform(windows, fixed)))
    changed = changed.where((F.col("most.words") >= FIXED_WORDS) & (F.col("most.different") > 1)).withColumn("ahead", F.col("most.ahead"))
    return equal.union(changed.drop("most").withColumn("hash", _hash("item_template", F.col("ahead")))).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, windows, changed).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``windows`` counts the item's
    windows found in one place of the document and ``changed`` the values that differ there. A
    passage of eight equal words is a leak, whatever stands next to it; so is a longer one whose
    values are replaced consistently. Items of fewer than eight words cannot be told from ordinary prose and match
    nothing, nor do null and empty texts. Repeated rows give the result of one.
    """
    items = stored(item_passages(benchmark), "benchmark_passages")
    blocks = max(1, -(-items.count() // BLOCK_PASSAGES))
    windows = window_hashes(with_templates(docs, "doc_id"))
    start = F.col("at") - F.col("ahead")
    part = lambda c: F.slice(c, F.greatest(start, F.lit(0)) + 1, F.size("item_words")).alias(f"doc_{c}")
    same = F.col("doc_words") == F.col("item_words")
    found = None
    for block in range(blocks):
        chosen = items.where(F.pmod(F.col("hash"), F.lit(blocks)) == block)
        # Only the passage goes on with a match. All matches of a document are held at once, so with its whole text
        # in each, memory would grow with the square of a document's length.
        matches = windows.join(F.broadcast(chosen), "hash").where(start >= 0).select(
            "doc_id", "item_id", "item_at", "item_words", "item_template", (start - F.col("item_at")).alias("shift"), part("words"), part("template"),
        )
        matches = matches.where(same | (F.col("doc_template") == F.col("item_template"))).select(
            "doc_id", "item_id", same.alias("same"), "shift",
            F.sequence("item_at", F.col("item_at") + F.size("item_words") - WINDOW).alias("windows"),
            F.filter(
                F.arrays_zip("item_template", "item_words", "doc_words"), lambda w: w["item_template"].isin(NUMBER, NAME, UNIT),
            ).alias("slots"),
        )
        found = matches if found is None else found.union(matches)
    places = found.groupBy("doc_id", "item_id", "shift").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("windows")))).alias("windows"), F.max("same").alias("same"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
    )
    values = F.array_distinct(F.transform("slots", lambda s: F.struct(s["item_template"], s["item_words"])))
    pairs = F.array_distinct(F.transform("slots", lambda s: F.struct(s["item_template"], s["item_words"], s["doc_words"])))
    changed = F.size(F.filter("slots", lambda s: s["item_words"] != s["doc_words"]))
    leaks = places.withColumn("changed", changed).where(F.col("same") | (F.size(values) == F.size(pairs)))
    return leaks.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("windows", (-F.col("changed")).alias("same"))).alias("best")
    ).select("doc_id", "item_id", F.col("best.windows").alias("windows"), (-F.col("best.same")).alias("changed"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, columns as in ``docs``."""
    leaking = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaking_ids")
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)
