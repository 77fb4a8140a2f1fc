"""Licences of source files: stated in the file, or inherited from a licence file above it.

Every line of a file is compared with licence notices by the cosine of sparse TF-IDF vectors. How
telling a word is comes from the number of files that use it, over all files. A file without
a notice of its own takes the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.llm.common import stored

#: Licence notices by SPDX identifier, as projects write them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Licensed under the ISC License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
MIN_COSINE = 0.8
#: Lines are compared in pieces of this many terms, about the length of a notice with its surroundings.
PIECE = 64
TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")

TERMS = sorted({term for _, notice in NOTICES for term in TERM.findall(notice.lower())})


def term_weights(texts: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every notice term over all texts, and of any other term as ''."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = set(TERMS)
        for batch in batches:
            found = Counter(t for text in batch["text"] for t in wanted.intersection(TERM.findall((text or "").lower())))
            yield pd.DataFrame({"term": ["", *found], "n": [len(batch), *found.values()]})

    counts = texts.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    n = {r["term"]: r["n"] for r in counts.collect()}  # a row for each notice term
    total = n.get("", 0)
    return {t: float(np.log((1 + total) / (1 + n.get(t, 0))) + 1) for t in TERMS} | {"": float(np.log(1 + total) + 1)}


def stated_license(text: str | None, weights: dict[str, float], notices: list[tuple[str, dict[str, float]]]) -> tuple[str | None, float]:
    """The notice most like any line of the text, and its cosine; None below MIN_COSINE."""
    best: tuple[str | None, float] = (None, 0.0)
    for line in (text or "").lower().splitlines():
        # A notice has at least one of these words; other lines are not worth a vector.
        if not any(word in line for word in ("licen", "permission", "domain")):
            continue
        terms = TERM.findall(line)
        for begin in range(0, len(terms), PIECE // 2):
            vector = {t: c * weights.get(t, weights[""]) for t, c in Counter(terms[begin:begin + PIECE]).items()}
            norm = sum(v * v for v in vector.values()) ** 0.5
            for name, notice in notices:
                cosine = sum(vector.get(t, 0.0) * v for t, v in notice.items()) / norm
                if cosine > best[1]:
                    best = (name, cosine)
    return best if best[1] >= MIN_COSINE else (None, best[1])


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame) -> DataFrame:
    """Licence of every file: (path, license, cosine, inherited_from).

    ``files`` has path, with ``/`` between directories, and text; other columns are ignored.
    ``inherited_from`` is the licence file's directory where the licence is inherited, else null;
    ``license`` is null where neither the file nor a directory above states one. Of several
    licence files in a directory the most certain counts, then the first by name. Null and empty
    texts state nothing, a null path has no directory, and repeated rows give repeated rows.
    """
    weights = term_weights(files)
    notices = []
    for name, notice in NOTICES:
        vector = {t: c * weights[t] for t, c in Counter(TERM.findall(notice.lower())).items()}
        norm = sum(v * v for v in vector.values()) ** 0.5
        notices.append((name, {t: v / norm for t, v in vector.items()}))

    @F.pandas_udf("license string, cosine double")
    def stated(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([stated_license(t, weights, notices) for t in texts], columns=["license", "cosine"])

    own = stored(
        files.select("path", stated("text").alias("own")).select("path", "own.*", _directory(F.col("path")).alias("directory")), "licenses"
    )
    rank = F.struct("cosine", "license")
    holders = (
        own.where(F.col("license").isNotNull() & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE))
        .groupBy("directory").agg(F.max(rank).alias("given"))
        .select(F.col("directory").alias("above"), F.col("given.license").alias("given"))
    )
    # Inheritance is settled per directory, however many files it has.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    directories = own.where("directory is not null").select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
    nearest = directories.join(stored(holders, "license_files"), "above").groupBy("directory").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near")
    )
    inherits = F.col("license").isNull() & F.col("near").isNotNull()
    return own.join(stored(nearest, "inherited"), "directory", "left").select(
        "path", F.coalesce("license", "near.given").alias("license"), "cosine", F.when(inherits, F.col("near.above")).alias("inherited_from")
    )
