"""Keyword matching on titles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default topic keywords of the vaccine analysis.
VACCINE_KEYWORDS = ("vaccine", "vaccination", "antibody")


def contains_any(c: Column | str, keywords: Sequence[str]) -> Column:
    """True when the text contains any keyword as a literal, case-sensitive substring.

    Null text never matches and an empty keyword list matches nothing.
    """
    c = F.col(c) if isinstance(c, str) else c
    if not keywords:
        return F.lit(False)
    test = reduce(lambda a, b: a | b, [c.contains(F.lit(k)) for k in keywords])
    return F.coalesce(test, F.lit(False))
