"""Rendering numbers as display text with a fixed number of decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(c: Column | str, decimals: int) -> Column:
    """Render a number with ``decimals`` digits after the point.

    Rounds the exact binary value half to even (2.5 gives 2, 0.15 gives 0.1), with no
    thousands separators; null stays null. ``format_number`` with a pattern string uses
    Java's DecimalFormat, which has exactly these rules.
    """
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", F.col(c) if isinstance(c, str) else c, F.lit(pattern))
