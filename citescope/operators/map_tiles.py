"""Organization sites merged into the cells of a map, for every zoom level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At zoom level z the map has 2^z columns and 2^z rows.
DEEPEST = 10


def _cell(value: Column, start: float, span: float, count: int) -> Column:
    """Number of the cell that holds ``value``, of ``count`` cells over ``span`` degrees from ``start``; a border opens the next cell.

    The division may round over a border, whose own position is an exact number.
    """
    border = lambda k: F.lit(start) + k * (span / count)
    reached = lambda k: value >= border(k) if span > 0 else value <= border(k)
    at = F.floor((value - start) / (span / count))
    return F.least(F.when(~reached(at), at - 1).when(reached(at + 1), at + 1).otherwise(at), F.lit(count - 1)).cast("int")


def map_tiles(sites: DataFrame, deepest: int = DEEPEST) -> DataFrame:
    """Cells with sites at zoom levels 0 to ``deepest``: (zoom, x, y, latitude, longitude, sites, publications, altmetrics_score, times_cited).

    ``sites`` has a row per site with its metrics. Columns count from the west, rows from the north, and a site on a
    border belongs to the cell east or south of it. Sites outside the map are left out. ``latitude`` and
    ``longitude`` are the centre of the cell. Sites are summed on the deepest level once; the levels above
    combine its cells, since each is one of four of a larger cell.
    """
    count = 2**deepest
    inside = sites.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    placed = inside.select(
        _cell(F.col("longitude"), -180, 360, count).alias("x"), _cell(F.col("latitude"), 90, -180, count).alias("y"),
        F.lit(1).alias("sites"), "publications", "altmetrics_score", "times_cited",
    )

    def merged(cells: DataFrame, *keys: str) -> DataFrame:
        sums = [F.sum(c).cast("bigint").alias(c) for c in ("sites", "publications", "times_cited")]
        return cells.groupBy(*keys).agg(*sums, F.max("altmetrics_score").alias("altmetrics_score"))

    levels = merged(placed, "x", "y").withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    above = F.pow(F.lit(2), deepest - F.col("zoom"))
    cells = merged(levels.withColumns({c: F.floor(F.col(c) / above).cast("int") for c in ("x", "y")}), "zoom", "x", "y")
    side = F.pow(F.lit(2), "zoom")
    return cells.select(
        "zoom", "x", "y", (90 - (F.col("y") + 0.5) * 180 / side).alias("latitude"), ((F.col("x") + 0.5) * 360 / side - 180).alias("longitude"),
        "sites", "publications", "altmetrics_score", "times_cited",
    )
