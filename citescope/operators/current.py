"""Current records of a re-delivered feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str = "id", version: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns unchanged.

    Rows equal in key and version are copies, so any of them may be kept. Filtering
    ``row_number() = 1`` lets Spark plan a group limit in two steps: each input
    partition keeps only its latest row per key before the shuffle, so a key that is
    delivered very often is collapsed map-side rather than sent whole to one task.
    Unlike an aggregate over a struct of all columns, the window passes columns
    through, so later projections prune the scan and the shuffle.
    """
    latest_first = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(latest_first)).where(F.col("_rank") == 1).drop("_rank")


def current_publications(pubs: DataFrame) -> DataFrame:
    """The current record of each publication id: its row with the latest ``ingested_at``.

    Late rows with an older ``ingested_at`` never replace a newer one, exact copies
    collapse to one row, and nothing else is cleaned.
    """
    return latest_per_key(pubs, "id", "ingested_at")
