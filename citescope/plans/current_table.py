"""A stored table of current publications, kept by appending the deliveries that win.

Every merge adds one part with the records that are later than what the table holds, so
merging the same deliveries again adds nothing. The current record of an id is its latest
stored one. Finding the winners reads only ``id`` and ``ingested_at`` of the stored records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope import schemas
from citescope.operators.current import latest_per_key
from citescope.storage import complete_parts, read_parts, write_part

COLUMNS = [f.name for f in schemas.PUBLICATIONS.fields]


def merge_into_current(spark: SparkSession, deliveries: DataFrame, path: str, merge: str | None = None) -> None:
    """Add the deliveries that have a later ``ingested_at`` than the stored record of their id.

    ``merge`` names this step (a stream passes its batch id); a step that is complete is skipped.
    Adaptive execution sizes the write from the data.
    """
    stored = complete_parts(spark, path)
    if merge in stored:
        return
    won = latest_per_key(deliveries.select(*COLUMNS))
    if stored:
        held = read_parts(spark, list(stored.values()), schemas.PUBLICATIONS)
        newest = held.groupBy("id").agg(F.max("ingested_at").alias("_held"))
        won = won.join(newest, "id", "left").where(F.col("_held").isNull() | (F.col("ingested_at") > F.col("_held")))
    write_part(won.select(*COLUMNS), path, merge or uuid.uuid4().hex)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current record of each id, in the feed's column order."""
    return latest_per_key(read_parts(spark, list(complete_parts(spark, path).values()), schemas.PUBLICATIONS))


def changes_of(spark: SparkSession, path: str, merge: str) -> DataFrame:
    """What the latest merge changed: its records with ``sign`` 1 and the ones they replace with -1."""
    stored = complete_parts(spark, path)
    added = read_parts(spark, [stored.pop(merge)], schemas.PUBLICATIONS)
    earlier = read_parts(spark, list(stored.values()), schemas.PUBLICATIONS)
    replaced = latest_per_key(earlier.join(added.select("id"), "id", "left_semi"))
    return added.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
