"""Current publications from the stream's own keyed state, so that a batch costs as much as it brings.

Spark keeps the latest record of every publication in its state store and looks up the ids of a batch
there; what was stored before is not read again. RocksDB holds the state on the executors' disks and saves changes
with the checkpoint, so neither memory nor a lost executor limits the number of publications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope import schemas
from citescope.operators.current import latest_per_key
from citescope.storage import complete_parts, read_parts, write_part
from citescope.streaming.feeds import publication_stream, run_until_caught_up

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_live_publications(
    spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append the latest record of every publication that landed to ``table``; return the current records.

    A batch writes one row for each id it brings, even if an older delivery changes nothing. A reader takes the latest
    row per id, as for the feed itself.
    """
    record = F.struct(*schemas.PUBLICATIONS.fieldNames())
    stream = publication_stream(spark, landing, max_files_per_trigger)
    latest = stream.groupBy("id").agg(F.max_by(record, "ingested_at").alias("record")).select("record.*")

    def append(batch: DataFrame, epoch: int) -> None:
        write_part(batch, table, str(epoch))

    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        run_until_caught_up(latest, append, checkpoint, "live_publications", mode="update")
    finally:
        spark.conf.set(_PROVIDER, before) if before else spark.conf.unset(_PROVIDER)
    return latest_per_key(read_parts(spark, list(complete_parts(spark, table).values()), schemas.PUBLICATIONS))
