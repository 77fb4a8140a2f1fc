"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citescope.llm import jobs
from citescope.llm.common import stored

#: (name, function of session, documents and table folder), in the order they run. Each result
#: is written as a table that the next stage reads.
STAGES = [
    ("toxicity", jobs.without_toxic_documents),
    ("near duplicates", jobs.without_near_duplicates),
    ("benchmark decontamination", jobs.without_benchmark_items),
    ("source mix", jobs.mixed_documents),
    ("shards", jobs.sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the sharded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
