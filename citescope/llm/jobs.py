"""Text operators applied to the tables of one folder, with production parameters.

Every function takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.llm import (
    clustering, decontamination, embedding_dedup, line_dedup, lm_scoring, mixing, passage_dedup, sharding, simhash, toxicity,
    vector_codes, warc,
)
from citescope.storage import fresh_dir

TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, the same in every run."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read every record back and describe it.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and url.
    """
    path = fresh_dir(spark, "archives")
    index = warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_records(index, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings: (vec_id, n_links, component_id, kept)."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat another: (doc_id, lines, repeated)."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a model of nine tenths of them; see :func:`lm_scoring.lm_scores`."""
    return lm_scoring.lm_scores(_table(spark, data_dir, "documents"), _fold(F.col("doc_id"), 10) != 0)


def _toxicity_of(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Toxicity of ``text``, learned from the labels outside the held-out quarter."""
    labels = _table(spark, data_dir, "labels").where(_fold(F.col("doc_id"), 4) != 2)
    return toxicity.toxicity_score(toxicity.train_toxicity(docs, labels), F.col("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: (doc_id, held_out, score, predicted)."""
    docs = _table(spark, data_dir, "documents")
    scored = docs.select("doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"), _toxicity_of(spark, docs, data_dir).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not predicted to be toxic."""
    return docs.where(_toxicity_of(spark, docs, data_dir) < TOXIC_FROM)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: (doc_id, fingerprint, component_id)."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each SimHash group."""
    return simhash.keep_one_per_group(docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, windows, changed)."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, _table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the weighted mix takes of every document: (doc_id, size, source_size, target, taken)."""
    plan = mixing.mix_plan(_table(spark, data_dir, "documents"))
    return plan.withColumn("taken", F.col("size") * F.col("copies")).drop("copies")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source meets its weight."""
    return mixing.mix_documents(docs)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document: (doc_id, shard, shard_bytes, doc_bytes)."""
    return sharding.assign_shards(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the shard each belongs to."""
    return sharding.assign_shards(docs)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short codes of all embeddings and their errors; see :func:`vector_codes.compress_vectors`."""
    return vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones: (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    return passage_dedup.remove_repeated_passages(_table(spark, data_dir, "documents")).drop("kept")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every embedding; see :func:`clustering.cluster_vectors`."""
    return clustering.cluster_vectors(_table(spark, data_dir, "embeddings"))
