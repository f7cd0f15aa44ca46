"""From raw documents to training shards: filter, remove copies and test passages, mix sources, shard.

Each stage is a function of (spark, docs, data_dir) that returns the rows it keeps. Every
stage is written as Parquet before the next one reads it, so a lost executor or a
failed stage costs no more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import jobs
from churnwise.llm.decontaminate import drop_contaminated
from churnwise.llm.mixing import mix_sources
from churnwise.llm.ngram_join import similar_texts
from churnwise.llm.quality import quality_score
from churnwise.llm.sharding import add_shards
from churnwise.session import job_folder


def columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, doesn't reject."""
    score = quality_score(F.col("text"), jobs.quality_weights(spark, data_dir))
    return docs.where(score >= jobs.QUALITY_THRESHOLD)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word shingles.

    Of rows that share an id one stays. A row without an id goes by its text, after all ids.
    """
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("key"), F.struct(*columns(docs)).alias("doc"))
    found = similar_texts(keyed.select(F.col("key").alias("doc_id"), "doc.text"))
    kept = keyed.join(found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("key")), "key", "left_anti")
    again = keyed.groupBy("key").count().where("count > 1").select("key")
    if not again.isEmpty():
        kept = kept.join(again, "key", "left_anti").unionAll(kept.join(again, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("doc.*")


def drop_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, jobs.read(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mix_sources(docs, F.col("source"), jobs.word_count(), F.col("doc_id")).select(*columns(docs))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard and their place in it."""
    return add_shards(docs, jobs.SHARDS, group=F.col("text"), size=jobs.stored_bytes(), order=F.col("doc_id"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_test_passages),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = jobs.read(spark, data_dir, "documents")
    folder = job_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
