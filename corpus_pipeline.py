"""From raw documents to a training mix: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import decontaminate, language, mixing, secrets, simhash
from shelfcast.session import new_work_dir, shared_dir


def keep_recognised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those with null text or no letter."""
    model = language.train(docs.select("text", "lang"))
    labelled = language.label_languages(docs.withColumnRenamed("lang", "_lang"), model)
    return labelled.where(language.recognised(F.col("lang_pred"))).withColumnRenamed("_lang", "lang").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, repeated rows among them."""
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = simhash.near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"), shingle_words=3, max_distance=2)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontaminate.benchmark_hits(docs, benchmark, window=10, keep_text=True).where("n_hit = 0").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and random tokens; every document stays."""
    return secrets.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which the mix takes words, with how many; sources weigh 1, 2, 3 in turn."""
    shared_dir(spark)
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    # Row numbers depend on how the files lie, so they only join: the order of the mix follows ids and texts.
    sized = numbered.select("_row", F.xxhash64("doc_id", "text").alias("doc_id"), "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    mixed = mixing.mix_sources(sized).where("taken > 0").select("_row", "size", "source_size", "target", "taken")
    return numbered.drop("size", "source_size", "target", "taken").join(mixed, "_row").drop("_row")


STAGES = [
    ("language", keep_recognised),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each result written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
