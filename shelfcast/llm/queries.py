"""The operators of this package over whole tables, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import code_length, decontaminate, language, mixing, pages, personal, phrases, repeats, secrets, simhash, toxicity, vectors
from shelfcast.llm.spans import joined
from shelfcast.llm.text import held_out

from shelfcast.session import shared_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _count(kind: str) -> Column:
    """Number of known spans of a kind."""
    return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = decontaminate.benchmark_hits(docs, _table(spark, tables_dir, "benchmark"), window=10)
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with sources weighed 1, 2, 3 in turn takes."""
    shared_dir(spark)
    docs = _table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three in four of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"), 4)).select("text", "lang"))
    labelled = language.label_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three in four of them; 0.3 and above counts as toxic."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept_out = held_out(F.col("doc_id"), 4)
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs.where(~kept_out), labels.where(~kept_out)))
    return scored.select("doc_id", kept_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and representative of every embedding, among those of its label."""
    return vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), least_cosine=0.98)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known formats, their digest, and all spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", _count("assign"), _count("access"), _count("hex"), F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
                        joined(F.concat("known", "random")).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the known formats, their digest, and all spans."""
    found = personal.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *map(_count, personal.KINDS), F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
                        joined(F.concat("known", "introduced")).alias("spans"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six in seven of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept_out = held_out(F.col("doc_id"), 7)
    scored = code_length.score_texts(docs, docs.where(~kept_out))
    return scored.select("doc_id", kept_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document in strings of 100 bytes that come earlier too, and a digest of the others."""
    cut = repeats.repeated_bytes(_table(spark, tables_dir, "documents").select("doc_id", "text"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, tables_dir, "documents"), by="lang", least=100, longest=5, most=2000)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, and its length in code points."""
    texts = pages.main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
