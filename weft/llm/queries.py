"""Ready-made jobs over a folder of tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.decontamination import contamination_report
from weft.llm.host_reputation import judge_urls
from weft.llm.language import identify_language, train_language
from weft.llm.licenses import scan_licenses
from weft.llm.mixing import mix_report
from weft.llm.near_duplicates import near_duplicates
from weft.llm.quality_classifier import score_quality, train_quality
from weft.llm.quality_rules import quality_report
from weft.llm.token_counts import count_tokens
from weft.llm.toxicity import REJECT_FROM, score_toxicity, train_toxicity, training_labels
from weft.llm.warc import archive_pages


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the ids that classifiers never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones that are not held out."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = train_toxicity(docs, training_labels(labels.where(~held_out())))
    scored = score_toxicity(docs.select("doc_id", "text"), model, score="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records and describe what reading them back gives."""
    return archive_pages(read(spark, root, "pages"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by the weakly labelled classifier: score and verdict."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return score_quality(docs, train_quality(docs)).select("doc_id", F.col("quality_score").alias("score"), "kept")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rules and by its host's reputation."""
    return judge_urls(read(spark, root, "pages"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    return mix_report(read(spark, root, "documents"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality_report(read(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and tags in every document."""
    return scan_licenses(read(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read(spark, root, "documents")
    model = train_language(docs.where(~held_out()))
    scored = identify_language(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by runs of four words, and the one to keep of each."""
    return near_duplicates(read(spark, root, "documents"), shingle=4)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is longer than a context of 4,096."""
    counted = count_tokens(read(spark, root, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))
