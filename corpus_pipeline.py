"""From raw documents to a training mix, stage by stage.

``run(spark, tables_dir)`` takes the table ``documents`` through ``STAGES``. Each stage works
on what the one before it kept, which is stored in between, so a failed run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.decontamination import find_passages
from weft.llm.mixing import mixed_texts
from weft.llm.near_duplicates import near_duplicates
from weft.llm.quality_rules import keep_good
from weft.llm.queries import read
from weft.llm.toxicity import REJECT_FROM, score_toxicity, train_toxicity, training_labels
from weft.session import small_side, stored


def _keyed(docs: DataFrame) -> DataFrame:
    """``(doc, key)``: each row of ``docs`` and a key that only true copies share: the id, or a
    hash of id and text where there is no id or where different texts have the same one."""
    both = F.xxhash64("doc_id", "text")
    texts = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(both).alias("low"), F.max(both).alias("high"))
    shared = stored(texts.where("low < high").select(F.col("doc_id").alias("shared")), "shared-ids")
    rows = docs.select(F.struct("*").alias("doc"), both.alias("both"), F.col("doc_id").alias("id"))
    key = F.when(F.col("id").isNull() | F.col("shared").isNotNull(), F.col("both")).otherwise(F.col("id"))
    return rows.join(small_side(shared), F.col("id") == F.col("shared"), "left").select("doc", key.alias("key"))


def _without(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """``keyed`` without the rows whose key is in the only column of ``keys``."""
    return keyed.join(small_side(stored(keys.toDF("key").distinct(), "rejected")), "key", "left_anti")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return keep_good(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents; the model learns from the labelled ones that are left."""
    model = train_toxicity(docs, training_labels(read(spark, sf_dir, "labels")))
    score = "toxicity".ljust(1 + max(map(len, docs.columns)), "_")  # longer than any column's name
    return score_toxicity(docs, model, score=score).where(F.col(score) < REJECT_FROM).drop(score)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each repeated document:
    the one whose other columns come first as JSON."""
    keyed = _keyed(docs)
    found = stored(near_duplicates(keyed.select("key", "doc.text"), doc_id="key"), "near")
    kept = _without(keyed, found.where("not kept").select("doc_id"))
    twice = found.where("kept").groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("n")).where("n > 1")
    repeated = small_side(stored(twice.select("key"), "repeated"))
    others = F.to_json(F.col("doc").dropFields("text"))
    once = kept.join(repeated, "key", "left_semi").groupBy("key").agg(F.min_by("doc", others).alias("doc"))
    return kept.join(repeated, "key", "left_anti").select("doc.*").unionByName(once.select("doc.*"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = _keyed(docs)
    found = find_passages(keyed.select("key", "doc.text"), read(spark, sf_dir, "benchmark"), doc_id="key")
    return _without(keyed, found.where("n_hit > 0").select("doc_id")).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights: the texts of the mix, piece by piece."""
    return mixed_texts(docs)


STAGES = [("quality rules", quality), ("toxicity", toxicity), ("near duplicates", deduplicate), ("decontamination", decontaminate), ("source mix", mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
