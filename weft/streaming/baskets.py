"""Pair counts kept current while basket rows stream in.

Each ``basket_id`` is counted once over the whole stream, even when its copies
arrive far apart, so the state store keeps every seen id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.operators import baskets as B
from weft.sources.schemas import BASKETS
from weft.streaming import sinks


def pair_count_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int = 1) -> StreamingQuery:
    rows = spark.readStream.schema(BASKETS).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    counts = B.basket_pairs(B.parse_baskets(rows)).groupBy("item_a", "item_b").agg(F.count("*").alias("n"))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: sinks.write_batch(b, out_dir, i))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_pair_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.latest_per_key(spark, out_dir, ["item_a", "item_b"], ["n"])
