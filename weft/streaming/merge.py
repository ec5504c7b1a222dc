"""Merge batches into stored tables, so that re-runs and re-sent rows change nothing.

``merge_log_batch``: the clean log and its quarantine form one append-only table
keyed by ``line_id``; a batch only appends ids the table does not hold yet.

``merge_basket_batch``: each version stores the pair counts of its own new
baskets and their ids; a version counts once its number is in the commit log,
which is written last, and a batch that dies half-way leaves an uncommitted
version that the next run overwrites. The stored table is the latest compacted
base plus the newer deltas.

``update_daily_report``: the merged log with a report per day, of which a batch rewrites
only the days it has lines of.

``merge_edge_batch``: new edges of all types are numbered after the stored
parallel copies and appended in one write.

All three stores keep their rows in one folder per block of neighbouring ids. A merge reads
the folders of the blocks that its batch has ids in, and no others. So one very old row
that is sent again costs the reading of its own block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from weft.functions import logline
from weft.operators import baskets as B
from weft.operators import graph as G
from weft.operators import logs
from weft.session import checkpoint
from weft.streaming.sinks import read_or_none


# Ids that differ only in this many low bits share a block: 16 million lines or baskets,
# a million nodes that edges start from.
ROW_BITS = 24
NODE_BITS = 20


def _block(key: str, bits: int) -> Column:
    return F.shiftright(key, bits).alias("block")


def id_range(key: str, bits: int) -> list[Column]:
    """Aggregates over a batch: the blocks it has ids in, its lowest id and its highest."""
    return [F.collect_set(_block(key, bits)).alias("blocks"), F.min(key).alias("low"), F.max(key).alias("high")]


def touched_blocks(stored: DataFrame, batch: DataFrame, key: str, bits: int, found: Row | None = None) -> DataFrame:
    """The rows of ``stored`` in blocks that ``batch`` has ids of, from its lowest id to its
    highest. The blocks are named in the filter, so the scan lists only their folders, and
    files that only hold ids outside the range are skipped by their statistics. A batch has
    few blocks: ids rise with time. ``found`` is the batch's ``id_range``, if known already."""
    found = found or batch.agg(*id_range(key, bits)).first()
    return stored.where(F.col("block").isin(sorted(found.blocks)) & F.col(key).between(found.low, found.high))


def merge_log_batch(batch: DataFrame, table_dir: str, found: Row | None = None) -> None:
    """Merge raw access-log rows into the stored log of ``table_dir``.

    Rows whose ``line_id`` is stored already are dropped unparsed; the rest are parsed once
    and appended under ``block=.../valid=true/day=...`` (clean log) or
    ``block=.../valid=false`` (quarantine) in one write. ``found`` is the ``id_range`` of the
    batch's line ids, if the caller has it; else a second look at the batch finds it.
    """
    stored = read_or_none(batch.sparkSession, table_dir)
    if stored is not None:
        batch = batch.join(touched_blocks(stored, batch, "line_id", ROW_BITS, found).select("line_id"), "line_id", "left_anti")
    blocks = logs.ingest_rows(batch).withColumn("block", _block("line_id", ROW_BITS))
    blocks.write.mode("append").partitionBy("block", "valid", "day").parquet(table_dir)


def read_merged_log(spark: SparkSession, table_dir: str) -> DataFrame:
    stored = spark.read.parquet(table_dir).where(F.col("valid").cast("boolean"))
    return stored.withColumn("day", F.col("day").cast("date")).select(*logs.CLEAN_COLUMNS)


def read_merged_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).where(~F.col("valid").cast("boolean")).select("line_id", "line")


def update_daily_report(batch: DataFrame, store: str) -> None:
    """Merge raw log rows into ``store`` and bring its daily report up to date.

    Only the days that the batch has lines of are counted again, from their stored lines,
    so late lines correct past days. A repeated batch, or one that died half-way and runs
    again, gives the same report.
    """
    # Days of bad lines may be among them: counting a day again does not change it.
    written = F.collect_set(F.regexp_extract("line", logline.DAY_PATTERN, 1)).alias("written")
    found = batch.agg(*id_range("line_id", ROW_BITS), written).withColumn("days", F.transform("written", logline.written_day)).first()
    merge_log_batch(batch, f"{store}/log", found)
    days = [day for day in found.days if day]
    touched = read_merged_log(batch.sparkSession, f"{store}/log").where(F.col("day").isin(days))
    report = logs.daily_report(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    report.partitionBy("day").parquet(f"{store}/report")


def read_daily_report(spark: SparkSession, store: str) -> DataFrame:
    report = spark.read.parquet(f"{store}/report")
    return report.select(F.col("day").cast("date").alias("day"), "requests", "failed", "hosts", "peak_hour")


def load_log_text(spark: SparkSession, path: str, store: str) -> int:
    """Load the plain-text logs under ``path`` that ``store`` does not hold yet.

    Text lines have no id, so every line of a new file is kept, however often it repeats,
    and numbered after the stored ones. A file is known by its path. Each load writes a
    folder of its own and then the list of its files, which commits it; a load that died
    half-way is written again. If ``path`` has folders ``server=...``, their names become
    the column ``server``, else it is the file. Returns the number of invalid lines loaded.
    """
    lines = spark.read.text(path)
    if "server" in lines.columns:  # a name like 007 is text, whatever it looks like
        lines = spark.read.schema("value string, server string").text(path)
    lines = lines.withColumn("file", F.col("_metadata.file_path"))
    lines = lines if "server" in lines.columns else lines.withColumn("server", F.col("file"))
    known, load, first = read_or_none(spark, f"{store}/files"), 0, 0
    if known is not None:
        lines = lines.join(known.select("file"), "file", "left_anti")
        load = known.agg(F.max("load")).first()[0] + 1
        held = spark.read.parquet(f"{store}/log").where(F.col("load") < load)
        first = (held.agg(F.max("line_id")).first()[0] or 0) + 1
    if lines.isEmpty():
        return 0
    raw = lines.select(
        (F.monotonically_increasing_id() + first).alias("line_id"), F.lit(None).cast("timestamp").alias("received_at"), F.col("value").alias("line"), "server"
    )
    rows = logs.typed_lines(logs.parse_log(raw, keep=("server",)), ("server", "line", "valid"))
    rows.write.mode("overwrite").partitionBy("valid").parquet(f"{store}/log/load={load}")
    lines.select("file").distinct().write.mode("overwrite").parquet(f"{store}/files/load={load}")
    return spark.read.parquet(f"{store}/log/load={load}").where(~F.col("valid").cast("boolean")).count()


def read_text_log(spark: SparkSession, store: str, valid: bool = True) -> DataFrame:
    """The clean lines of all committed loads, or with ``valid=False`` the quarantine."""
    loads = spark.read.parquet(f"{store}/files").select("load").distinct()
    rows = spark.read.parquet(f"{store}/log").join(loads, "load", "left_semi").where(F.col("valid").cast("boolean") == valid)
    return rows.select("line_id", "server", *(logs.CLEAN_COLUMNS[1:] if valid else ["line"]))


def committed_version(spark: SparkSession, store: str, log: str = "commits") -> int:
    commits = read_or_none(spark, f"{store}/{log}")
    if commits is None:
        return 0
    return commits.agg(F.max("version")).first()[0] or 0


def read_pair_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored pair counts: the latest compacted base plus the newer deltas."""
    version = committed_version(spark, store)
    if version == 0:
        return None
    base_version = committed_version(spark, store, "compactions")
    parts = []
    if base_version:
        parts.append(spark.read.parquet(f"{store}/base/version={base_version}"))
    if version > base_version:
        deltas = spark.read.parquet(f"{store}/deltas")
        parts.append(deltas.where((F.col("version") > base_version) & (F.col("version") <= version)).drop("version"))
    counts = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if len(parts) == 1 and base_version:
        return counts
    return counts.groupBy("item_a", "item_b").agg(F.sum("n").alias("n"))


def merge_basket_batch(batch: DataFrame, store: str, compact_every: int = 8) -> int:
    """Count the batch's baskets not counted before and commit a new version.

    A version stores only the counts of its own baskets, so a merge costs what
    the batch costs. Every ``compact_every`` versions the deltas are folded into a
    new base. Returns the committed version (unchanged when the batch adds nothing).
    """
    spark = batch.sparkSession
    version = committed_version(spark, store)
    parsed = B.parse_baskets(batch)
    if version:
        seen = spark.read.parquet(f"{store}/seen").where(F.col("version") <= version)
        parsed = parsed.join(touched_blocks(seen, batch, "basket_id", ROW_BITS).select("basket_id"), "basket_id", "left_anti")
    parsed = checkpoint(parsed)
    if parsed.isEmpty():
        return version
    nxt = version + 1
    seen = parsed.select("basket_id", _block("basket_id", ROW_BITS))
    seen.write.mode("overwrite").partitionBy("block").parquet(f"{store}/seen/version={nxt}")
    delta = B.basket_pairs(parsed).groupBy("item_a", "item_b").agg(F.count("*").alias("n"))
    delta.write.mode("overwrite").parquet(f"{store}/deltas/version={nxt}")
    spark.createDataFrame([(nxt,)], "version int").write.mode("append").parquet(f"{store}/commits")
    if nxt % compact_every == 0:
        compact_pair_store(spark, store)
    return nxt


def compact_pair_store(spark: SparkSession, store: str) -> None:
    """Fold every committed delta into a new base version."""
    version = committed_version(spark, store)
    read_pair_store(spark, store).write.mode("overwrite").parquet(f"{store}/base/version={version}")
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{store}/compactions")


EDGE_ENDS = {"Follows": ("users", "users"), "Sent": ("users", "tweets"), "Mentions": ("tweets", "users"), "Contains": ("tweets", "hashtags")}


def _ids(g: G.Graph, table: str) -> DataFrame:
    column = {"users": "user_id", "tweets": "tweet_id", "hashtags": "hashtag_id"}[table]
    return getattr(g, table).select(F.col(column).alias("id"))


def merge_edge_batch(nodes: G.Graph, batch: DataFrame, store: str) -> None:
    """Merge raw ``(edge_type, src, dst)`` rows into the stored edges of ``store``."""
    spark = batch.sparkSession
    stored = read_or_none(spark, store)
    if stored is not None:
        stored = touched_blocks(stored, batch, "src", NODE_BITS)
    parts = []
    for edge_type, (src_table, dst_table) in EDGE_ENDS.items():
        raw = batch.where(F.col("edge_type") == edge_type).select("src", "dst")
        known = (
            stored.where(F.col("edge_type") == edge_type).select("src", "dst", "dup")
            if stored is not None
            else spark.createDataFrame([], "src bigint, dst bigint, dup int")
        )
        fresh = G.upsert_edges(known, raw, _ids(nodes, src_table), _ids(nodes, dst_table))
        parts.append(fresh.select(F.lit(edge_type).alias("edge_type"), "src", "dst", "dup"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    out.withColumn("block", _block("src", NODE_BITS)).write.mode("append").partitionBy("edge_type", "block").parquet(store)


def read_edges(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select("edge_type", "src", "dst", "dup")
