"""Streaming access-log jobs: ingest, running status counts, windowed traffic and
failing-host alerts.

Lines are read from a landing folder in file order (one file per trigger by
default), cleaned by the same expressions as the batch job, and counted once per
``line_id``. Ingest and status counts keep every seen ``line_id`` in the state
store, because a copy may arrive any time later; for large logs use the RocksDB
state store provider, and so do the alerts. Windowed traffic bounds its state with a
watermark on the written clock instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.functions import logline
from weft.operators import logs
from weft.sources.schemas import ACCESS_LOG
from weft.streaming import sinks


ALERT_KEYS = ["host", "window_start"]


def read_log_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(ACCESS_LOG).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)


def _typed(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "line_id",
        "host",
        "ts_raw",
        "request",
        F.col("status_raw").try_cast("int").alias("status"),
        F.col("bytes_raw").try_cast("bigint").alias("bytes"),
        logline.written_day(F.col("ts_raw")).alias("day"),
        logline.written_hour(F.col("ts_raw")).alias("hour"),
    )


def _start(df: DataFrame, checkpoint_dir: str, handler, mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def ingest_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int = 1) -> StreamingQuery:
    """Clean lines go to ``out_dir/clean``, failing lines to ``out_dir/bad``; each
    ``line_id`` is written once over the whole stream."""
    unseen = read_log_stream(spark, source_dir, files_per_trigger).dropDuplicates(["line_id"])
    # Only failing lines keep their text: both writes read the rows that are held for them.
    text = F.when(~F.col("valid"), F.col("line"))
    parsed = logs.parse_log(unseen).withColumn("line", text).drop("received_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sinks.write_batch(_typed(batch.where("valid")), f"{out_dir}/clean", batch_id)
        sinks.write_batch(batch.where(~F.col("valid")).select("line_id", "line"), f"{out_dir}/bad", batch_id)
        batch.unpersist()

    return _start(parsed, checkpoint_dir, handle)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/clean", list(logs.CLEAN_COLUMNS)).drop("batch")


def status_count_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int = 1) -> StreamingQuery:
    """Running requests per status; each trigger writes the statuses it changed.

    Invalid lines are counted under a null status, which ``read_status_counts``
    leaves out: grouping on the verdict instead of filtering on it keeps the
    parsing in one projection, evaluated once per line.
    """
    parsed = logs.parse_log(read_log_stream(spark, source_dir, files_per_trigger)).dropDuplicates(["line_id"])
    status = F.when(F.col("valid"), F.col("status_raw").try_cast("int")).alias("status")
    counts = parsed.groupBy(status).agg(F.count("*").alias("n"))
    return _start(counts, checkpoint_dir, lambda b, i: sinks.write_batch(b, out_dir, i), mode="update")


def read_status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = sinks.latest_per_key(spark, out_dir, ["status"], ["n"])
    return counts.where(F.col("status").isNotNull()).orderBy("status")


def _clocked(lines: DataFrame) -> DataFrame:
    """Parsed lines with ``clock`` (null for invalid lines), ``status`` and ``valid``."""
    parsed = logs.parse_log(lines)
    valid = F.col("valid")
    return parsed.select(
        "line_id",
        "valid",
        F.when(valid, F.col("host")).alias("host"),
        F.when(valid, F.col("status_raw").try_cast("int")).alias("status"),
        F.when(valid, logline.clock_timestamp(logline.written_day(F.col("ts_raw")), F.col("ts_raw"))).alias("clock"),
    )


def window_traffic_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, delay: str = "1 hour 1 second", files_per_trigger: int = 1
) -> StreamingQuery:
    """Requests and failures per ten-minute window of the written clock. Lines ``delay`` or
    more behind the latest seen time may be dropped, so a line exactly an hour late counts."""
    counts = (
        _clocked(read_log_stream(spark, source_dir, files_per_trigger))
        .withWatermark("clock", delay)
        .dropDuplicates(["line_id", "clock"])
        .groupBy(F.window("clock", "10 minutes"))
        .agg(F.count_if("valid").alias("requests"), F.count_if(F.col("valid") & (F.col("status") >= 400)).alias("failed"))
        .where(F.col("window").isNotNull())
        .select(logline.ntz_from_timestamp(F.col("window.start")).alias("window_start"), "requests", "failed")
    )
    return _start(counts, checkpoint_dir, lambda b, i: sinks.write_batch(b, out_dir, i), mode="update")


def read_window_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.latest_per_key(spark, out_dir, ["window_start"], ["requests", "failed"]).orderBy("window_start")


def failing_host_alert_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, threshold: int = 20, files_per_trigger: int = 1
) -> StreamingQuery:
    """Hosts with at least ``threshold`` failed requests in a ten-minute window.

    ``out_dir/alerts`` gets each (host, window) once, in the batch in which it reaches the
    threshold. ``out_dir/counts`` gets its exact count whenever that grows, however late the
    lines arrive, so the state keeps every failed line's id and every window.
    """
    lines = read_log_stream(spark, source_dir, files_per_trigger)
    failed = (
        _clocked(lines.where(F.col("line").rlike(logline.FAILED_HINT)))  # the others need no parsing
        .where(F.col("valid") & (F.col("status") >= 400))
        .dropDuplicates(["line_id"])
        .groupBy("host", F.window("clock", "10 minutes"))
        .agg(F.count("*").alias("failed"))
        .where(F.col("failed") >= threshold)
        .select("host", logline.ntz_from_timestamp(F.col("window.start")).alias("window_start"), "failed")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        alerts = batch.select(*ALERT_KEYS)
        earlier = sinks.read_or_none(spark, f"{out_dir}/alerts")
        if earlier is not None:  # a replayed batch must not see what it wrote itself
            alerts = alerts.join(earlier.where(F.col("batch") < batch_id).select(*ALERT_KEYS), ALERT_KEYS, "left_anti")
        sinks.write_batch(batch, f"{out_dir}/counts", batch_id)
        sinks.write_batch(alerts, f"{out_dir}/alerts", batch_id)
        batch.unpersist()

    return _start(failed, checkpoint_dir, handle, mode="update")


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each alert with its latest count of failures."""
    counts = sinks.latest_per_key(spark, f"{out_dir}/counts", ALERT_KEYS, ["failed"])
    return sinks.read_batches(spark, f"{out_dir}/alerts", ALERT_KEYS).drop("batch").join(counts, ALERT_KEYS)
