"""Split each key's events into sessions separated by a gap of silence.

A plain ``Window.partitionBy(host)`` would put a hot host's every row into one
task. Here the per-row window runs per (host, time bucket), and only small
per-bucket summaries are ordered per host. A host has at most one row per bucket
and per session in those summaries, and sessions per host are bounded by the
time span divided by the gap, so no task grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(
    events: DataFrame,
    key: str,
    seconds: str,
    time: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 60,
) -> DataFrame:
    """One row per session: ``key, session_start, session_end, requests``.

    ``seconds`` is an integral event time used for gaps and ``time`` the value
    reported as start and end. A new session starts at a key's first event and
    wherever the gap to the previous event exceeds ``gap_seconds``.
    """
    ev = events.select(key, seconds, time).withColumn("bucket", F.expr(f"{seconds} div {bucket_seconds}"))

    # Inside a bucket, a gap over the limit starts a new segment. Segment 0 holds the
    # rows before the bucket's first such gap; whether they start a session depends
    # on the key's previous busy bucket, which the segment summaries settle below.
    in_bucket = Window.partitionBy(key, "bucket").orderBy(seconds)
    breaks = (F.col(seconds) - F.lag(seconds).over(in_bucket) > gap_seconds).cast("int")
    cumulative = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    segmented = ev.withColumn("segment", F.sum(F.coalesce(breaks, F.lit(0))).over(cumulative))
    segments = segmented.groupBy(key, "bucket", "segment").agg(
        F.min(seconds).alias("first_sec"),
        F.max(seconds).alias("last_sec"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.count("*").alias("requests"),
    )

    in_order = Window.partitionBy(key).orderBy("bucket", "segment")
    gap_before = F.col("first_sec") - F.lag("last_sec").over(in_order)
    starts = (F.col("segment") > 0) | F.coalesce(gap_before > gap_seconds, F.lit(True))
    labelled = segments.withColumn(
        "session", F.sum(starts.cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return labelled.groupBy(key, "session").agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        F.sum("requests").alias("requests"),
    ).drop("session")


def follow_ups(
    events: DataFrame,
    key: str,
    seconds: str,
    order: str,
    flag: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Per key: ``flagged`` events, how many of them are ``followed`` by the key's next
    event within ``gap_seconds`` (so in the same session), and how many of those next
    events are flagged too (``repeated``).

    Events are ordered by ``seconds``, then ``order``. The per-row window runs per
    (key, time bucket) and counts the steps inside each bucket; the same pass keeps
    each bucket's first and last event. The step from a bucket's last event to the
    next busy bucket's first is then found on one summary row per bucket, so the
    events are shuffled once and no task holds more than one bucket of a key.
    """
    ev = events.select(
        key,
        F.col(seconds).alias("t"),
        F.col(order).alias("o"),
        F.coalesce(F.col(flag), F.lit(False)).alias("flag"),
    ).where(F.col("t").isNotNull())
    ev = ev.withColumn("bucket", F.expr(f"t div {bucket_seconds}"))

    in_bucket = Window.partitionBy(key, "bucket").orderBy("t", "o")
    near = F.coalesce(F.lead("t").over(in_bucket) - F.col("t") <= gap_seconds, F.lit(False))
    steps = ev.withColumns({"near": near, "next_flag": F.coalesce(F.lead("flag").over(in_bucket), F.lit(False))})
    buckets = steps.groupBy(key, "bucket").agg(
        F.count_if("flag").alias("flagged"),
        F.count_if(F.col("flag") & F.col("near")).alias("followed"),
        F.count_if(F.col("flag") & F.col("near") & F.col("next_flag")).alias("repeated"),
        F.min(F.struct("t", "o", "flag")).alias("first"),
        F.max(F.struct("t", "o", "flag")).alias("last"),
    )

    by_bucket = Window.partitionBy(key).orderBy("bucket")
    next_first = F.lead("first").over(by_bucket)
    across = F.col("last.flag") & F.coalesce(next_first["t"] - F.col("last.t") <= gap_seconds, F.lit(False))
    joined = buckets.select(
        key,
        "flagged",
        (F.col("followed") + across.cast("long")).alias("followed"),
        (F.col("repeated") + (across & F.coalesce(next_first["flag"], F.lit(False))).cast("long")).alias("repeated"),
    )
    return joined.groupBy(key).agg(
        F.sum("flagged").alias("flagged"), F.sum("followed").alias("followed"), F.sum("repeated").alias("repeated")
    )
