"""Access-log operators: parse and validate raw lines, then the reports over the
clean log.

The clean log has one row per ``line_id`` whose line is valid, with columns
``line_id, host, ts_raw, request, status, bytes, day, hour``. Re-sent copies share
a ``line_id`` and are identical, so reports that only count distinct values or
take a minimum or maximum can skip the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.functions import logline

CLEAN_COLUMNS = ("line_id", "host", "ts_raw", "request", "status", "bytes", "day", "hour")


def parse_log(access_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw fields plus a never-null ``valid`` flag for each stored row, in one projection.

    Keep filters on ``valid`` above an aggregation (as ``clean_log`` does): a filter
    right above this projection is pushed down into the scan with every field
    expression inlined, which repeats the line pattern per check and, for a table
    that had to be spread over the cores, puts the parsing back into the scan task.
    """
    fields = access_log.select("line_id", "received_at", "line", *keep, *logline.parse_line(F.col("line")))
    return fields.withColumn(
        "valid",
        logline.is_valid(*(F.col(c) for c in logline.FIELDS)),
    )


def typed_lines(parsed: DataFrame, extra=()) -> DataFrame:
    return parsed.select(
        "line_id",
        "host",
        "ts_raw",
        "request",
        F.col("status_raw").try_cast("int").alias("status"),
        F.col("bytes_raw").try_cast("bigint").alias("bytes"),
        logline.written_day(F.col("ts_raw")).alias("day"),
        logline.written_hour(F.col("ts_raw")).alias("hour"),
        *extra,
    )


def once_per_line(access_log: DataFrame) -> DataFrame:
    """Parsed rows, one per ``line_id`` (re-sent copies are identical)."""
    return parse_log(access_log).dropDuplicates(["line_id"])


def clean_log(access_log: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """The clean log: one typed row per valid ``line_id``; with ``keep_arrival``
    also ``received_at``."""
    valid = once_per_line(access_log).where("valid")
    return typed_lines(valid, ["received_at"] if keep_arrival else [])


def ingest_rows(access_log: DataFrame) -> DataFrame:
    """One row per ``line_id``: the clean columns for a valid line, the stored
    text for a failing one, and the ``valid`` verdict.

    Copies are dropped before parsing, so the shuffle carries the stored text only."""
    typed = typed_lines(parse_log(access_log.dropDuplicates(["line_id"])), ["valid", "line"])
    valid = F.col("valid")
    return typed.select(
        "line_id",
        "valid",
        *[F.when(valid, F.col(c)).alias(c) for c in CLEAN_COLUMNS[1:]],
        F.when(~valid, F.col("line")).alias("line"),
    )


def bad_lines(access_log: DataFrame) -> DataFrame:
    """The quarantine: one row per ``line_id`` whose line fails, with its stored text."""
    return once_per_line(access_log).where(~F.col("valid")).select("line_id", "line")


def bad_row_count(access_log: DataFrame) -> DataFrame:
    """One row: the number of distinct failing ``line_id`` values."""
    return bad_lines(access_log).agg(F.count("*").alias("bad"))


def duplicate_lines(access_log: DataFrame) -> DataFrame:
    """Line ids stored more than once, valid or not, with their number of copies."""
    return (
        access_log.groupBy("line_id")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def daily_bytes(clean: DataFrame) -> DataFrame:
    """Bytes per day and status class (first digit), with the share of the day's bytes that
    error responses take; null if the day served none."""
    size = F.col("bytes").cast("decimal(38,0)")
    failed = F.when(F.col("status") >= 400, size).otherwise(0)
    first_digit = F.substring(F.col("status").cast("string"), 1, 1).cast("int").alias("status_class")
    counts = clean.groupBy("day", first_digit).agg(*[F.sum(c).cast("decimal(38,0)").alias(n) for c, n in ((size, "bytes"), (failed, "failed"))])
    day = Window.partitionBy("day")
    total = F.sum("bytes").over(day)
    share = F.when(total > 0, F.sum("failed").over(day).cast("double") / total.cast("double"))
    return counts.withColumn("error_share", share).drop("failed")


def broken_links(access_log: DataFrame) -> DataFrame:
    """``(referrer, url, requests)``: pages whose links led to a missing URL (status 404).

    The referrer is the quoted text after the response size; lines without one are left
    out. Only lines with the status in its place are parsed.
    """
    missing = parse_log(access_log.where(F.col("line").contains('" 404 ')), keep=())
    quoted = F.regexp_extract("line", logline.LINE_PATTERN + r' "([^"]*)"', len(logline.FIELDS) + 1)
    links = missing.select("line_id", "valid", "status_raw", quoted.alias("referrer"), F.get(F.split("request", " "), 1).alias("url"))
    once = links.dropDuplicates(["line_id"]).where("valid and status_raw = '404'").where(~F.col("referrer").isin("", "-"))
    return once.groupBy("referrer", "url").agg(F.count("*").alias("requests"))


def daily_report(clean: DataFrame) -> DataFrame:
    """``(day, requests, failed, hosts, peak_hour)`` per written day; the busiest hour is
    labelled by its end."""
    per_hour = clean.groupBy("day", "host", "hour").agg(F.count("*").alias("n"), F.count_if(F.col("status") >= 400).alias("failed"))
    by_hour = F.array(*[F.sum(F.when(F.col("hour") == hour, F.col("n")).otherwise(0)) for hour in range(24)])
    totals = F.sum("n").alias("requests"), F.sum("failed").alias("failed"), F.count_distinct("host").alias("hosts"), by_hour.alias("by_hour")
    end = F.array_position("by_hour", F.array_max("by_hour")).cast("int")  # the earliest of equally busy hours
    return per_hour.groupBy("day").agg(*totals).select("day", "requests", "failed", "hosts", F.format_string("%02d:00", end).alias("peak_hour"))


def status_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("status").agg(F.count("*").alias("n")).orderBy("status")


def status_share(clean: DataFrame) -> DataFrame:
    """Share of every status among all clean rows.

    The total is summed over the per-status counts, one row per distinct status,
    so the single-partition window stays small and the clean log is read once."""
    counts = clean.groupBy("status").agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.select("status", "n", share.alias("share")).orderBy("status")


def top_status_share(clean: DataFrame, k: int = 5) -> DataFrame:
    """Shares of the k commonest statuses out of those k only (ties by status)."""
    top = clean.groupBy("status").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "status").limit(k)
    # The sum runs over at most k rows, so the single-partition window is bounded.
    return top.select("status", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def status_by_day(clean: DataFrame) -> DataFrame:
    return clean.groupBy("day", "status").agg(F.count("*").alias("n")).orderBy("day", "status")


def host_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("host").agg(F.count("*").alias("n"))


def _valid_host() -> Column:
    return F.when(F.col("valid"), F.col("host"))


def _valid_day() -> Column:
    return F.when(F.col("valid"), logline.written_day(F.col("ts_raw")))


def unique_hosts(parsed: DataFrame) -> DataFrame:
    """Exact distinct hosts of valid lines, from ``parse_log`` rows.

    Copies cannot change a distinct count, so this skips the de-duplication
    shuffle; invalid rows carry a null host, which the count ignores.
    """
    return parsed.agg(F.count_distinct(_valid_host()).alias("hosts"))


def _sketched(lg_config_k: int) -> Column:
    # A DataSketches HLL sketch: one binary buffer per group, mergeable across
    # partitions and days; relative error about 1.04 / sqrt(2 ** lg_config_k).
    return F.hll_sketch_estimate(F.hll_sketch_agg(_valid_host(), lg_config_k))


def unique_hosts_approx(parsed: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct valid hosts (about 0.4% relative error at the default size)."""
    return parsed.agg(_sketched(lg_config_k).alias("hosts"))


def _per_day(parsed: DataFrame, counted: Column) -> DataFrame:
    # Invalid rows fall in a null day whose count is 0; dropping it with a filter on
    # the count keeps the filter above the aggregation.
    per_day = parsed.groupBy(_valid_day().alias("day")).agg(counted.alias("hosts"))
    return per_day.where(F.col("hosts") > 0).orderBy("day")


def daily_hosts(parsed: DataFrame) -> DataFrame:
    return _per_day(parsed, F.count_distinct(_valid_host()))


def daily_hosts_approx(parsed: DataFrame, lg_config_k: int = 16) -> DataFrame:
    return _per_day(parsed, _sketched(lg_config_k))


def top_failing_hosts(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k hosts with most responses of status 400 or above, ties by host."""
    return (
        clean.where(F.col("status") >= 400)
        .groupBy("host")
        .agg(F.count("*").alias("failures"))
        .orderBy(F.desc("failures"), "host")
        .limit(k)
    )


def hourly_traffic(clean: DataFrame, day: str) -> DataFrame:
    """Total and failed requests per written hour of one written day."""
    return (
        clean.where(F.col("day") == F.lit(day).cast("date"))
        .groupBy("hour")
        .agg(F.count("*").alias("requests"), F.count_if(F.col("status") >= 400).alias("failed"))
        .orderBy("hour")
    )


def hourly_failure_rate(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("day", "hour")
        .agg(F.count("*").alias("requests"), F.count_if(F.col("status") >= 400).alias("failed"))
        .withColumn("failure_rate", F.col("failed") / F.col("requests"))
        .orderBy("day", "hour")
    )


def host_daily_activity(clean: DataFrame) -> DataFrame:
    return clean.groupBy("host", "day").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status") >= 400).alias("failed"),
        F.sum("bytes").alias("bytes"),
    )


def peak_hours(clean: DataFrame, label_by_end: bool) -> DataFrame:
    """Busiest hour per day, ties by the earlier hour.

    Labels are ``HH:00`` of the hour's start, or of its end when ``label_by_end``
    (so hour 23 becomes ``24:00``). The window runs over the small day-by-hour
    count table, and Spark plans it as a per-day group limit.
    """
    per_hour = clean.groupBy("day", "hour").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("n"), "hour"))
    shown = F.col("hour") + (1 if label_by_end else 0)
    return (
        per_hour.withColumn("rank", rank)
        .where("rank = 1")
        .select("day", F.format_string("%02d:00", shown).alias("label"), "n")
        .orderBy("day")
    )


def request_path(request: Column) -> Column:
    """The path of a request line without its query string, percent-decoded.

    A ``+`` stays a ``+`` (it only means a space in form data), and a path with a
    broken escape is kept as written.
    """
    raw = F.substring_index(F.regexp_extract(request, r"^[A-Z]* ([^ ]*)", 1), "?", 1)
    return F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)


def top_paths(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested paths of each day, with their failed requests; ties by path.

    The per-day ranking is planned as a window group limit, so only the leading
    rows of each partition cross the shuffle.
    """
    per_path = clean.groupBy("day", request_path(F.col("request")).alias("path")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") >= 400).alias("failed")
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("requests"), "path"))
    ranked = per_path.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "path", "requests", "failed").orderBy("day", "rank")


def size_stats(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.avg("bytes").alias("mean_bytes"),
    )


def size_quantiles_approx(clean: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of ``bytes``; rank error at most ``1/accuracy`` of the rows."""
    qs = [float(q) for q in quantiles]
    values = clean.agg(F.percentile_approx("bytes", qs, accuracy).alias("v"))
    return values.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("bytes")))
    )


def late_lines(clean_with_arrival: DataFrame, max_delay_seconds: int = 1800) -> DataFrame:
    """Clean lines stored more than ``max_delay_seconds`` after their written UTC time."""
    event_utc = logline.utc_event_time(F.col("day"), F.col("ts_raw"))
    lagged = clean_with_arrival.select(
        "line_id",
        event_utc.alias("event_utc"),
        "received_at",
        (F.unix_micros("received_at") - F.unix_micros(event_utc)).alias("lag_micros"),
    )
    return lagged.where(F.col("lag_micros") > max_delay_seconds * 1_000_000).select(
        "line_id", "event_utc", "received_at", F.expr("lag_micros div 1000000").alias("lag_seconds")
    )


def with_event_time(clean: DataFrame) -> DataFrame:
    """Add ``event_time``, the written local time as ``timestamp_ntz``, and
    ``event_sec``, the same time as whole seconds for gap arithmetic."""
    return clean.withColumns(
        {
            "event_time": logline.local_event_time(F.col("day"), F.col("ts_raw")),
            "event_sec": logline.local_seconds(F.col("day"), F.col("ts_raw")),
        }
    )
