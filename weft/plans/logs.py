"""Access-log jobs: ingest the raw log into the clean log, and the reports over it.

Each report reads ``access_log.parquet`` from the tables folder and plans the
clean log inline, so Catalyst prunes it to the columns the report needs. The
ingest job writes the clean log once, partitioned by written day, for runs of
many reports (see ``access_log_report``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import logs, sessions, sketches
from weft.session import checkpoint, new_path
from weft.sources.tables import read_table

REPORT_DAY = "2030-02-28"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log", key="line_id")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return logs.clean_log(_raw(spark, root))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return logs.parse_log(_raw(spark, root))


@dataclass(frozen=True)
class Ingested:
    path: str
    bad_lines: int


def ingest(access_log: DataFrame, out_dir: str) -> Ingested:
    """Parse once and write the clean log and the quarantine in one pass.

    Rows land under ``valid=true/day=...`` (the clean log, pruned by day) and
    ``valid=false`` (bad lines with their text). Copies share a ``line_id`` and a
    verdict, so one de-duplication serves both.
    """
    spark = access_log.sparkSession
    path = f"{out_dir}/log"
    logs.ingest_rows(access_log).write.mode("errorifexists").partitionBy("valid", "day").parquet(path)
    bad = read_bad(spark, path).count()
    return Ingested(path, bad)


def _valid_flag():
    return F.col("valid").cast("boolean")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean log written by ``ingest``; filters on ``day`` prune folders."""
    stored = spark.read.parquet(path).where(_valid_flag())
    return stored.withColumn("day", F.col("day").cast("date")).select(*logs.CLEAN_COLUMNS)


def read_bad(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(~_valid_flag()).select("line_id", "line")


def access_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    done = ingest(_raw(spark, root), new_path(spark, "access-log"))
    print(f"access log ingest: {done.bad_lines} invalid lines quarantined under {done.path}/valid=false")
    return read_clean(spark, done.path)


def log_bad_lines(spark, root):
    return logs.bad_lines(_raw(spark, root))


def log_bad_rows(spark, root):
    return logs.bad_row_count(_raw(spark, root))


def log_duplicate_lines(spark, root):
    return logs.duplicate_lines(_raw(spark, root).select("line_id"))


def log_status_counts(spark, root):
    return logs.status_counts(_clean(spark, root))


def log_status_share(spark, root):
    return logs.status_share(_clean(spark, root))


def log_top_status_share(spark, root, k: int = 5):
    return logs.top_status_share(_clean(spark, root), k)


def log_status_by_day(spark, root):
    return logs.status_by_day(_clean(spark, root))


def log_daily_bytes(spark, root):
    return logs.daily_bytes(_clean(spark, root))


def log_broken_links(spark, root):
    return logs.broken_links(_raw(spark, root))


def log_host_counts(spark, root):
    return logs.host_counts(_clean(spark, root))


def log_unique_hosts(spark, root):
    return logs.unique_hosts(_parsed(spark, root))


def log_unique_hosts_approx(spark, root):
    return logs.unique_hosts_approx(_parsed(spark, root))


def log_daily_hosts(spark, root):
    return logs.daily_hosts(_parsed(spark, root))


def log_daily_hosts_approx(spark, root):
    return logs.daily_hosts_approx(_parsed(spark, root))


def log_top_failing_hosts(spark, root, k: int = 5):
    return logs.top_failing_hosts(_clean(spark, root), k)


def log_hourly_traffic(spark, root, day: str = REPORT_DAY):
    return logs.hourly_traffic(_clean(spark, root), day)


def log_hourly_traffic_on(clean: DataFrame, day: str = REPORT_DAY) -> DataFrame:
    """Hourly traffic of one day over a stored clean log, reading only that day's folder."""
    return logs.hourly_traffic(clean, day)


def log_hourly_failure_rate(spark, root):
    return logs.hourly_failure_rate(_clean(spark, root))


def log_host_daily_activity(spark, root):
    return logs.host_daily_activity(_clean(spark, root))


def log_peak_hour_end(spark, root):
    return logs.peak_hours(_clean(spark, root), label_by_end=True)


def log_peak_hour_start(spark, root):
    return logs.peak_hours(_clean(spark, root), label_by_end=False)


def log_top_paths(spark, root, k: int = 10):
    return logs.top_paths(_clean(spark, root), k)


def log_size_stats(spark, root):
    return logs.size_stats(_clean(spark, root))


def log_size_quantiles_approx(spark, root):
    return logs.size_quantiles_approx(_clean(spark, root))


def log_top_hosts_approx(spark, root, min_share: float = 0.01, max_error_share: float = 0.0005):
    found = sketches.heavy_hitters(_clean(spark, root), "host", min_share, max_error_share)
    return found.select(F.col("value").alias("host"), "n")


def log_late_lines(spark, root, max_delay_seconds: int = 1800):
    return logs.late_lines(logs.clean_log(_raw(spark, root), keep_arrival=True), max_delay_seconds)


def log_host_sessions(spark, root, gap_seconds: int = 1800):
    timed = logs.with_event_time(_clean(spark, root))
    return sessions.sessions(timed, "host", "event_sec", "event_time", gap_seconds).select(
        "host", "session_start", "session_end", "requests"
    )


def log_status_transitions(spark, root, gap_seconds: int = 1800):
    """Per host with failures: how many failed requests the host follows up within
    the session gap, and the share of those follow-ups that fail again. Scanners
    and broken clients fail in runs; a browser hitting one missing page does not."""
    timed = logs.with_event_time(_clean(spark, root)).withColumn("failed", F.col("status") >= 400)
    steps = sessions.follow_ups(timed, "host", "event_sec", "line_id", "failed", gap_seconds)
    return steps.where(F.col("flagged") > 0).select(
        "host",
        F.col("flagged").alias("failures"),
        "followed",
        F.col("repeated").alias("repeated_failures"),
        F.try_divide(F.col("repeated"), F.col("followed")).alias("repeat_share"),
    )


def host_features(clean: DataFrame) -> DataFrame:
    """Per host: request volume, failure share, mean size and the share of its
    requests in each quarter of the day."""
    quarters = [F.avg((F.col("hour").between(6 * q, 6 * q + 5)).cast("double")).alias(f"q{q}") for q in range(4)]
    return clean.groupBy("host").agg(
        F.count("*").alias("requests"),
        F.avg((F.col("status") >= 400).cast("double")).alias("failure_share"),
        F.avg("bytes").alias("mean_bytes"),
        F.count_distinct("day", "hour").alias("active_hours"),
        *quarters,
    )


def host_clusters(clean: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means over standardised host features (log volume, failure share, log size,
    active hours, day-quarter shares), to tell crawlers, scanners and shoppers apart.

    The per-host table is checkpointed once; k-means passes over it many times."""
    feats = checkpoint(host_features(clean)).withColumns(
        {
            "log_requests": F.log1p("requests"),
            "log_bytes": F.log1p("mean_bytes"),
            "log_hours": F.log1p("active_hours"),
        }
    )
    inputs = ["log_requests", "failure_share", "log_bytes", "log_hours", "q0", "q1", "q2", "q3"]
    vectors = VectorAssembler(inputCols=inputs, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vectors).transform(vectors)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "host", "cluster", "requests", "failure_share", "mean_bytes", "active_hours"
    )


def log_host_clusters(spark, root):
    return host_clusters(_clean(spark, root))


REPORTS = {
    "status_counts": logs.status_counts,
    "top_status_share": logs.top_status_share,
    "host_counts": logs.host_counts,
    "unique_hosts": lambda clean: logs.unique_hosts(clean.withColumn("valid", F.lit(True))),
    "daily_hosts": lambda clean: logs.daily_hosts(clean.withColumn("valid", F.lit(True))),
    "top_failing_hosts": logs.top_failing_hosts,
    "hourly_traffic": lambda clean: logs.hourly_traffic(clean, REPORT_DAY),
    "peak_hour_end": lambda clean: logs.peak_hours(clean, True),
    "size_stats": logs.size_stats,
}


def access_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Ingest once, then run every report on the stored clean log.

    Returns ``(report, row)`` with each report row as JSON, so one result holds
    the whole run.
    """
    done = ingest(_raw(spark, root), new_path(spark, "access-log"))
    clean = read_clean(spark, done.path)
    parts = [spark.createDataFrame([("bad_rows", f'{{"bad":{done.bad_lines}}}')], "report string, row string")]
    for name, report in REPORTS.items():
        out = report(clean)
        parts.append(out.select(F.lit(name).alias("report"), F.to_json(F.struct(*out.columns)).alias("row")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# DuckDB SQL stating the same results, for tests (stored tables registered as views by name),
# written independently of the Spark expressions.
CHECKED_LOG_SQL = r"""
WITH fields AS (
  SELECT line_id, received_at, line,
         regexp_matches(line, '^(\S+) \S+ \S+ (\[[^\]]*\]) "([^"]*)" (\S+) (\S+)') AS m,
         regexp_extract(line, '^(\S+) \S+ \S+ (\[[^\]]*\]) "([^"]*)" (\S+) (\S+)', 1) AS host,
         regexp_extract(line, '^(\S+) \S+ \S+ (\[[^\]]*\]) "([^"]*)" (\S+) (\S+)', 2) AS ts_raw,
         regexp_extract(line, '^(\S+) \S+ \S+ (\[[^\]]*\]) "([^"]*)" (\S+) (\S+)', 3) AS request,
         regexp_extract(line, '^(\S+) \S+ \S+ (\[[^\]]*\]) "([^"]*)" (\S+) (\S+)', 4) AS status_raw,
         regexp_extract(line, '^(\S+) \S+ \S+ (\[[^\]]*\]) "([^"]*)" (\S+) (\S+)', 5) AS bytes_raw
  FROM access_log
), checked AS (
  SELECT *,
    coalesce(m
      AND regexp_matches(host, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
      AND regexp_matches(ts_raw, '^\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
      AND try_strptime(substr(ts_raw, 2, 11), '%d/%b/%Y') IS NOT NULL
      AND TRY_CAST(substr(ts_raw, 14, 2) AS INTEGER) < 24
      AND regexp_matches(request, '^[A-Z]* ')
      AND regexp_full_match(status_raw, '[1-5][0-9]{2}[0-9]*')
      AND TRY_CAST(status_raw AS INTEGER) IS NOT NULL
      AND regexp_full_match(bytes_raw, '[0-9]+')
      AND TRY_CAST(bytes_raw AS BIGINT) IS NOT NULL, false) AS valid
  FROM fields
)
"""

CLEAN_LOG_SQL = CHECKED_LOG_SQL + r"""
SELECT DISTINCT line_id, host, ts_raw, request,
       CAST(status_raw AS INTEGER) AS status,
       CAST(bytes_raw AS BIGINT) AS bytes,
       CAST(strptime(substr(ts_raw, 2, 11), '%d/%b/%Y') AS DATE) AS day,
       CAST(substr(ts_raw, 14, 2) AS INTEGER) AS hour
FROM checked WHERE valid
"""

BAD_LINES_SQL = CHECKED_LOG_SQL + "SELECT DISTINCT line_id, line FROM checked WHERE NOT valid"


def _over_clean(select: str) -> str:
    return f"WITH clean AS ({CLEAN_LOG_SQL}) {select}"


STATUS_COUNTS_SQL = _over_clean("SELECT status, count(*) AS n FROM clean GROUP BY status ORDER BY status")
STATUS_SHARE_SQL = _over_clean(
    "SELECT status, count(*) AS n, count(*) / (SELECT count(*) FROM clean) AS share FROM clean GROUP BY status"
)
TOP_STATUS_SHARE_SQL = _over_clean(
    "SELECT status, n, n / sum(n) OVER () AS share FROM "
    "(SELECT status, count(*) AS n FROM clean GROUP BY status ORDER BY n DESC, status LIMIT 5)"
)
STATUS_BY_DAY_SQL = _over_clean("SELECT day, status, count(*) AS n FROM clean GROUP BY day, status")
DAILY_BYTES_SQL = _over_clean(
    "SELECT day, CAST(left(CAST(status AS VARCHAR), 1) AS INTEGER) AS status_class, CAST(sum(bytes) AS DECIMAL(38,0)) AS bytes, "
    "sum(sum(bytes) FILTER (WHERE status >= 400)) OVER (PARTITION BY day) / nullif(sum(sum(bytes)) OVER (PARTITION BY day), 0) AS error_share "
    "FROM clean GROUP BY 1, 2"
)
HOST_COUNTS_SQL = _over_clean("SELECT host, count(*) AS n FROM clean GROUP BY host")
UNIQUE_HOSTS_SQL = _over_clean("SELECT count(DISTINCT host) AS hosts FROM clean")
DAILY_HOSTS_SQL = _over_clean("SELECT day, count(DISTINCT host) AS hosts FROM clean GROUP BY day ORDER BY day")
TOP_FAILING_HOSTS_SQL = _over_clean(
    "SELECT host, count(*) AS failures FROM clean WHERE status >= 400 GROUP BY host "
    "ORDER BY failures DESC, host LIMIT 5"
)
HOURLY_TRAFFIC_SQL = _over_clean(
    "SELECT hour, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS failed FROM clean "
    f"WHERE day = DATE '{REPORT_DAY}' GROUP BY hour ORDER BY hour"
)
HOURLY_FAILURE_RATE_SQL = _over_clean(
    "SELECT day, hour, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS failed, "
    "(count(*) FILTER (WHERE status >= 400)) / count(*) AS failure_rate FROM clean GROUP BY day, hour"
)
HOST_DAILY_ACTIVITY_SQL = _over_clean(
    "SELECT host, day, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS failed, "
    "CAST(sum(bytes) AS BIGINT) AS bytes FROM clean GROUP BY host, day"
)
_PEAK = (
    "SELECT day, printf('%02d:00', hour + {shift}) AS label, n FROM "
    "(SELECT day, hour, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, hour) AS r FROM "
    "(SELECT day, hour, count(*) AS n FROM clean GROUP BY day, hour)) WHERE r = 1 ORDER BY day"
)
PEAK_HOUR_END_SQL = _over_clean(_PEAK.format(shift=1))
PEAK_HOUR_START_SQL = _over_clean(_PEAK.format(shift=0))
SIZE_STATS_SQL = _over_clean(
    "SELECT min(bytes) AS min_bytes, max(bytes) AS max_bytes, avg(bytes) AS mean_bytes FROM clean"
)
BAD_ROWS_SQL = f"SELECT count(*) AS bad FROM ({BAD_LINES_SQL})"
DUPLICATE_LINES_SQL = "SELECT line_id, count(*) AS copies FROM access_log GROUP BY line_id HAVING count(*) > 1"
LATE_LINES_SQL = _over_clean(
    r"""
SELECT line_id, event_utc, received_at,
       (epoch_us(received_at) - epoch_us(event_utc)) // 1000000 AS lag_seconds
FROM (
  SELECT c.line_id, a.received_at,
         to_timestamp(CAST(epoch(CAST(c.day AS TIMESTAMP)) AS BIGINT)
           + c.hour * 3600
           + CAST(substr(c.ts_raw, 17, 2) AS INTEGER) * 60
           + CAST(substr(c.ts_raw, 20, 2) AS INTEGER)
           - (CASE WHEN substr(c.ts_raw, 23, 1) = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(c.ts_raw, 24, 2) AS INTEGER) * 3600 + CAST(substr(c.ts_raw, 26, 2) AS INTEGER) * 60)
         ) AS event_utc
  FROM clean c JOIN (SELECT DISTINCT line_id, received_at FROM access_log) a USING (line_id)
)
WHERE epoch_us(received_at) - epoch_us(event_utc) > 1800 * 1000000
"""
)
TOP_PATHS_SQL = _over_clean(
    """
SELECT day, CAST(r AS INTEGER) AS rank, path, requests, failed FROM (
  SELECT day, path, requests, failed, row_number() OVER (PARTITION BY day ORDER BY requests DESC, path) AS r
  FROM (SELECT day, url_decode(split_part(regexp_extract(request, '^[A-Z]* ([^ ]*)', 1), '?', 1)) AS path,
               count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS failed
        FROM clean GROUP BY 1, 2))
WHERE r <= 10
"""
)
STATUS_TRANSITIONS_SQL = _over_clean(
    """
SELECT host, count(*) FILTER (WHERE failed) AS failures,
       count(*) FILTER (WHERE failed AND next_sec - sec <= 1800) AS followed,
       count(*) FILTER (WHERE failed AND next_sec - sec <= 1800 AND next_failed) AS repeated_failures,
       count(*) FILTER (WHERE failed AND next_sec - sec <= 1800 AND next_failed)
         / nullif(count(*) FILTER (WHERE failed AND next_sec - sec <= 1800), 0) AS repeat_share
FROM (
  SELECT host, failed, sec,
         lead(sec) OVER (PARTITION BY host ORDER BY sec, line_id) AS next_sec,
         lead(failed) OVER (PARTITION BY host ORDER BY sec, line_id) AS next_failed
  FROM (SELECT host, line_id, status >= 400 AS failed,
               CAST(day - DATE '1970-01-01' AS BIGINT) * 86400 + CAST(substr(ts_raw, 14, 2) AS INTEGER) * 3600
                 + CAST(substr(ts_raw, 17, 2) AS INTEGER) * 60 + CAST(substr(ts_raw, 20, 2) AS INTEGER) AS sec
        FROM clean))
GROUP BY host
HAVING count(*) FILTER (WHERE failed) > 0
"""
)

BROKEN_LINKS_SQL = CHECKED_LOG_SQL + r"""
SELECT referrer, url, count(*) AS requests
FROM (SELECT DISTINCT line_id, split_part(request, ' ', 2) AS url,
             regexp_extract(line, '^\S+ \S+ \S+ \[[^\]]*\] "[^"]*" \S+ \S+ "([^"]*)"', 1) AS referrer
      FROM checked WHERE valid AND status_raw = '404')
WHERE referrer NOT IN ('', '-') GROUP BY 1, 2
"""
DAILY_REPORT_SQL = _over_clean("""
SELECT day, sum(n) AS requests, sum(failed) AS failed, any_value(hosts) AS hosts,
       printf('%02d:00', arg_max(hour, n * 100 - hour) + 1) AS peak_hour
FROM (SELECT day, hour, count(*) AS n, count(*) FILTER (status >= 400) AS failed FROM clean GROUP BY 1, 2)
JOIN (SELECT day, count(DISTINCT host) AS hosts FROM clean GROUP BY day) USING (day) GROUP BY day
""")
