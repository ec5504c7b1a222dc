import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_json_matches_sql, assert_matches_sql, rows
from weft.operators import logs, sessions, sketches
from weft.plans import logs as plans
from weft.sources.schemas import ACCESS_LOG

ORACLES = [
    ("access_log_ingest", "CLEAN_LOG_SQL"),
    ("log_bad_lines", "BAD_LINES_SQL"),
    ("log_bad_rows", "BAD_ROWS_SQL"),
    ("log_duplicate_lines", "DUPLICATE_LINES_SQL"),
    ("log_status_counts", "STATUS_COUNTS_SQL"),
    ("log_status_share", "STATUS_SHARE_SQL"),
    ("log_top_status_share", "TOP_STATUS_SHARE_SQL"),
    ("log_status_by_day", "STATUS_BY_DAY_SQL"),
    ("log_daily_bytes", "DAILY_BYTES_SQL"),
    ("log_host_counts", "HOST_COUNTS_SQL"),
    ("log_unique_hosts", "UNIQUE_HOSTS_SQL"),
    ("log_daily_hosts", "DAILY_HOSTS_SQL"),
    ("log_top_failing_hosts", "TOP_FAILING_HOSTS_SQL"),
    ("log_hourly_traffic", "HOURLY_TRAFFIC_SQL"),
    ("log_hourly_failure_rate", "HOURLY_FAILURE_RATE_SQL"),
    ("log_host_daily_activity", "HOST_DAILY_ACTIVITY_SQL"),
    ("log_peak_hour_end", "PEAK_HOUR_END_SQL"),
    ("log_peak_hour_start", "PEAK_HOUR_START_SQL"),
    ("log_size_stats", "SIZE_STATS_SQL"),
    ("log_late_lines", "LATE_LINES_SQL"),
    ("log_top_paths", "TOP_PATHS_SQL"),
    ("log_status_transitions", "STATUS_TRANSITIONS_SQL"),
    ("log_broken_links", "BROKEN_LINKS_SQL"),
]
REPORT_SQL = {
    "bad_rows": plans.BAD_ROWS_SQL,
    "status_counts": plans.STATUS_COUNTS_SQL,
    "top_status_share": plans.TOP_STATUS_SHARE_SQL,
    "host_counts": plans.HOST_COUNTS_SQL,
    "unique_hosts": plans.UNIQUE_HOSTS_SQL,
    "daily_hosts": plans.DAILY_HOSTS_SQL,
    "top_failing_hosts": plans.TOP_FAILING_HOSTS_SQL,
    "hourly_traffic": plans.HOURLY_TRAFFIC_SQL,
    "peak_hour_end": plans.PEAK_HOUR_END_SQL,
    "size_stats": plans.SIZE_STATS_SQL,
}


def test_every_part_of_the_report(spark, sf01, duck01):
    parts = {}
    for r in plans.access_log_report(spark, sf01).collect():
        parts.setdefault(r.report, []).append(r.row)
    assert set(parts) == set(REPORT_SQL)
    for name, sql in REPORT_SQL.items():
        assert_json_matches_sql(parts[name], duck01, sql)


@pytest.mark.parametrize("job,sql", ORACLES)
def test_matches_duckdb_sql(spark, sf01, duck01, job, sql):
    assert_matches_sql(getattr(plans, job)(spark, sf01), duck01, getattr(plans, sql))


def make_log(spark, lines, received="2030-02-25 10:00:00"):
    at = datetime.datetime.fromisoformat(received)
    data = [(i, "web-01", at, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, ACCESS_LOG)


# Made-up log lines for the field rules; some are corrupted on purpose.
GOOD = '10.1.2.3 - - [05/Mar/2020:01:10:00 +0330] "GET /a HTTP/1.1" 200 512 "-" "agent"'


def verdicts(spark, lines):
    parsed = logs.parse_log(make_log(spark, lines)).orderBy("line_id")
    return [r.valid for r in parsed.collect()]


def test_field_rules(spark):
    lines = [
        GOOD,
        "",
        '10.1.2.3 - alice [05/Mar/2020:01:10:00 +0330] "GET /a HTTP/1.1" 200 512',
        '999.1.1.1 - - [05/Mar/2020:01:10:00 +0330] "GET /a HTTP/1.1" 200 512',
        '::1 - - [05/Mar/2020:01:10:00 +0330] "GET /a HTTP/1.1" 200 512',
        '10.1.2.3 - - [05/Mar/2020:01:10:00 +0330] "GET /a HTTP/1.1" 200 -',
        '10.1.2.3 - - [05/Mar/2020:01:10:00 +0330] "GET /a HTTP/1.1" 600 5',
        '10.1.2.3 - - [31/Feb/2020:01:10:00 +0330] "GET /a HTTP/1.1" 200 5',
        '10.1.2.3 - - [05/Mar/2020:24:10:00 +0330] "GET /a HTTP/1.1" 200 5',
        '10.1.2.3 - - [05/Mar/:01:10:00 +0330] "GET /a HTTP/1.1" 200 5',
        '10.1.2.3 - - [05/Mar/2020:01:10:00 +0330] "get /a HTTP/1.1" 200 5',
        '10.1.2.3 - - [05/Mar/2020:01:10:00 +0330] "-" 200 5',
        '10.1.2.3 - - [05/Mar/2020:01:10:00 +0330] "GET /a HTTP/1.1" 200 3000000000',
        "binary \x00\x01 junk",
        '10.1.2.3 - - [05/Mar/2020:01:10:00 +0330] "GET /cut',
    ]
    assert verdicts(spark, lines) == [
        True, False, True, True, False, False, False, False, False, False, False, False, True, False, False,
    ]


def test_written_day_and_hour_ignore_offset(spark):
    clean = logs.clean_log(make_log(spark, [GOOD])).first()
    assert clean.day == datetime.date(2020, 3, 5)
    assert clean.hour == 1
    assert clean.status == 200 and clean.bytes == 512


def test_large_size_kept_exactly(spark):
    line = GOOD.replace(" 512 ", " 3000000000 ")
    assert logs.size_stats(logs.clean_log(make_log(spark, [line]))).first().max_bytes == 3_000_000_000


def test_copies_count_once_and_partition_the_log(spark):
    log = make_log(spark, [GOOD, GOOD, "bad line"])
    copies = log.unionByName(log.where("line_id = 0"))
    assert logs.clean_log(copies).count() == 2
    assert logs.bad_row_count(copies).first().bad == 1
    distinct = copies.select("line_id").distinct().count()
    assert logs.clean_log(copies).count() + logs.bad_row_count(copies).first().bad == distinct


def test_status_class_is_the_first_digit(spark):
    # Made up: a status of four digits is valid, too.
    made = '10.0.0.1 - - [25/Feb/2030:10:00:00 +0200] "GET / HTTP/1.1" {} {} "-" "a"'
    clean = logs.clean_log(make_log(spark, [made.format(200, 30), made.format(4040, 10)]))
    assert {(r.status_class, int(r.bytes), r.error_share) for r in logs.daily_bytes(clean).collect()} == {(2, 30, 0.25), (4, 10, 0.25)}


def test_peak_hour_labels_and_ties(spark):
    at = lambda h: GOOD.replace("01:10:00", f"{h:02d}:10:00")
    lines = [at(23), at(23), at(5), at(7), at(7), at(5)]
    clean = logs.clean_log(make_log(spark, lines))
    end = logs.peak_hours(clean, label_by_end=True).first()
    start = logs.peak_hours(clean, label_by_end=False).first()
    assert (end.label, end.n) == ("06:00", 2)
    assert start.label == "05:00"
    only_late = logs.clean_log(make_log(spark, [at(23)]))
    assert logs.peak_hours(only_late, True).first().label == "24:00"
    assert logs.peak_hours(only_late, False).first().label == "23:00"


def test_shares_sum_to_one(spark, sf01):
    for job in (plans.log_status_share, plans.log_top_status_share):
        assert abs(sum(r.share for r in job(spark, sf01).collect()) - 1.0) < 1e-9


def test_approximate_counts_within_bounds(spark, sf01):
    exact = plans.log_unique_hosts(spark, sf01).first().hosts
    approx = plans.log_unique_hosts_approx(spark, sf01).first().hosts
    assert abs(approx - exact) <= 0.02 * exact
    exact_days = dict(rows(plans.log_daily_hosts(spark, sf01)))
    for day, hosts in rows(plans.log_daily_hosts_approx(spark, sf01)):
        assert abs(hosts - exact_days[day]) <= 0.02 * exact_days[day]


def test_size_quantiles_rank_bounds(spark, sf01):
    sizes = sorted(r.bytes for r in logs.clean_log(plans._raw(spark, sf01)).select("bytes").collect())
    n = len(sizes)
    for q, value in rows(plans.log_size_quantiles_approx(spark, sf01)):
        lo = sum(1 for s in sizes if s < value)
        hi = sum(1 for s in sizes if s <= value)
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_heavy_hitters_bounds(spark, sf01):
    clean = logs.clean_log(plans._raw(spark, sf01))
    total = clean.count()
    exact = {r.host: r.n for r in logs.host_counts(clean).collect()}
    found = {r.host: r.n for r in plans.log_top_hosts_approx(spark, sf01).collect()}
    for host, n in exact.items():
        if n >= 0.01 * total:
            assert host in found
    for host, n in found.items():
        assert exact[host] >= 0.005 * total
        assert abs(exact[host] - n) <= 0.001 * total


def test_heavy_hitters_keeps_a_dominant_value(spark):
    values = ["hot"] * 400 + [f"v{i}" for i in range(600)]
    df = spark.createDataFrame([(v,) for v in values], "host string").repartition(4)
    found = {r.value: r.n for r in sketches.heavy_hitters(df, "host", 0.2, 0.01).collect()}
    assert set(found) == {"hot"}
    assert 400 - 10 <= found["hot"] <= 400


def brute_sessions(events, gap):
    out = {}
    for host, t in sorted(events):
        out.setdefault(host, []).append(t)
    result = set()
    for host, times in out.items():
        start = prev = times[0]
        count = 1
        for t in times[1:]:
            if t - prev > gap:
                result.add((host, start, prev, count))
                start, count = t, 0
            count += 1
            prev = t
        result.add((host, start, prev, count))
    return result


@pytest.mark.parametrize("bucket", [1, 37, 500, 100000])
def test_sessions_match_brute_force_across_buckets(spark, bucket):
    import random

    rng = random.Random(3)
    events = [("hot", t) for t in sorted(rng.sample(range(0, 40000), 900))]
    events += [("tail", t) for t in (0, 10, 1900, 1950, 5000, 5000)]
    df = spark.createDataFrame(events, "host string, sec long").withColumn("t", F.col("sec"))
    got = {tuple(r) for r in sessions.sessions(df, "host", "sec", "t", gap_seconds=120, bucket_seconds=bucket).collect()}
    assert got == brute_sessions(events, 120)


def test_host_sessions_cover_the_clean_log(spark, sf01):
    total = logs.clean_log(plans._raw(spark, sf01)).count()
    found = plans.log_host_sessions(spark, sf01).agg(F.sum("requests")).first()[0]
    assert found == total


def test_clusters_assign_every_host(spark, sf01):
    clusters = plans.log_host_clusters(spark, sf01)
    assert clusters.count() == plans.log_unique_hosts(spark, sf01).first().hosts


def test_request_paths_decode_and_drop_queries(spark):
    # Made-up request lines with encodings, a query string and a broken escape.
    requests = ["GET /caf%C3%A9?x=1 HTTP/1.1", "GET /a+b HTTP/1.1", "GET /bad%ZZ HTTP/1.1", " /empty HTTP/1.1"]
    df = spark.createDataFrame([(r,) for r in requests], "request string")
    assert [r[0] for r in df.select(logs.request_path(F.col("request"))).collect()] == ["/café", "/a+b", "/bad%ZZ", "/empty"]


def test_top_paths_plan_limits_before_the_shuffle(spark, sf01, capsys):
    plans.log_top_paths(spark, sf01).explain()
    assert "WindowGroupLimit" in capsys.readouterr().out


def _follow_ups_by_brute_force(events, gap):
    out = {}
    for key in {e[0] for e in events}:
        mine = sorted((t, o, f) for k, t, o, f in events if k == key and t is not None)
        flagged = followed = repeated = 0
        for (t, _, f), nxt in zip(mine, mine[1:] + [None]):
            flagged += bool(f)
            close = nxt is not None and nxt[0] - t <= gap
            followed += bool(f) and close
            repeated += bool(f) and close and bool(nxt[2])
        out[key] = (key, flagged, followed, repeated)
    return sorted(out.values())


@pytest.mark.parametrize("bucket", [1, 7, 60, 100000])
def test_follow_ups_match_one_window_per_key(spark, bucket):
    # Ties on time, runs across bucket edges, a gap just over the limit, null times and flags.
    events = [
        ("a", 0, 1, True), ("a", 0, 2, True), ("a", 5, 3, False), ("a", 6, 4, True), ("a", 16, 5, True),
        ("a", 17, 6, True), ("a", 28, 7, False), ("a", 40, 8, True), ("a", 40, 9, None), ("a", None, 10, True),
        ("b", 3, 1, True), ("b", 13, 2, True), ("b", 24, 3, True), ("c", 9, 1, False),
        ("d", 100, 2, True), ("d", 100, 1, False), ("d", 111, 3, True),
    ]
    df = spark.createDataFrame(events, "k string, t long, o long, f boolean")
    found = rows(sessions.follow_ups(df, "k", "t", "o", "f", gap_seconds=10, bucket_seconds=bucket))
    expected = _follow_ups_by_brute_force([(k, t, o, bool(f)) for k, t, o, f in events], 10)
    assert found == expected
