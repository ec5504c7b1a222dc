import datetime
import os
import shutil
import time

from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, rows
from weft.functions import logline
from weft.operators import logs, tables
from weft.plans.logs import DAILY_REPORT_SQL
from weft.sources import schemas as S
from weft.streaming import baskets as SB
from weft.streaming import logs as SL
from weft.streaming import merge as M


def land(df, tmp, landing, name, stamp):
    out = f"{tmp}/stage-{name}"
    df.coalesce(1).write.parquet(out)
    (part,) = [f for f in os.listdir(out) if f.startswith("part-")]
    target = f"{landing}/{name}.parquet"
    os.makedirs(landing, exist_ok=True)
    shutil.copyfile(f"{out}/{part}", target)
    os.utime(target, (stamp, stamp))


# Made-up log lines; minute m of 25 Feb 2030, status given.
def line(host, minute, status=200):
    return f'10.0.0.{host} - - [25/Feb/2030:10:{minute:02d}:00 +0200] "GET /x HTTP/1.1" {status} 100 "-" "a"'


def log_rows(spark, items):
    base = datetime.datetime(2030, 2, 25, 8, 0)
    data = [(i, "web-01", base + datetime.timedelta(minutes=m), line(h, m, s)) for i, h, m, s in items]
    return spark.createDataFrame(data, S.ACCESS_LOG)


def test_stream_ingest_restarts_without_loss_or_repeats(spark, tmp):
    first = log_rows(spark, [(1, 1, 1, 200), (2, 2, 2, 404), (3, 1, 3, 200)])
    later = log_rows(spark, [(4, 3, 20, 500), (1, 1, 1, 200)]).unionByName(
        spark.createDataFrame([(5, "web-02", datetime.datetime(2030, 2, 25, 9), "not a log line")], S.ACCESS_LOG)
    )
    landing, out, ck = f"{tmp}/in", f"{tmp}/out", f"{tmp}/ck"
    now = time.time()
    land(first, tmp, landing, "a", now)
    SL.ingest_stream(spark, landing, out, ck).awaitTermination()
    land(later, tmp, landing, "b", now + 5)
    SL.ingest_stream(spark, landing, out, ck).awaitTermination()
    both = first.unionByName(later)
    assert rows(SL.read_ingested(spark, out)) == rows(logs.clean_log(both))
    bad = spark.read.parquet(f"{out}/bad").select("line_id").collect()
    assert [r.line_id for r in bad] == [5]


def test_stream_ingest_parses_only_unseen_lines(spark, tmp, capsys):
    """Lines that fail keep their text; made-up ones here."""
    df = log_rows(spark, [(k, 1, 1, 200) for k in (1, 1, 2, 2, 3)])
    df = df.withColumn("line", F.when(F.col("line_id") == 1, F.col("line")).when(F.col("line_id") == 2, "").otherwise("no fields"))
    land(df, tmp, f"{tmp}/in", "a", time.time())
    stream = SL.ingest_stream(spark, f"{tmp}/in", f"{tmp}/out", f"{tmp}/ck")
    stream.awaitTermination()
    assert rows(SL.read_ingested(spark, f"{tmp}/out")) == rows(logs.clean_log(df))
    assert rows(spark.read.parquet(f"{tmp}/out/bad").select("line_id", "line")) == [(2, ""), (3, "no fields")]
    capsys.readouterr()
    stream.explain()
    above, below = capsys.readouterr().out.split("Exchange hashpartitioning(line_id")
    assert "regexp_extract" in above and "regexp_extract" not in below


def test_stream_status_counts_and_alerts(spark, tmp):
    items = [(i, 7, i % 10, 503) for i in range(25)] + [(100 + i, 8, 30, 200) for i in range(5)]
    df = log_rows(spark, items)
    landing = f"{tmp}/in"
    land(df.where("line_id < 12"), tmp, landing, "a", time.time())
    land(df.where("line_id >= 12"), tmp, landing, "b", time.time() + 5)
    land(df.where("line_id < 3"), tmp, landing, "c", time.time() + 10)
    SL.status_count_stream(spark, landing, f"{tmp}/counts", f"{tmp}/ck1").awaitTermination()
    assert rows(SL.read_status_counts(spark, f"{tmp}/counts")) == [(200, 5), (503, 25)]
    SL.failing_host_alert_stream(spark, landing, f"{tmp}/alerts", f"{tmp}/ck2").awaitTermination()
    alerts = rows(SL.read_alerts(spark, f"{tmp}/alerts"))
    assert alerts == [("10.0.0.7", datetime.datetime(2030, 2, 25, 10, 0), 25)]


def test_alerts_are_written_once_and_count_late_failures(spark, tmp):
    landing, out = f"{tmp}/in", f"{tmp}/alerts"
    for k in range(3):
        land(log_rows(spark, [(25 * k + i, 7, i % 10, 503) for i in range(25)]), tmp, landing, f"a{k}", time.time() + 5 * k)
    # Five days later, with one more failure of the old window behind it.
    later = [(900, "web-01", datetime.datetime(2030, 3, 2, 9), line(9, 1).replace("25/Feb", "02/Mar"))]
    land(spark.createDataFrame(later, S.ACCESS_LOG), tmp, landing, "b", time.time() + 20)
    land(log_rows(spark, [(901, 7, 3, 500)]), tmp, landing, "c", time.time() + 25)
    SL.failing_host_alert_stream(spark, landing, out, f"{tmp}/ck").awaitTermination()
    assert spark.read.parquet(f"{out}/alerts").count() == 1
    assert rows(SL.read_alerts(spark, out)) == [("10.0.0.7", datetime.datetime(2030, 2, 25, 10, 0), 76)]


def test_line_exactly_one_hour_late_is_counted(spark, tmp):
    landing = f"{tmp}/in"
    late = [(99, "web-01", datetime.datetime(2030, 2, 25, 9), line(1, 40).replace(":10:40:", ":09:40:"))]
    land(log_rows(spark, [(1, 1, 40, 200)]), tmp, landing, "a", time.time())
    land(spark.createDataFrame(late, S.ACCESS_LOG), tmp, landing, "b", time.time() + 5)
    SL.window_traffic_stream(spark, landing, f"{tmp}/w", f"{tmp}/ck").awaitTermination()
    got = {r.window_start: r.requests for r in SL.read_window_traffic(spark, f"{tmp}/w").collect()}
    assert got[datetime.datetime(2030, 2, 25, 9, 40)] == 1


def test_text_logs_keep_every_line_and_load_each_file_once(spark, tmp):
    for name, first in (("a", 0), ("b", 10)):
        os.makedirs(f"{tmp}/text", exist_ok=True)
        with open(f"{tmp}/text/{name}.log", "w") as out:
            out.write("\n".join([line(i % 3, first + i) for i in range(9)] + ["broken"]) + "\n")
        M.load_log_text(spark, f"{tmp}/text", f"{tmp}/store")
    assert M.load_log_text(spark, f"{tmp}/text", f"{tmp}/store") == 0
    good = M.read_text_log(spark, f"{tmp}/store")
    assert good.count() == 18 == good.select("line_id").distinct().count()
    assert M.read_text_log(spark, f"{tmp}/store", valid=False).count() == 2


def test_text_log_servers_keep_their_names(spark, tmp):
    for server in ("007", "7", "2030-02-25"):
        os.makedirs(f"{tmp}/text/server={server}")
        with open(f"{tmp}/text/server={server}/a.log", "w") as out:
            out.write(line(1, 1) + "\n")
    M.load_log_text(spark, f"{tmp}/text", f"{tmp}/store")
    assert {r.server for r in M.read_text_log(spark, f"{tmp}/store").collect()} == {"007", "7", "2030-02-25"}


def test_window_traffic_may_drop_only_very_late_lines(spark, tmp):
    on_time = log_rows(spark, [(i, 1, 40 + i, 200) for i in range(5)])
    # A line written two hours before the stream's latest time, arriving last.
    late = spark.createDataFrame(
        [(99, "web-01", datetime.datetime(2030, 2, 25, 9), '10.0.0.1 - - [25/Feb/2030:08:00:00 +0200] "GET / HTTP/1.1" 500 1')],
        S.ACCESS_LOG,
    )
    landing = f"{tmp}/in"
    land(on_time, tmp, landing, "a", time.time())
    land(late, tmp, landing, "b", time.time() + 5)
    SL.window_traffic_stream(spark, landing, f"{tmp}/w", f"{tmp}/ck").awaitTermination()
    got = {r.window_start: (r.requests, r.failed) for r in SL.read_window_traffic(spark, f"{tmp}/w").collect()}
    assert got[datetime.datetime(2030, 2, 25, 10, 40)] == (5, 0)
    assert got.get(datetime.datetime(2030, 2, 25, 8, 0), (1, 1)) in {(1, 1)}


def test_basket_stream_counts_each_basket_once(spark, tmp):
    rows_ = [(1, "2", ["a", "b"]), (2, "3", ["a", "b", "c"]), (1, "2", ["a", "b"])]
    df = spark.createDataFrame(rows_, S.BASKETS)
    landing = f"{tmp}/in"
    land(df.limit(2), tmp, landing, "a", time.time())
    SB.pair_count_stream(spark, landing, f"{tmp}/out", f"{tmp}/ck").awaitTermination()
    land(df.where("basket_id = 1"), tmp, landing, "b", time.time() + 5)
    SB.pair_count_stream(spark, landing, f"{tmp}/out", f"{tmp}/ck").awaitTermination()
    assert rows(SB.read_pair_counts(spark, f"{tmp}/out")) == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]


def test_log_merge_is_idempotent(spark, tmp):
    df = log_rows(spark, [(1, 1, 1, 200), (2, 2, 2, 404), (3, 1, 3, 200)])
    store = f"{tmp}/store"
    M.merge_log_batch(df.where("line_id <= 2"), store)
    M.merge_log_batch(df.where("line_id >= 2"), store)
    M.merge_log_batch(df, store)
    assert rows(M.read_merged_log(spark, store)) == rows(logs.clean_log(df))


def test_a_merge_reads_only_blocks_that_the_batch_touches(spark, tmp, capsys):
    old, new = 5, 3 << M.ROW_BITS
    stored = log_rows(spark, [(old, 1, 1, 200), (2 << M.ROW_BITS, 1, 2, 200), (new, 1, 3, 200)])
    M.merge_log_batch(stored, f"{tmp}/log")
    # One old line comes again beside a new one.
    batch = log_rows(spark, [(old, 1, 1, 200), (new + 1, 1, 4, 200)])
    M.touched_blocks(spark.read.parquet(f"{tmp}/log"), batch, "line_id", M.ROW_BITS).explain("formatted")
    filters = capsys.readouterr().out.split("PartitionFilters: [")[1].split("\n")[0]
    assert "block" in filters and "IN (0,3)" in filters
    M.merge_log_batch(batch, f"{tmp}/log")
    assert [r.line_id for r in M.read_merged_log(spark, f"{tmp}/log").orderBy("line_id").collect()] == [old, 2 << M.ROW_BITS, new, new + 1]


def test_a_merge_compares_only_ids_near_those_of_the_batch(spark, tmp):
    M.merge_log_batch(log_rows(spark, [(k, 1, 1, 200) for k in range(1, 9)]), f"{tmp}/log")
    stored = spark.read.parquet(f"{tmp}/log")

    def compared(ids):
        near = M.touched_blocks(stored, log_rows(spark, [(k, 1, 1, 200) for k in ids]), "line_id", M.ROW_BITS)
        return sorted(r.line_id for r in near.select("line_id").collect())

    assert (compared([9, 12]), compared([7, 5, 7]), compared([])) == ([], [5, 6, 7], [])


def test_a_merge_keeps_odd_lines_and_copies_once(spark, tmp):
    """Made-up lines: an empty one, one without fields, and one of a day that does not exist."""
    good = log_rows(spark, [(1, 1, 1, 200), (2, 2, 2, 404), (2, 2, 2, 404)])
    texts = F.when(F.col("line_id") == 3, "").when(F.col("line_id") == 4, "none").otherwise(F.replace("line", F.lit("25/Feb"), F.lit("30/Feb")))
    odd = log_rows(spark, [(3, 1, 1, 200), (4, 1, 1, 200), (5, 1, 1, 200), (5, 1, 1, 200)]).withColumn("line", texts)
    both = good.unionByName(odd)
    for batch in (good, both.where("false"), both, odd):
        M.merge_log_batch(batch, f"{tmp}/log")
    assert rows(M.read_merged_log(spark, f"{tmp}/log")) == rows(logs.clean_log(both))
    assert rows(M.read_merged_quarantine(spark, f"{tmp}/log")) == rows(logs.bad_lines(both))


def test_ingest_drops_copies_before_parsing(spark, capsys):
    logs.ingest_rows(log_rows(spark, [(1, 1, 1, 200)])).explain()
    above, below = capsys.readouterr().out.split("Exchange hashpartitioning(line_id")
    assert "regexp_extract" in above and "regexp_extract" not in below


def test_half_written_basket_version_is_ignored(spark, tmp):
    df = spark.createDataFrame([(1, "2", ["a", "b"])], S.BASKETS)
    store = f"{tmp}/pairs"
    M.merge_basket_batch(df, store)
    # A later batch that died after recording its baskets but before committing.
    spark.createDataFrame([(9,)], "basket_id long").write.parquet(f"{store}/seen/version=2/block=0")
    again = spark.createDataFrame([(9, "2", ["x", "y"])], S.BASKETS)
    assert M.merge_basket_batch(again, store) == 2
    assert ("x", "y", 1) in rows(M.read_pair_store(spark, store))


def test_table_dense_ids_after_stream(spark, tmp):
    loaded = spark.createDataFrame([("b", 3, "x", "y", 1), ("a", 2, "x", "y", 2), ("a", 5, "x", "y", 3)], "file_name string, line_no long, country string, capital string, population int")
    assert rows(tables.row_ids(loaded).select("file_name", "line_no", "row_id")) == [("a", 2, 0), ("a", 5, 1), ("b", 3, 2)]



def test_daily_report_corrects_past_days(spark, sf01, duck01, tmp):
    """Batches in any order, one of them twice, give the report of the whole log."""
    log = spark.read.parquet(f"{sf01}/access_log.parquet")
    for part in (1, 0, 1):
        M.update_daily_report(log.where(F.col("line_id") % 2 == part), tmp)
    assert_matches_sql(M.read_daily_report(spark, tmp), duck01, DAILY_REPORT_SQL)


def test_daily_report_looks_at_a_batch_twice(spark, tmp):
    """Once for its ids and days, once to merge it."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(line_id):
        read.add(1)
        return True

    M.update_daily_report(log_rows(spark, [(1, 1, 1, 200)]), tmp)
    M.update_daily_report(log_rows(spark, [(2, 2, 2, 404), (3, 1, 3, 200)]).where(counted("line_id")), tmp)
    assert read.value == 4
    assert rows(M.read_daily_report(spark, tmp)) == [(datetime.date(2030, 2, 25), 3, 1, 2, "11:00")]


def test_daily_report_after_a_stop_and_with_odd_lines(spark, tmp):
    """Made-up lines: days that do not exist, an empty line, and a good day in a line that fails."""
    log = log_rows(spark, [(k, k, k, 200) for k in range(1, 8)])
    days = F.element_at(F.array(*[F.lit(d) for d in ("25/Feb", "26/Feb", "30/Feb", "99/Feb", "25/feb", "27/Feb", "25/Feb")]), F.col("line_id").cast("int"))
    log = log.withColumn("line", F.replace("line", F.lit("25/Feb"), days))
    log = log.withColumn("line", F.when(F.col("line_id") == 6, F.replace("line", F.lit(" 200 "), F.lit(" - "))).when(F.col("line_id") == 7, "").otherwise(F.col("line")))
    M.update_daily_report(log.where("line_id = 1"), tmp)
    M.merge_log_batch(log, f"{tmp}/log")  # stopped before the report was written
    for batch in (log, log.where("line_id > 2"), log.where("false")):
        M.update_daily_report(batch, tmp)
        assert rows(M.read_daily_report(spark, tmp)) == rows(logs.daily_report(logs.clean_log(log)))
    assert M.read_daily_report(spark, tmp).count() == 2


def test_lines_that_failed_are_told_before_parsing(spark):
    """Made-up statuses: all that count as failures are found, and ordinary requests are not."""
    items = [(k, 1, 1, status) for k, status in enumerate((200, 304, 399, 400, 404, 503, 599, 600, 1000, 4040, "-"))]
    log = log_rows(spark, items)
    hinted = {r.line_id for r in log.where(F.col("line").rlike(logline.FAILED_HINT)).collect()}
    failed = {r.line_id for r in logs.clean_log(log).where("status >= 400").collect()}
    assert hinted == failed == {3, 4, 5, 6, 8, 9}


def test_daily_report_reads_the_log_once(spark, tmp, capsys):
    # Two equally busy hours: the earlier one is named, by its end.
    log_rows(spark, [(1, 1, 1, 200), (2, 2, 2, 404)]).unionByName(
        log_rows(spark, [(3, 1, 3, 200), (4, 1, 4, 200)]).withColumn("line", F.replace("line", F.lit(":10:"), F.lit(":23:")))
    ).write.parquet(f"{tmp}/log")
    report = logs.daily_report(logs.clean_log(spark.read.parquet(f"{tmp}/log")))
    report.explain("simple")
    assert capsys.readouterr().out.count("FileScan") == 1
    assert rows(report) == [(datetime.date(2030, 2, 25), 4, 1, 2, "11:00")]
