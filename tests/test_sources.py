import csv
import os
import random

from pyspark.sql import functions as F

from tests.conftest import rows
from weft.operators import graph as G
from weft.operators import logs
from weft.operators import tables as T
from weft.sources import files


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)


def test_log_text_feeds_the_clean_log(spark, tmp):
    # Made-up log lines; the second one is broken on purpose.
    write(f"{tmp}/logs/a.log", '10.0.0.1 - - [25/Feb/2030:10:00:00 +0200] "GET / HTTP/1.1" 200 10\nbroken\n')
    raw = files.read_log_text(spark, f"{tmp}/logs")
    assert logs.clean_log(raw).count() == 1
    assert logs.bad_row_count(raw).first().bad == 1


def test_many_tasks_number_lines_and_find_records(spark, tmp):
    """Files cut into ranges of 64 bytes, which begin inside lines, quotes and line breaks."""
    draw = random.Random(4)
    want = {}
    for name in ("one", "two"):
        cells = [["id", "text"]] + [[str(k), "".join(draw.choices('ab ,"\n\\é', k=draw.randint(0, 30)))] for k in range(200)]
        with open(f"{tmp}/{name}.csv", "w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator="\n").writerows(cells)
        want[name] = [(int(k), text or None) for k, text in cells[1:]]
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        lines = files.read_lines(spark, f"{tmp}/one.csv").orderBy("line_no").collect()
        nodes = {name: files.read_node_csv(spark, f"{tmp}/{name}.csv", "id", "text").orderBy("id").collect() for name in want}
        tasks = spark.read.text(f"{tmp}/one.csv").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    with open(f"{tmp}/one.csv", encoding="utf-8", newline="") as text:
        assert [r.line for r in lines] == text.read().split("\n")[:-1]
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1)) and tasks > 20
    assert {name: [tuple(r) for r in found] for name, found in nodes.items()} == want


def test_a_quote_that_nothing_closes_ends_with_its_line(spark, tmp):
    write(f"{tmp}/n.csv", 'id,text\n1,"a\nb"\n2,"open\n3,c\n')
    assert rows(files.read_node_csv(spark, f"{tmp}/n.csv", "id", "text")) == [(1, "a\nb"), (2, "open"), (3, "c")]


def test_table_files_load_with_line_numbers(spark, tmp):
    write(f"{tmp}/t/x.csv", 'Country:varchar,Capital:varchar,Population:int\r\nA,"B, C",5\r\nD,E,6x\r\n')
    write(f"{tmp}/t/y.csv", "Country:varchar,Capital:varchar,Founded:date\nA,B,1\n")
    lines = files.read_table_files(spark, f"{tmp}/t")
    loaded = T.load_registry(lines)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.country, r.capital, r.population) for r in loaded.collect())
    assert got == [("x.csv", 2, "A", "B, C", 5), ("x.csv", 3, "D", "E", 6)]
    bad = [(os.path.basename(r.file_name), r.reason) for r in T.bad_files(lines).collect()]
    assert bad == [("y.csv", "header")]


def test_graph_csv_files(spark, tmp):
    # Made-up node and edge files with a quoted, multi-line tweet.
    write(f"{tmp}/users.csv", "id,name\n1,Ann\n2,Bo\n")
    write(f"{tmp}/tweets.csv", 'id,tweet\n1,"hello, ""world""\nagain"\n')
    write(f"{tmp}/hashtags.csv", "id,hashtag\n1,x\n")
    write(f"{tmp}/follows.csv", "user1_id,user2_id\r\n1,2\r\n1,2\r\n2,9\r\n")
    write(f"{tmp}/sent.csv", "user_id,tweet_id\n1,1\n")
    write(f"{tmp}/mentions.csv", "tweet_id,user_id\n1,2\n")
    write(f"{tmp}/contains.csv", "tweet_id,hashtag_id\n1,1\n")
    g = G.build_graph(
        files.read_node_csv(spark, f"{tmp}/users.csv", "user_id", "name"),
        files.read_node_csv(spark, f"{tmp}/tweets.csv", "tweet_id", "text"),
        files.read_node_csv(spark, f"{tmp}/hashtags.csv", "hashtag_id", "tag"),
        files.read_edge_csv(spark, f"{tmp}/follows.csv", "follower_id", "followee_id"),
        files.read_edge_csv(spark, f"{tmp}/sent.csv", "user_id", "tweet_id"),
        files.read_edge_csv(spark, f"{tmp}/mentions.csv", "tweet_id", "user_id"),
        files.read_edge_csv(spark, f"{tmp}/contains.csv", "tweet_id", "hashtag_id"),
    )
    assert g.tweets.first().text == 'hello, "world"\nagain'
    assert rows(g.follows) == [(1, 2, 1), (1, 2, 2)]
    assert rows(G.mentioned_via_tags(g, "Ann")) == [("Bo",)]


def test_scan_returns_written_rows(spark, tmp):
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    T.write_table(df, f"{tmp}/s")
    assert rows(files.scan_table(spark, f"{tmp}/s")) == rows(df)
