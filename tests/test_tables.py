import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, rows
from weft.functions import fields
from weft.operators import tables as T
from weft.plans import registry as plans
from weft.sources.schemas import REGISTER_LINES

ORACLES = [
    ("registry_load", "LOADED_SQL"),
    ("registry_bad_files", "BAD_FILES_SQL"),
    ("registry_key_scan", "KEY_SCAN_SQL"),
    ("registry_split_scan", "SPLIT_SCAN_SQL"),
    ("table_row_ids", "ROW_IDS_SQL"),
    ("table_postings", "POSTINGS_SQL"),
    ("table_ordered_scan", "ORDERED_SCAN_SQL"),
    ("table_delete_range", "DELETE_RANGE_SQL"),
    ("table_cluster_write", "CLUSTER_WRITE_SQL"),
    ("table_append_load", "APPEND_LOAD_SQL"),
]


@pytest.mark.parametrize("job,sql", ORACLES)
def test_matches_duckdb_sql(spark, sf01, duck01, job, sql):
    assert_matches_sql(getattr(plans, job)(spark, sf01), duck01, getattr(plans, sql))


def files(spark, **contents):
    data = []
    for name, lines in contents.items():
        data += [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, REGISTER_LINES)


HEADER = "Country : varchar,Capital:Varchar,Population: INT"


def test_headers_and_field_counts(spark):
    lines = files(
        spark,
        good=[HEADER, "A,B,1"],
        typed_date=["Country:varchar,Capital:varchar,Founded:date", "A,B,1"],
        no_type=["Country,Capital,Population", "A,B,1"],
        extra=[HEADER, "A,B,1", "A,B,1,2"],
        crlf=[HEADER + "\r", "A,B,1\r"],
    )
    assert dict(rows(T.bad_files(lines))) == {"typed_date": "header", "no_type": "header", "extra": "field_count"}
    assert rows(T.load_registry(lines).select("file_name", "population")) == [("crlf", 1), ("good", 1)]


def test_wrong_field_count_goes_before_missing_columns(spark):
    lines = files(spark, both=["Country:varchar,Founded:int", "A,1,2"], other=["Country:varchar,Founded:int", "A,1"])
    assert rows(T.bad_files(lines)) == [("both", "field_count"), ("other", "schema")]


def test_integer_coercion(spark):
    # Made-up population fields, malformed on purpose.
    values = ["12x", "abc", " -7 ", "3000000000", "", "+5", "007"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(fields.to_int(F.col("v"))).collect()] == [12, 0, -7, None, 0, 5, 7]
    assert df.select(fields.to_long(F.lit("3000000000"))).first()[0] == 3_000_000_000


def test_string_cut_to_255_bytes_whole_characters(spark):
    df = spark.createDataFrame([("x" * 260,), ("é" * 200,), ("\t padded \r",), ("€" * 90,)], "v string")
    out = [r[0] for r in df.select(fields.to_varchar(F.col("v"))).collect()]
    assert [len(v.encode()) for v in out] == [255, 254, 6, 255]
    assert out[2] == "padded"


def test_quoted_fields_round_trip(spark):
    lines = files(spark, q=[HEADER, '"Washington, D.C.","say ""hi""",  42 '])
    row = T.load_registry(lines).first()
    assert (row.country, row.capital, row.population) == ("Washington, D.C.", 'say "hi"', 42)
    line = T.csv_lines(T.load_registry(lines), ["country", "capital", "population"], []).first().csv_line
    assert line == '"Washington, D.C.","say ""hi""",42'
    back = T.load_registry(files(spark, q=[HEADER, line])).first()
    assert (back.country, back.capital, back.population) == (row.country, row.capital, row.population)


def test_export_round_trip(spark, sf01):
    loaded = plans.loaded(spark, sf01)
    exported = T.csv_lines(loaded, plans.VALUE_COLUMNS, ["file_name", "line_no"])
    reread = exported.select(
        "file_name", "line_no", F.concat(F.lit(HEADER), F.lit("")).alias("header"), "csv_line"
    )
    as_lines = reread.select("file_name", F.col("line_no"), F.col("csv_line").alias("line")).unionByName(
        reread.select("file_name", F.lit(1).cast("bigint").alias("line_no"), F.col("header").alias("line")).distinct()
    )
    assert rows(T.load_registry(as_lines)) == rows(loaded)


def keyed(spark, keys):
    return spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row_id long, population int")


@pytest.mark.parametrize("op,count", [("=", 2), ("<", 1), (">", 1), ("<=", 3), (">=", 3), ("!=", 2)])
def test_six_comparisons(spark, op, count):
    table = keyed(spark, [1, 2, 2, 3, None]).withColumn("file_name", F.lit("f")).withColumn("line_no", F.col("row_id"))
    assert T.key_scan(table, op, 2).count() == count


def test_unknown_operator_is_an_error(spark):
    with pytest.raises(ValueError):
        T.key_scan(keyed(spark, [1]), "<>", 1)


def test_equal_keys_newest_first_and_nulls_last(spark):
    scan = T.ordered_scan(keyed(spark, [5, 5, None, 1]))
    assert [r.row_id for r in scan.orderBy("pos").collect()] == [3, 1, 0, 2]


def test_deletes_keep_non_matching_and_null_keys(spark):
    table = keyed(spark, [10, 20, None, 30])
    entries = spark.createDataFrame([(10, 0), (20, 5), (None, 2)], "population int, row_id long")
    assert [r.row_id for r in T.delete_entries(table, entries).orderBy("row_id").collect()] == [1, 2, 3]
    left = T.delete_ranges(table, [("<", 15), (">", 25)])
    assert [r.row_id for r in left.orderBy("row_id").collect()] == [1, 2]


def test_split_scan_partitions_the_table(spark, sf01):
    split = plans.registry_split_scan(spark, sf01)
    low, high, none = (split.where(c).count() for c in ("side = 'low'", "side = 'high'", "side IS NULL"))
    assert low + high + none == plans.loaded(spark, sf01).count()


def test_dense_index_splits_equal_keys(spark):
    df = spark.createDataFrame([(i % 3 if i < 900 else 7, i) for i in range(1000)], "k int, i long")
    out = T.dense_index(df, [F.asc("k"), F.asc("i")], "pos", 1).collect()
    assert sorted(r.pos for r in out) == list(range(1, 1001))
    ordered = sorted(out, key=lambda r: (r.k, r.i))
    assert [r.pos for r in ordered] == list(range(1, 1001))


def test_key_scan_filter_reaches_the_scan(spark, tmp):
    path = f"{tmp}/t"
    keyed(spark, list(range(100))).write.parquet(path)
    plan = spark.read.parquet(path).where(T.compare(F.col("population"), ">=", 50))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(population), GreaterThanOrEqual(population,50)]" in plan


def test_cluster_write_gives_each_file_one_key_range(spark, tmp):
    path = T.cluster_write(keyed(spark, list(range(4000))), "population", f"{tmp}/c", parts=8)
    stored = spark.read.parquet(path)
    ranges = sorted(
        (r.lo, r.hi)
        for r in stored.groupBy(F.input_file_name()).agg(F.min("population").alias("lo"), F.max("population").alias("hi")).collect()
    )
    assert len(ranges) > 1
    assert all(a_hi < b_lo for (_, a_hi), (b_lo, _) in zip(ranges, ranges[1:]))
    assert stored.where("population = 1234").count() == 1


def test_append_doubles_overwrite_resets(spark, tmp):
    table = keyed(spark, [1, 2, 3])
    path = f"{tmp}/append"
    T.write_table(table, path, "append")
    T.write_table(table, path, "append")
    assert spark.read.parquet(path).count() == 6
    T.write_table(table, path, "overwrite")
    assert spark.read.parquet(path).count() == 3


def test_empty_first_and_very_long_fields_survive_a_round_trip(spark):
    header = "Country:varchar,Capital:varchar,Population:int"
    lines = [("f", 1, header), ("f", 2, ",Paris,5"), ("f", 3, "x" * 200_000 + ",y,6"), ("f", 4, '"a,b"' + ',"' + "q" * 9000 + '",7')]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    table = T.load_registry(df)
    got = {r.line_no: (r.country, len(r.capital), r.population) for r in table.collect()}
    assert got == {2: ("", 5, 5), 3: ("x" * 255, 1, 6), 4: ("a,b", 255, 7)}
    out = T.csv_lines(table, ["country", "capital", "population"], ["file_name", "line_no"])
    again = T.load_registry(out.select("file_name", "line_no", F.col("csv_line").alias("line")).unionByName(df.where("line_no = 1")))
    assert sorted(table.collect()) == sorted(again.collect())


def test_files_of_any_schema_load_by_their_headers(spark, tmp):
    lines = files(
        spark,
        one=["A:int,B:varchar", "1,x", "1,x"],
        turned=["b:varchar,a:INT", "y,2"],
        twice=["a:long,a:long,:int", "3,99999999999999999999,5"],
        wrong=["a:date", "1"],
    )
    T.load_by_header(lines, f"{tmp}/out")
    headers = {r.file_name: (r.table, r.reason) for r in spark.read.parquet(f"{tmp}/out/headers").collect()}
    assert headers["wrong"] == (None, "header")
    assert headers["one"] == headers["turned"] != headers["twice"]
    table = spark.read.parquet(f"{tmp}/out/table={headers['one'][0]}")
    assert rows(table.select("a", "b")) == [(1, "x"), (1, "x"), (2, "y")]
    got = rows(T.loaded_fields(spark, f"{tmp}/out").where("file_name in ('turned', 'twice')").drop("line_no"))
    assert got == [
        ("turned", 1, "b", "varchar", "y"),
        ("turned", 2, "a", "int", "2"),
        ("twice", 1, "a", "long", "3"),
        ("twice", 2, "a", "long", None),
        ("twice", 3, "", "int", "5"),
    ]


def test_registry_columns_are_found_by_name(spark):
    lines = files(spark, turned=["Population:int,Country:varchar,Capital:varchar", "7,A,B"], lacks=["Country:varchar", "A"])
    assert rows(T.load_registry(lines)) == [("turned", 2, "A", "B", 7)]
    assert rows(T.bad_files(lines)) == [("lacks", "schema")]


def test_several_scans_number_their_rows_apart(spark):
    table = spark.createDataFrame([("f", 2, 5), ("f", 3, 5), ("g", 2, 9), ("g", 3, None)], "file_name string, line_no bigint, population int")
    found = T.key_scans(table, [("=", 5), (">", 100), (">=", 5)]).select("scan", "pos", "file_name", "line_no")
    assert rows(found) == [(1, 1, "f", 3), (1, 2, "f", 2), (3, 1, "f", 3), (3, 2, "f", 2), (3, 3, "g", 2)]


def test_postings_of_a_common_key_are_cut_into_segments(spark):
    n = 3 * T.SEGMENT_IDS + 5
    table = spark.range(n).select(F.col("id").alias("row_id"), F.when(F.col("id") % 3 == 0, 7).when(F.col("id") == 1, 8).alias("population"))
    segments = T.posting_segments(table)
    assert segments.where("population = 7").count() == 4
    assert segments.agg(F.max(F.size("ids"))).first()[0] <= T.SEGMENT_IDS
    found = {r.population: r.row_ids for r in T.postings(segments).collect()}
    assert found == {7: list(range(0, n, 3)), 8: [1]}
