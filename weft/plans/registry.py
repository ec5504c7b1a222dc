"""Registry jobs: load self-describing CSV files held as lines into a typed table,
then number, scan, delete from, cluster and export it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import tables as T
from weft.session import checkpoint, new_path
from weft.sources.files import read_table_files
from weft.sources.tables import read_table, write_lines

VALUE_COLUMNS = [name for name, _ in T.REGISTRY_COLUMNS]
KEY = "population"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "register_lines")


def loaded(spark: SparkSession, root: str) -> DataFrame:
    return T.load_registry(_lines(spark, root))


def with_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """The loaded registry as ``(row_id, country, capital, population)``."""
    return T.row_ids(loaded(spark, root)).select("row_id", *VALUE_COLUMNS)


def registry_load(spark, root):
    """Load the files into a stored table with a copy clustered by population; rejected files
    are listed with their reasons in a table beside them. Returns the stored table."""
    lines = _lines(spark, root)
    status = checkpoint(T.file_status(lines))
    out = new_path(spark, "registry")
    rejected = status.where(F.col("reason").isNotNull()).select("file_name", "reason")
    T.write_table(rejected, f"{out}/rejected", mode="errorifexists")
    print(f"registry load: {rejected.count()} rejected files listed under {out}/rejected")
    table = T.load_registry(lines, status=status)
    T.write_table(table, f"{out}/table", mode="errorifexists")
    stored = spark.read.parquet(f"{out}/table")
    T.cluster_write(T.row_ids(stored).select("row_id", *VALUE_COLUMNS), KEY, f"{out}/by_{KEY}")
    return stored


# What the table dump tool is asked for: population compared with a value.
DUMP_SCANS = (("=", 44271041), ("<", 100000), ("<=", 430835), (">", 100000), (">=", 430835))


def registry_csv_session(spark, path, scans=DUMP_SCANS):
    """Load the CSV files under ``path`` into a table clustered by population, list rejected files
    beside it, run key scans on it and write each one's rows as CSV in key order."""
    lines = checkpoint(read_table_files(spark, path))
    status, out = checkpoint(T.file_status(lines)), new_path(spark, "registry-session")
    status.where("reason is not null").select("file_name", "reason").write.parquet(f"{out}/rejected")
    T.cluster_write(T.load_registry(lines, status=status), KEY, f"{out}/table")
    columns = ["scan", "pos", "file_name", *VALUE_COLUMNS]
    found = checkpoint(T.key_scans(spark.read.parquet(f"{out}/table"), scans, KEY).select(columns))
    found.drop("pos", "file_name").write.partitionBy("scan").csv(f"{out}/scans")
    return found


def registry_bad_files(spark, root):
    return T.bad_files(_lines(spark, root))


def registry_export_csv(spark, root):
    """Write the loaded rows as header-less CSV lines and return them with their keys."""
    lines = T.csv_lines(loaded(spark, root), VALUE_COLUMNS, ["file_name", "line_no"])
    lines = checkpoint(lines)
    write_lines(lines.orderBy("file_name", "line_no"), new_path(spark, "registry-csv"))
    return lines


def registry_key_scan(spark, root, op: str = ">=", value: int = 430835):
    """Rows whose population compares true, numbered in key order; also written as CSV in that order."""
    hits = T.key_scan(loaded(spark, root), op, value, KEY)
    csv = T.csv_lines(hits, VALUE_COLUMNS, ["pos"]).orderBy("pos")
    write_lines(csv, new_path(spark, "key-scan"))
    return hits.select("file_name", "line_no", *VALUE_COLUMNS, "pos")


def registry_split_scan(spark, root, pivot: int = 100000):
    return T.split_scan(loaded(spark, root), pivot, KEY)


def table_row_ids(spark, root):
    return T.row_ids(loaded(spark, root)).select("file_name", "line_no", "row_id")


def table_postings(spark, root):
    """Store the postings in segments and return each population's whole list."""
    path = new_path(spark, "postings")
    T.write_table(T.posting_segments(with_row_ids(spark, root), KEY, "row_id"), path, mode="errorifexists")
    return T.postings(spark.read.parquet(path), KEY, "row_id")


def table_ordered_scan(spark, root):
    return T.ordered_scan(with_row_ids(spark, root), KEY, "row_id")


def table_delete_range(spark, root, ranges=(("<", 1000), (">", 5000000))):
    return T.delete_ranges(with_row_ids(spark, root), ranges, KEY)


def table_cluster_write(spark, root):
    """Store the numbered table clustered by population and return it read back."""
    path = T.cluster_write(with_row_ids(spark, root), KEY, new_path(spark, "registry-clustered"))
    return spark.read.parquet(path)


def table_append_load(spark, root, times: int = 2):
    """Load the files into one stored table ``times`` times in append mode."""
    path = new_path(spark, "registry-appended")
    table = checkpoint(loaded(spark, root))
    for _ in range(times):
        T.write_table(table, path, mode="append")
    return spark.read.parquet(path)


# DuckDB SQL stating the same results, for tests (stored tables registered as views by name).
LOADED_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, regexp_replace(line, '\r$', '') AS line
  FROM register_lines
), headers AS (
  SELECT file_name,
         list_transform(string_split(line, ','), lambda f: {
           'has_colon': strpos(f, ':') > 0,
           'name': lower(regexp_replace(split_part(f, ':', 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')),
           'type': lower(regexp_replace(regexp_replace(f, '^[^:]*:', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))
         }) AS h
  FROM lines WHERE line_no = 1
), data AS (
  SELECT file_name, line_no,
         list_transform(
           regexp_extract_all(line, '(^|,)((?:[^,"]|"(?:[^"]|"")*(?:"|$))*)', 2),
           lambda f: replace(regexp_replace(f, '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"')) AS f
  FROM lines WHERE line_no > 1
), status AS (
  SELECT h.file_name,
    CASE WHEN NOT list_bool_and(list_transform(h.h, lambda x: x.has_colon AND x.type IN ('varchar', 'int', 'long'))) THEN 'header'
         WHEN EXISTS (SELECT 1 FROM data d WHERE d.file_name = h.file_name AND len(d.f) <> len(h.h)) THEN 'field_count'
         WHEN list_transform(h.h, lambda x: x.name) <> ['country', 'capital', 'population']
           OR list_transform(h.h, lambda x: x.type) <> ['varchar', 'varchar', 'int'] THEN 'schema'
    END AS reason
  FROM headers h
), trimmed AS (
  SELECT d.file_name, d.line_no,
    [regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') FOR x IN d.f] AS v
  FROM data d JOIN status s ON s.file_name = d.file_name WHERE s.reason IS NULL
)
SELECT file_name, line_no,
  left(v[1], list_max(list_filter(range(0, length(v[1]) + 1), lambda k: strlen(left(v[1], k)) <= 255))) AS country,
  left(v[2], list_max(list_filter(range(0, length(v[2]) + 1), lambda k: strlen(left(v[2], k)) <= 255))) AS capital,
  CASE WHEN regexp_extract(v[3], '^[+-]?[0-9]+') = '' THEN 0
       ELSE TRY_CAST(regexp_extract(v[3], '^[+-]?[0-9]+') AS INTEGER) END AS population
FROM trimmed
"""

BAD_FILES_SQL = LOADED_SQL.split("), trimmed AS (")[0] + ") SELECT file_name, reason FROM status WHERE reason IS NOT NULL"
ROW_IDS_SQL = f"SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id FROM ({LOADED_SQL})"
NUMBERED_SQL = f"WITH numbered AS (SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id, country, capital, population FROM ({LOADED_SQL}))"
POSTINGS_SQL = NUMBERED_SQL + " SELECT population, list_sort(list(row_id)) AS row_ids FROM numbered WHERE population IS NOT NULL GROUP BY population"
ORDERED_SCAN_SQL = NUMBERED_SQL + " SELECT *, row_number() OVER (ORDER BY population ASC NULLS LAST, row_id DESC) AS pos FROM numbered"
DELETE_RANGE_SQL = NUMBERED_SQL + " SELECT * FROM numbered WHERE population IS NULL OR NOT (population < 1000 OR population > 5000000)"
CLUSTER_WRITE_SQL = NUMBERED_SQL + " SELECT * FROM numbered"
APPEND_LOAD_SQL = f"SELECT * FROM ({LOADED_SQL}) UNION ALL SELECT * FROM ({LOADED_SQL})"
KEY_SCAN_SQL = (
    f"SELECT *, row_number() OVER (ORDER BY population, file_name DESC, line_no DESC) AS pos "
    f"FROM ({LOADED_SQL}) WHERE population >= 430835"
)
SPLIT_SCAN_SQL = (
    f"SELECT *, CASE WHEN population <= 100000 THEN 'low' WHEN population > 100000 THEN 'high' END AS side "
    f"FROM ({LOADED_SQL})"
)
CSV_SESSION_SQL = f"""
WITH loaded AS ({LOADED_SQL}),
found AS ({" UNION ALL ".join(f"SELECT {n} AS scan, * FROM loaded WHERE population {op} {value}" for n, (op, value) in enumerate(DUMP_SCANS, 1))})
SELECT scan, row_number() OVER (PARTITION BY scan ORDER BY population, file_name DESC, line_no DESC) AS pos,
       file_name, country, capital, population FROM found
"""
