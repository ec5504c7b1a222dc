"""Typed tables loaded from self-describing CSV lines, and what a user does with
them: number rows, fetch by id, list postings per key, scan by key in order,
delete entries or ranges, store clustered by a key and export as CSV.

Input lines are ``(file_name, line_no, line)``; line 1 of each file is a header
of ``name:type`` fields.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions import fields
from weft.functions.compare import compare
from weft.session import checkpoint, stored

# The registry table: column names and declared types, in header order.
REGISTRY_COLUMNS = (("country", "varchar"), ("capital", "varchar"), ("population", "int"))

SEGMENT_IDS = 65_536


def _lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["file_name", "line_no"]).select(
        "file_name", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line")
    )


def _header_fields(line: Column) -> Column:
    """Header ``name:type`` fields as structs, split at commas and the first colon."""

    def one(f):
        return F.struct(
            (F.instr(f, ":") > 0).alias("has_colon"),
            F.lower(fields.strip_ascii_space(F.substring_index(f, ":", 1))).alias("name"),
            F.lower(fields.strip_ascii_space(F.regexp_replace(f, "^[^:]*:", ""))).alias("type"),
        )

    return F.transform(F.split(line, ","), one)


def file_headers(lines: DataFrame) -> DataFrame:
    """``(file_name, columns, reason)`` for every file: the ``name, type`` fields of its
    header and why it cannot be loaded, null if it can.

    ``header``: a header field has no colon or an unknown type. ``field_count``: a data line
    has a different number of fields than the header.
    """
    clean = _lines(lines)
    known = F.array(*[F.lit(t) for t in fields.TYPES])
    headers = clean.where(F.col("line_no") == 1).select("file_name", _header_fields(F.col("line")).alias("h"))
    widths = clean.where(F.col("line_no") > 1).select("file_name", F.size(fields.split_fields(F.col("line"))).alias("n"))
    ranges = widths.groupBy("file_name").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    reason = F.when(~F.forall("h", lambda x: x["has_colon"] & F.array_contains(known, x["type"])), "header").when(
        (F.col("lo") != F.size("h")) | (F.col("hi") != F.size("h")), "field_count"
    )
    columns = F.transform("h", lambda x: F.struct(x["name"].alias("name"), x["type"].alias("type")))
    return headers.join(ranges, "file_name", "left").select("file_name", columns.alias("columns"), reason.alias("reason"))


def file_status(lines: DataFrame, columns=REGISTRY_COLUMNS) -> DataFrame:
    """``file_headers`` for loading into one table with ``columns``: a well-formed file that
    lacks one of them, by name and type, and has no other fault is rejected as ``schema``."""
    expected = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type")) for n, t in columns])
    lacking = F.size(F.array_except(expected, "columns")) > 0
    reason = F.coalesce("reason", F.when(lacking, "schema"))
    return file_headers(lines).withColumn("reason", reason)


def bad_files(lines: DataFrame, columns=REGISTRY_COLUMNS) -> DataFrame:
    return file_status(lines, columns).where(F.col("reason").isNotNull()).select("file_name", "reason")


def _data_lines(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Fields ``f`` of every data line of the accepted files, with their other columns."""
    data = _lines(lines).where(F.col("line_no") > 1).join(accepted, "file_name")
    return data.withColumn("f", fields.split_fields(F.col("line"))).drop("line")


def load_registry(lines: DataFrame, columns=REGISTRY_COLUMNS, status: DataFrame | None = None) -> DataFrame:
    """One typed row per data line of every loadable file: ``file_name, line_no`` and the
    declared columns, found by their names in the file's header."""
    status = file_status(lines, columns) if status is None else status
    good = status.where(F.col("reason").isNull()).select("file_name", F.col("columns.name").alias("names"))
    place = lambda name: (F.array_position("names", name) - 1).cast("int")
    typed = [fields.coerce(F.get("f", place(name)), kind).alias(name) for name, kind in columns]
    return _data_lines(lines, good).select("file_name", "line_no", *typed)


# Header names hold no colon, so columns named with one never clash with a file's own.
SOURCE_COLUMNS = ("source:file", "source:line")


def _column_name(column) -> str:
    """The header's name; a repeated or empty one gets its count: ``a``, ``a:2``, ``:1``."""
    return column["name"] if column["nth"] == 1 and column["name"] else f"{column['name']}:{column['nth']}"


def load_by_header(lines: DataFrame, path: str) -> None:
    """Load files of any columns, each described by its own header, into new tables.

    ``path/table=k`` gets the files of one schema: columns are matched by name, so their
    order may differ between files. Each row also has its file and line
    (``SOURCE_COLUMNS``). ``path/headers`` lists every file with its columns, its table, and
    the reason if it was rejected.
    """
    spark = lines.sparkSession
    names, key = F.col("columns.name"), lambda c: F.concat(c["name"], F.lit(":"), c["nth"])
    nth = lambda x, i: F.size(F.filter(F.slice(names, 1, i + 1), lambda n: n == x["name"]))
    numbered = F.transform("columns", lambda x, i: F.struct(x["name"].alias("name"), nth(x, i).alias("nth"), x["type"].alias("type")))
    headers = stored(file_headers(lines).withColumn("columns", numbered), "headers")
    schemas = headers.where("reason is null").select(F.array_sort("columns").alias("schema")).distinct()
    schemas = stored(dense_index(schemas, [F.asc("schema")], "table"), "schemas")
    tables = headers.withColumn("schema", F.when(F.col("reason").isNull(), F.array_sort("columns"))).join(schemas, "schema", "left")
    tables.select("file_name", "columns", "table", "reason").write.parquet(f"{path}/headers")
    accepted = spark.read.parquet(f"{path}/headers").where("reason is null").select("file_name", F.transform("columns", key).alias("keys"), "table")
    split = stored(_data_lines(lines, accepted), "fields")
    for schema, table in schemas.select("schema", "table").toLocalIterator():
        place = lambda c: F.array_position("keys", f"{c['name']}:{c['nth']}")
        typed = [fields.coerce(F.get("f", (place(c) - 1).cast("int")), c["type"]).alias(_column_name(c)) for c in schema]
        source = [F.col(c).alias(name) for c, name in zip(("file_name", "line_no"), SOURCE_COLUMNS)]
        split.where(F.col("table") == table).select(*source, *typed).write.parquet(f"{path}/table={table}")


def loaded_fields(spark: SparkSession, path: str) -> DataFrame:
    """Every field of the tables that ``load_by_header`` wrote, one per row:
    ``file_name, line_no, position, name, type, value``, with the value as text."""
    headers = spark.read.parquet(f"{path}/headers").where("reason is null")
    out = spark.createDataFrame([], "file_name string, line_no bigint, name string, nth int, type string, value string")
    for table, schema in headers.select("table", F.array_sort("columns")).distinct().toLocalIterator():
        cells = [
            F.struct(F.lit(c["name"]).alias("name"), F.lit(c["nth"]).alias("nth"), F.lit(c["type"]).alias("type"), F.col(f"`{_column_name(c)}`").cast("string").alias("value"))
            for c in schema
        ]
        source = [F.col(f"`{name}`").alias(c) for c, name in zip(("file_name", "line_no"), SOURCE_COLUMNS)]
        rows = spark.read.parquet(f"{path}/table={table}").select(*source, F.explode(F.array(*cells)).alias("c"))
        out = out.unionByName(rows.select("file_name", "line_no", "c.*"))
    places = headers.select("file_name", F.posexplode("columns").alias("i", "c")).select("file_name", (F.col("i") + 1).alias("position"), "c.name", "c.nth")
    return out.join(places, ["file_name", "name", "nth"]).select("file_name", "line_no", "position", "name", "type", "value")


def dense_index(df: DataFrame, order: list[Column], name: str, start: int = 0) -> DataFrame:
    """Add ``name``: the row's position in ``order`` counted from ``start``, with no gaps.

    ``order`` must be total (unique). Rows are range-partitioned and sorted, then
    checkpointed so partition contents are fixed; each partition's offset comes
    from the partition sizes (one number per partition), and a row's place inside
    its partition from ``monotonically_increasing_id``. No step puts all rows in
    one task, and equal leading keys still split across partitions.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = checkpoint(df.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    sizes = dict(
        ordered.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()
    )
    count = ordered.rdd.getNumPartitions()
    offsets, running = [], start
    for p in range(count):
        offsets.append(running)
        running += sizes.get(p, 0)
    pid = F.spark_partition_id()
    base = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    inside = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return ordered.withColumn(name, base + inside)


def row_ids(loaded: DataFrame) -> DataFrame:
    """Add ``row_id``: rows before this one in (file_name, line_no) order, from 0."""
    return dense_index(loaded, [F.asc("file_name"), F.asc("line_no")], "row_id", 0)


def fetch(table: DataFrame, ids: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Rows whose id is in ``ids``; unknown ids give nothing."""
    return table.join(ids.select(id_col).distinct(), id_col, "left_semi")


def posting_segments(table: DataFrame, key: str = "population", id_col: str = "row_id") -> DataFrame:
    """``(key, segment, ids)``: the ascending ids that hold each non-null key value, in segments of
    at most ``SEGMENT_IDS`` neighbouring ids. A key that very many rows hold is spread
    over tasks, and a reader of some ids needs only their segments."""
    segment = F.floor(F.col(id_col) / SEGMENT_IDS).alias("segment")
    rows = table.where(F.col(key).isNotNull()).groupBy(key, segment)
    return rows.agg(F.array_sort(F.collect_list(id_col)).alias("ids"))


def postings(segments: DataFrame, key: str = "population", id_col: str = "row_id") -> DataFrame:
    """Per key value of ``posting_segments`` all its ids in one ascending list."""
    whole = F.array_sort(F.collect_list(F.struct("segment", "ids")))["ids"]
    return segments.groupBy(key).agg(F.flatten(whole).alias(f"{id_col}s"))


def ordered_scan(table: DataFrame, key: str = "population", id_col: str = "row_id") -> DataFrame:
    """Every row with ``pos`` from 1: key ascending, nulls last, equal keys newest id first."""
    return dense_index(table, [F.asc_nulls_last(key), F.desc(id_col)], "pos", 1)


def key_scan(table: DataFrame, op: str, value, key: str = "population") -> DataFrame:
    """Rows whose key compares true with ``value``, numbered by ``pos`` in key order,
    equal keys with the later line first. Null keys never match."""
    hits = table.where(compare(F.col(key), op, value))
    return dense_index(hits, [F.asc(key), F.desc("file_name"), F.desc("line_no")], "pos", 1)


def key_scans(table: DataFrame, scans, key: str = "population") -> DataFrame:
    """Several key scans ``(op, value)`` at once: their rows as in ``key_scan``, with the number
    ``scan`` of the scan from 1, in the order of scan and ``pos``."""
    hits = [table.where(compare(F.col(key), op, value)).withColumn("scan", F.lit(n)) for n, (op, value) in enumerate(scans, 1)]
    order = [F.asc("scan"), F.asc(key), F.desc("file_name"), F.desc("line_no")]
    placed = dense_index(reduce(DataFrame.unionByName, hits), order, "pos", 1)
    first = placed.groupBy("scan").agg(F.min("pos").alias("first"))
    return placed.join(F.broadcast(first), "scan").withColumn("pos", F.col("pos") - F.col("first") + 1).drop("first")


def split_scan(table: DataFrame, pivot, key: str = "population") -> DataFrame:
    """Every row labelled ``low`` (key <= pivot), ``high`` (key > pivot) or null (null key)."""
    side = F.when(F.col(key) <= F.lit(pivot), "low").when(F.col(key) > F.lit(pivot), "high")
    return table.withColumn("side", side)


def delete_entries(table: DataFrame, entries: DataFrame, key: str = "population", id_col: str = "row_id") -> DataFrame:
    """Rows left after removing those matching an entry on both key and id."""
    return table.join(entries.select(key, id_col).distinct(), [key, id_col], "left_anti").select(*table.columns)


def delete_ranges(table: DataFrame, ranges, key: str = "population") -> DataFrame:
    """Rows left after each ``(op, value)`` range delete; null keys always stay."""
    hit = F.lit(False)
    for op, value in ranges:
        hit = hit | compare(F.col(key), op, value)
    return table.where(~F.coalesce(hit, F.lit(False)))


def write_table(df: DataFrame, path: str, mode: str = "append") -> str:
    """Create, append to or overwrite a stored table."""
    df.write.mode(mode).parquet(path)
    return path


def cluster_write(df: DataFrame, key: str, path: str, parts: int | None = None, mode: str = "errorifexists") -> str:
    """Store ``df`` range-partitioned and sorted by ``key``: each file covers one key
    range, so Parquet min/max statistics let a lookup skip the others."""
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(parts, F.asc_nulls_last(key)).sortWithinPartitions(F.asc_nulls_last(key)).write.mode(
        mode
    ).parquet(path)
    return path


def csv_lines(table: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """``keys`` plus ``csv_line``: the columns joined by commas, quoted where needed."""
    line = F.concat_ws(",", *[fields.csv_quote(F.col(c)) for c in columns])
    return table.select(*keys, line.alias("csv_line"))
