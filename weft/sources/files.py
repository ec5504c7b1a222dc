"""Readers for raw files: plain-text access logs, wide basket CSV, self-describing
CSV tables and graph node and edge CSV files. Each returns the same columns as the
stored table it stands in for, so every operator runs on either.

A large file is read by many tasks, each with a range of its bytes. Line numbers follow from the
number of lines in each range, and records with line breaks inside quotes from the lines
that open or close a quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.fields import split_fields
from weft.operators.tables import dense_index
from weft.session import small_side, stored


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line: ``line_id`` (unique within this read), ``server`` (the
    source file), ``received_at`` (unknown, null) and ``line``. To add files to a stored log
    use ``weft.streaming.merge.load_log_text``, which numbers lines over all loads."""
    lines = spark.read.text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("server"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line_id, line)`` of all text lines, numbered from 1 in each file.

    Lines end at ``\\n``. ``line_id`` is unique over all files. A file is named by its path, or by
    its folder if that is called ``file_name=...``. Empty files have no lines.
    """
    read = lambda schema: spark.read.schema(schema).option("lineSep", "\n").text(path)
    named = "file_name" in spark.read.text(path).columns
    lines = read("value string, file_name string") if named else read("value string").withColumn("file_name", F.col("_metadata.file_path"))
    placed = lines.select(
        "file_name",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    placed = stored(placed, "lines")
    ranges = placed.groupBy("file_name", "path", "range").agg(F.min("line_id").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_name").orderBy("path", "range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored(ranges.select("path", "range", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before")), "ranges")
    numbered = placed.join(small_side(ranges, 100_000), ["path", "range"])
    return numbered.select("file_name", (F.col("before") + F.col("line_id") - F.col("first") + 1).alias("line_no"), "line_id", "line")


def read_table_files(spark: SparkSession, path: str) -> DataFrame:
    """Self-describing CSV files as ``file_name, line_no, line`` (line 1 is the header)."""
    return read_lines(spark, path).drop("line_id")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line_id, cells)`` per CSV record, with the numbers of its first line.

    Cells may be quoted and then hold commas, doubled quotes and line breaks. Backslashes and
    spaces are ordinary characters. Empty cells are null. Records may differ in width. A
    quote that nothing closes ends with its line.
    """
    lines = read_lines(spark, path)
    # A line with an odd number of quotes opens a quoted line break or closes one.
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    odd = lines.where(quotes % 2 == 1).select("file_name", "line_no")
    odd = dense_index(odd, [F.asc("file_name"), F.asc("line_no")], "place")
    first = odd.groupBy("file_name").agg(F.min("place").alias("first"))
    couples = odd.join(first, "file_name").groupBy("file_name", F.floor((F.col("place") - F.col("first")) / 2).alias("couple"))
    spans = couples.agg(F.min("line_no").alias("start"), F.max("line_no").alias("end")).where(F.col("start") < F.col("end"))
    broken = stored(spans.select("file_name", "start", F.explode(F.sequence("start", "end")).alias("line_no")), "broken-records")
    placed = lines.join(small_side(broken), ["file_name", "line_no"], "left")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line_id", "line")))
    joined = placed.where("start is not null").groupBy("file_name", "start").agg(parts.alias("parts"))
    joined = joined.select("file_name", F.col("start").alias("line_no"), F.col("parts")[0]["line_id"].alias("line_id"), F.array_join("parts.line", "\n").alias("line"))
    records = placed.where("start is null").drop("start").unionByName(joined)
    cells = split_fields(F.regexp_replace("line", r"\r\z", ""))
    return records.select("file_name", "line_no", "line_id", F.transform(cells, lambda c: F.nullif(c, F.lit(""))).alias("cells"))


def read_basket_csv(spark: SparkSession, path: str) -> DataFrame:
    """Wide basket rows ``n, item, item, ...`` without a header, as
    ``basket_id, declared, items``. Every record is a basket, also if it repeats another."""
    cells = F.col("cells")
    return read_records(spark, path).select(
        F.col("line_id").alias("basket_id"), cells[0].alias("declared"), F.slice(cells, 2, F.greatest(F.size(cells) - 1, F.lit(0))).alias("items")
    )


def _number(cell: Column) -> Column:
    return F.trim(cell).try_cast("bigint")


def read_node_csv(spark: SparkSession, path: str, id_name: str, prop_name: str) -> DataFrame:
    """A node file ``id,property`` with a header record."""
    rows = read_records(spark, path).where("line_no > 1 and cells[0] is not null")
    return rows.select(_number(F.col("cells")[0]).alias(id_name), F.get("cells", F.lit(1)).alias(prop_name))


def read_edge_csv(spark: SparkSession, path: str, src_name: str, dst_name: str) -> DataFrame:
    """An edge file ``src,dst`` with a header record."""
    rows = read_records(spark, path).where("line_no > 1 and cells[0] is not null")
    return rows.select(_number(F.col("cells")[0]).alias(src_name), _number(F.get("cells", F.lit(1))).alias(dst_name))


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a stored table, in no particular order."""
    return spark.read.parquet(path)
