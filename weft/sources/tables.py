"""Read the stored inputs of a warehouse folder that holds one ``<name>.parquet``
per table, and write text outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def balanced(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has cores.

    A table stored as one large row group is read by one task; everything before
    the first shuffle would then run on one core. Large inputs already come in
    many partitions and are returned unchanged. With ``key`` the rows are
    hash-partitioned on it, so a later aggregation on that key needs no second shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key) if key else df.repartition(cores)


def read_table(spark: SparkSession, root: str, name: str, key: str | None = None) -> DataFrame:
    """Read one stored input with its declared schema, spread over the cores."""
    return balanced(spark.read.schema(TABLES[name]).parquet(table_path(root, name)), key)


def write_lines(lines: DataFrame, path: str, column: str = "csv_line", mode: str = "overwrite") -> str:
    """Write one text column as plain lines (no header, no extra quoting)."""
    lines.select(F.col(column).alias("value")).write.mode(mode).text(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write rows as comma-separated text without a header."""
    df.write.mode(mode).option("header", "false").csv(path)
    return path
