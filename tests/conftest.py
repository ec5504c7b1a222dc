import datetime
import decimal
import json
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("access_log", "baskets", "members", "tweets", "hashtags", "follows", "sent", "mentions", "tweet_tags", "register_lines")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="weft-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("weft-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_over(sf01)


@pytest.fixture()
def tmp(tmp_path):
    return str(tmp_path)


def duck_over(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def sql_rows(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def _plain(row):
    """A row's non-null values in order, for comparing JSON with SQL results."""
    values = [str(v) if isinstance(v, datetime.date) else _norm(v) for v in row]
    return tuple(round(float(v), 9) if isinstance(v, (int, float)) else v for v in values if v is not None)


def assert_json_matches_sql(texts, con, sql):
    got = sorted((_plain(json.loads(t).values()) for t in texts), key=str)
    assert got == sorted((_plain(r) for r in con.execute(sql).fetchall()), key=str)


def assert_matches_sql(df, con, sql):
    got, want = rows(df), sql_rows(con, sql)
    assert len(got) == len(want)
    assert got == want
