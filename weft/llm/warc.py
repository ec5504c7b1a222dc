"""Write web pages as WARC archives and read any WARC archive back in parallel.

An uncompressed archive is records on end, each followed by two line breaks, so Spark's own
text writer makes one with that as its line separator.

Reading splits files at fixed offsets, where the text ``WARC/1.`` may begin a record or be
part of a payload. So tasks first list candidates: places that look like a record header,
with the place where the next record must begin. Pointer jumping from the start of each
file, whose first record is real, then finds the first real record of every range, in a
number of rounds that grows with the logarithm of the file's size. Only records on that
chain are read; what only looks like a record inside a payload is never reached.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import new_path, small_side, stored

RANGE_BYTES = 8 << 20
TASK_RANGES = 4
BATCH_BYTES = 4 << 20
MAGIC = b"WARC/1."
GZIP = b"\x1f\x8b"
END = "\r\n\r\n"
PAGE_URN = "urn:page:"

_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*(?=\r\n)", re.IGNORECASE)
_FIELD = re.compile(rb"\r\n([!-9;-~]+):[ \t]*([^\r\n]*)")
_RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"


def base32_sha1(content: Column) -> Column:
    """The upper-case base32 form of a SHA-1, made from its hexadecimal one: five hexadecimal
    digits are four of base 32."""
    digest = F.sha1(content)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> str:
    """Write one record per page, in as many files as ``pages`` has partitions.

    The payload is the html in UTF-8; null is empty. Of pages with equal payloads of at
    least ``least_bytes``, the one with the smallest id is a ``response`` and the others are
    ``revisit`` records that refer to it and hold no payload. Pages that share id and payload
    are each a response, and so are pages without an id. ``date`` is the records' date.
    """
    body = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).cast("bigint").alias("id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "").alias("url"), body.alias("body"))
    rows = rows.withColumn("digest", base32_sha1(F.col("body")))
    equal = rows.where(F.octet_length("body") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed = rows.join(small_side(stored(equal, "equal"), 200_000), "digest", "left")
    revisit = F.coalesce(F.col("first") < F.col("id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("body").cast("string"), F.lit(END))
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length("body"))
    profile = "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{PAGE_URN}"),
        F.coalesce(F.col("id").cast("string"), F.concat(F.lit("none-"), F.monotonically_increasing_id().cast("string"))),
        F.concat(F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Refers-To: <{PAGE_URN}"), F.col("first").cast("string"), F.lit(f">{profile}"))).otherwise(""),
        F.concat(F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), size.cast("string"), F.lit(END), http),
        F.when(revisit, "").otherwise(F.col("body").cast("string")),
    )
    placed.select(record.alias("value")).write.option("lineSep", END).text(path)
    return path


def read_warc(spark: SparkSession, path: str, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives under ``path``: ``record_id, record_type,
    target_uri, refers_to, payload_bytes, payload_digest, payload``.

    Length and digest (SHA-1 in base32) are taken of the payload as read. A revisit has no
    payload; its row has what its headers say. ``payloads=False`` leaves the payload null.
    Where a file is damaged, its records up to there are returned. Compressed archives are an
    error: unpack them first. Executors open the files
    with pyarrow, so they must lie on a shared mount, HDFS, S3 or Google storage.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length").where("length > 0")
    start = F.explode(F.expr(f"sequence(0L, length - 1, {range_bytes}L)"))
    ranges = files.select("path", "length", start.alias("start")).withColumn("stop", F.col("start") + range_bytes)
    ranges = stored(ranges, "ranges")
    # A row is small but stands for a range of a file, so the number of tasks is stated.
    tasks = 1 + ranges.count() // TASK_RANGES
    spread = ranges.repartition(tasks, "path", "start")
    jumps = stored(spread.mapInArrow(_candidates, "path string, at bigint, next bigint"), "jumps")
    entries = jumps.where("at = 0").select("path", "at")
    rounds = ((ranges.agg(F.max("length")).first()[0] or 1) - 1) // range_bytes
    for _ in range(int(rounds).bit_length()):
        entries = stored(entries.unionByName(entries.join(jumps, ["path", "at"]).select("path", F.col("next").alias("at")).where("at >= 0")), "entries")
        far = jumps.select("path", F.col("at").alias("next"), F.col("next").alias("far"))
        jumps = stored(jumps.join(far, ["path", "next"]).select("path", "at", F.col("far").alias("next")), "jumps")
    first = entries.distinct().withColumn("start", F.floor(F.col("at") / range_bytes) * range_bytes)
    work = first.join(ranges, ["path", "start"]).repartition(tasks, "path", "start").select("path", "stop", "at", F.lit(payloads).alias("payloads"))
    return work.mapInArrow(_records, _RECORD)


def _open(path: str) -> pa.NativeFile:
    system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return system.open_input_file(name)


def _header(file: pa.NativeFile, at: int, data: bytes, offset: int) -> tuple[bytes, int] | None:
    """The header of the record at ``at`` and where its block begins. ``data`` holds what was
    read from ``offset`` on; a header that runs past its end is read from the file."""
    end = data.find(b"\r\n\r\n", at - offset)
    if end >= 0:
        return data[at - offset : end + 2], offset + end + 4
    size = 1 << 16
    while True:
        more = file.read_at(size, at)
        end = more.find(b"\r\n\r\n")
        if end >= 0:
            return more[: end + 2], at + end + 4
        if len(more) < size:
            return None
        size *= 4


def _next(header: bytes, block: int) -> int | None:
    length = _LENGTH.search(header)
    return block + int(length[1]) + 4 if length else None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each place that looks like a record, with the first record place beyond its range
    that it leads to; -1 if the chain breaks before."""
    for batch in batches:
        for path, start, stop in zip(*[batch.column(c).to_pylist() for c in ("path", "start", "stop")]):
            found = {}
            with _open(path) as file:
                data = file.read_at(stop - start + len(MAGIC) - 1, start)
                if start == 0 and data.startswith(GZIP):
                    raise ValueError(f"{path} is compressed")
                at = data.find(MAGIC)
                while at >= 0:
                    if parsed := _header(file, start + at, data, start):
                        found[start + at] = _next(*parsed)
                    at = data.find(MAGIC, at + 1)
            for at in sorted(found, reverse=True):
                after = found[at]
                found[at] = -1 if after is None else after if after >= stop else found.get(after, -1)
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(found), pa.string()), pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["path", "at", "next"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in _RECORD.split(", ")]
    kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
    for batch in batches:
        for path, stop, at, payloads in zip(*[batch.column(c).to_pylist() for c in ("path", "stop", "at", "payloads")]):
            rows, held = [], 0
            with _open(path) as file:
                data = file.read_at(stop - at, at)
                offset = at
                while at < stop and (data[at - offset : at - offset + len(MAGIC)] == MAGIC or file.read_at(len(MAGIC), at) == MAGIC):
                    parsed = _header(file, at, data, offset)
                    after = _next(*parsed) if parsed else None
                    if after is None:
                        break
                    header, begin = parsed
                    end = after - 4
                    block = data[begin - offset : end - offset] if end <= offset + len(data) else file.read_at(end - begin, begin)
                    row = _row(header, block, payloads)
                    rows.append(row)
                    held += len(row[-1] or b"")
                    at = after
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _fields(header: bytes) -> dict[str, str]:
    return {k.decode().lower(): v.decode("utf-8", "replace").strip() for k, v in _FIELD.findall(header)}


def _row(header: bytes, block: bytes, payloads: bool) -> tuple:
    fields = _fields(header)
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    if kind == "revisit":
        length = _fields(http + b"\r\n").get("content-length")
        size, digest, payload = int(length) if length else None, fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return bare("warc-record-id"), kind, fields.get("warc-target-uri"), bare("warc-refers-to"), size, digest, payload if payloads else None


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to a new archive under the work folder, read it back and describe
    each page's record: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    spark = pages.sparkSession
    records = read_warc(spark, write_warc(pages, new_path(spark, "warc")), payloads=False)
    number = lambda column: F.regexp_extract(column, f"^{PAGE_URN}(-?[0-9]+)$", 1).try_cast("bigint")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
