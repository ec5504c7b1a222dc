"""A prefix trie of conversations, many of which are forks that begin with turns of another.

Each turn is a map x -> BASE * x + its digest, modulo a prime, and a run of turns is the
product of its maps. So the fingerprint of a fork's first turns follows from two products, that
of its base's head and that of its own turns behind it, and no fork is ever written out.
Conversations with equal fingerprints at a depth share a node. Fingerprints refer to
turns by the SHA-256 of role and text; each node checks that its members agree on their last
one. The maps can be undone, so the turns before it agree as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import small_side, stored

PRIME = 2**127 - 1
BASE = 0x5BD1E995A3C59AC3F7CF2B8B34D6F1E7
WORD = r"[^\x20\x09-\x0D]+"
IDS_PER_ROW = 4096
BATCH_ROWS = 10_000


def conversation_trie(turns: DataFrame, base: Column | None = None, head: Column | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one at depth 0.

    ``turns`` holds ``(conv_id, turn, role, text)``. A conversation is the first ``head``
    turns of conversation ``base``, as stored, and then its own turns after its first ``head``;
    both are expressions that are equal in all rows of a conversation. Without them
    conversations are taken as they are. A base that is missing or shorter gives fewer turns.

    - ``conv_id``: the smallest member, a conversation that begins this way; ``depth``
    - ``parent_conv_id``: the ``conv_id`` of the beginning one turn shorter, null at depth 0
    - ``n_convs``, ``n_children``, ``n_leaves``: members, next turns, and beginnings without a next
      turn from here on
    - ``saved_tokens``: words that need not be stored or read again from here on, as each
      beginning has its last turn once, not once a member
    - ``ends_sha256``: SHA-256 of the ids of members that end here, ascending and joined by commas

    Turns are in the order of ``turn``, null first, then of role and text. Null roles and
    texts count as empty, repeated rows are turns of their own, and rows without ``conv_id``
    are left out. Other columns are ignored. No turns give no rows.
    """
    plain = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.lit(None) if base is None else base, "conv_id").cast("bigint").alias("base"),
        F.coalesce(F.lit(0) if head is None else head, F.lit(0)).cast("bigint").alias("head"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = plain.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias("digest")
    sketched = ordered.select("conv_id", "base", "head", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words"), digest)
    schema = "conv_id bigint, base bigint, head bigint, n_words bigint, digest binary, place bigint, whole binary, own binary"
    return _nodes(stored(_rebuilt(stored(sketched.mapInArrow(_products, schema), "turns")), "beginnings"))


def _rebuilt(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, prefix, digest, n_words, last)``: the fingerprint of every beginning."""
    first = turns.where("place = 0").select("conv_id", "base", "head")
    nothing = [F.lit(None).cast("binary").alias(c) for c in ("product", "digest")]
    roots = first.select("conv_id", F.lit(0).alias("part"), F.lit(0).cast("bigint").alias("place"), F.lit(0).cast("bigint").alias("n_words"), *nothing)
    stem = turns.select(F.col("conv_id").alias("base"), "place", "n_words", F.col("whole").alias("product"), "digest")
    heads = first.where("head > 0").join(stem, "base").where("place < head")
    own = turns.where("place >= head").withColumn("product", F.col("own"))
    columns = ["place", "n_words", "product", "digest"]
    rows = roots.unionByName(heads.select("conv_id", F.lit(1).alias("part"), *columns)).unionByName(own.select("conv_id", F.lit(2).alias("part"), *columns))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")
    return dealt.mapInArrow(_beginnings, "conv_id bigint, depth bigint, prefix binary, digest binary, n_words bigint, last boolean")


def _nodes(rows: DataFrame) -> DataFrame:
    """Gather the members of each beginning.

    What lies below a beginning is summed over its members: each deeper one counts for
    its smallest member alone.
    """
    same = F.min("digest").eqNullSafe(F.max("digest"))
    shared = rows.groupBy("depth", "prefix").agg(
        F.min("conv_id").alias("top"), F.count("*").alias("members"), F.count_if("last").alias("ends"), same.alias("same")
    )
    checked = F.when(F.col("same"), F.col("members")).otherwise(F.raise_error(F.lit("different turns have one fingerprint")))
    shared = small_side(stored(shared.where("members > 1").withColumn("members", checked).drop("same"), "shared-beginnings"))
    placed = rows.join(shared, ["depth", "prefix"], "left").select(
        "conv_id",
        "depth",
        "last",
        F.coalesce("top", "conv_id").alias("top"),
        F.coalesce("members", F.lit(1)).alias("members"),
        F.coalesce(F.col("members") == F.col("ends"), "last").alias("childless"),
        "n_words",
    )
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    counts = F.col("top") == F.col("conv_id")
    saved = F.when(counts, (F.col("members") - 1) * F.col("n_words")).otherwise(0)
    summed = placed.select(
        "conv_id",
        "top",
        "depth",
        "last",
        "members",
        F.lead("top").over(upward).alias("parent"),
        F.coalesce(F.lag(counts.cast("bigint")).over(upward), F.lit(0)).alias("children"),
        F.sum((counts & F.col("childless")).cast("bigint")).over(upward).alias("leaves"),
        F.sum(saved).over(upward).alias("saved"),
    )
    ends = F.array_join(F.sort_array(F.collect_list(F.when(F.col("last"), F.col("conv_id")))).cast("array<string>"), ",")
    sums = [F.sum(c).alias(c) for c in ("children", "leaves", "saved")]
    parts = summed.groupBy("top", "depth", F.floor(F.col("conv_id") / IDS_PER_ROW).alias("part")).agg(
        F.min("parent").alias("parent"), F.min("members").alias("members"), *sums, ends.alias("ends")
    )
    columns = ["top", "depth", "parent", "members", "children", "leaves", "saved", "ends"]
    dealt = parts.repartition("top", "depth").sortWithinPartitions("top", "depth", "part").select(columns)
    schema = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
    return dealt.mapInArrow(_gathered, schema)


def then(first: int, steps: int, second: int) -> int:
    """The product of two runs of turns, of which the second has ``steps`` turns."""
    return (first * pow(BASE, steps, PRIME) + second) % PRIME


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each turn's place in its conversation, the product of all turns up to it, and that
    of the turns behind the conversation's head."""
    conv = None
    for batch in batches:
        places, wholes, owns = [], [], []
        for conv_id, head, digest in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "head", "digest"))):
            if conv_id != conv:
                conv, place, whole, own = conv_id, 0, 0, 0
            turn = int.from_bytes(digest) % PRIME
            whole = (whole * BASE + turn) % PRIME
            own = (own * BASE + turn) % PRIME if place >= head else 0
            places.append(place)
            wholes.append(whole.to_bytes(16))
            owns.append(own.to_bytes(16))
            place += 1
        added = [pa.array(places, pa.int64()), pa.array(wholes, pa.binary()), pa.array(owns, pa.binary())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "place", "whole", "own"])


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each rebuilt conversation and combine the products of its two parts.
    Rows come by conversation: the empty beginning, the head's turns, its own."""

    def found() -> Iterator[tuple]:
        columns = ("conv_id", "part", "n_words", "product", "digest")
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
        held = None
        for conv_id, part, n_words, product, digest in rows:
            if held:
                yield *held, part == 0
            if part == 0:
                depth = stem = steps = prefix = 0
            elif part == 1:
                depth, prefix = depth + 1, int.from_bytes(product)
                stem = prefix
            else:
                depth, steps = depth + 1, steps + 1
                prefix = then(stem, steps, int.from_bytes(product))
            held = conv_id, depth, prefix.to_bytes(16), digest, n_words
        if held:
            yield *held, True

    types = {"conv_id": pa.int64(), "depth": pa.int64(), "prefix": pa.binary(), "digest": pa.binary(), "n_words": pa.int64(), "last": pa.bool_()}
    yield from _batches(found(), types)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each beginning and hash the ids of those that end there, part by part."""

    def found() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (top, depth), parts in groupby(rows, itemgetter(0, 1)):
            children = leaves = saved = 0
            ids, comma = hashlib.sha256(), ""
            for _, _, parent, members, more_children, more_leaves, more_saved, ends in parts:
                children, leaves, saved = children + more_children, leaves + more_leaves, saved + more_saved
                if ends:
                    ids.update(f"{comma}{ends}".encode())
                    comma = ","
            yield top, depth, parent, members, children, leaves, saved, ids.hexdigest()

    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    yield from _batches(found(), {**dict.fromkeys(names, pa.int64()), "ends_sha256": pa.string()})


def _batches(rows: Iterator[tuple], types: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types.values())], list(types))
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types.values())], list(types))
