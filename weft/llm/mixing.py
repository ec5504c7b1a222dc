"""Mix document sources to target weights in fixed-length blocks of words.

The words of each source are laid end to end and cut into blocks. The mix has slots of one
block each, spread over output shards: how many slots of each shard a source fills is a
multinomial draw, made once per source, so the source's total is exactly what its target
asks for. A source's slots run through a pseudorandom permutation of its block numbers, and
through a new one when the blocks are used up. So blocks are taken equally often, but for
one, and no index of the corpus is ever shuffled or stored in one place.

Every random choice depends on the seed and the data alone, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.words import mix
from weft.operators.tables import dense_index
from weft.session import small_side, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 65_536
TASK_SLOTS = 50_000
BUCKET_ROWS = 2_000
WEIGHTS = (5, 2, 1)


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_no, source_size, target)``: words to take from each source.

    ``sized`` holds ``source, size``. The mix has ``share`` times all words. Sources in
    code-point order, null last, weigh ``weights`` in turn. None gets more than ``most``
    times its size; what that leaves over goes to the others by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = dense_index(totals, [F.asc_nulls_last("source")], "source_no")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("source_no", F.lit(len(weights))).cast("int"))
    table = stored(ranked.withColumn("weight", weight), "sources")
    limit = F.col("source_size") * most
    level, before = 0.0, None
    while level != before:
        before = level
        full = limit <= F.col("weight") * level
        words, taken, rest = table.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if rest:
            level = max(before, ((words or 0) * share - taken) / rest)
    return table.select("source", "source_no", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def plan_mix(
    docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", seed: int = 11, row: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Two stored tables: the documents, and the pieces of them that the mix takes.

    Documents: ``row, doc_id, key, source_no, source_size, target, size``, sizes in words.
    ``row`` is the column of that name, if given, which must number the rows of a stored
    table; otherwise they are numbered here. ``key`` spreads and orders the documents: a hash
    of the id, or of the text where there is no id.
    Pieces: ``row, first, words, shard, slot``, where ``first`` counts the document's words
    from 0. Pieces with the same shard and slot form a block. Null and empty texts have no
    words and no piece; a null source is a source like any other; repeated rows are taken
    as documents of their own.
    """
    counted = docs.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text))).alias("key"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )
    sized = stored(counted, "sizes")
    targets = stored(source_targets(sized), "targets")
    known = sized.join(small_side(targets, 100_000), sized["source"].eqNullSafe(targets["source"])).drop("source")
    known = stored(known, "documents")
    return known, _pieces(known, targets, seed)


def _pieces(known: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = F.least(2 * blocks, F.round(F.col("target") * blocks / F.col("source_size")).cast("bigint"))
    quotas = stored(targets.where("source_size > 0").select("source_no", blocks.alias("blocks"), slots.alias("slots")), "quotas")
    total = quotas.agg(F.sum("slots")).first()[0] or 0
    shards = max(1, -(-total // SHARD_SLOTS))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                counts = np.random.default_rng([seed, s["source_no"]]).multinomial(s["slots"], np.full(shards, 1 / shards))
                same = [np.full(shards, s[c]) for c in ("source_no", "blocks")]
                columns = [*same, np.arange(shards), np.cumsum(counts) - counts, counts]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["source_no", "blocks", "shard", "start", "n"])

    drawn = quotas.mapInArrow(draw, "source_no bigint, blocks bigint, shard bigint, start bigint, n bigint").where("n > 0")
    # A row stands for all slots of a source in a shard, so the number of tasks is stated.
    spread = drawn.repartition(1 + total // TASK_SLOTS, "source_no", "shard")
    numbered = spread.select("source_no", "blocks", "shard", F.explode(F.expr("sequence(start, start + n - 1)")).alias("slot"))

    @F.arrow_udf("bigint")
    def block_of(source_no: pa.Array, slot: pa.Array, blocks: pa.Array) -> pa.Array:
        source_no, slot, blocks = (c.to_numpy(zero_copy_only=False) for c in (source_no, slot, blocks))
        rounds, place = np.divmod(slot, blocks)
        keys = mix(source_no.astype(np.uint64) * np.uint64(1_000_003) + rounds.astype(np.uint64) + np.uint64(seed << 40))
        return pa.array(permuted(place, blocks, keys))

    filled = numbered.select("source_no", "shard", "slot", block_of("source_no", "slot", "blocks").alias("block"))

    # Where a document begins among its source's words: buckets of documents are summed
    # first, so that no source has to pass through one task.
    rows = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "size", "key", "row")
    per_source = known.groupBy("source_no").agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("buckets"))
    placed = known.where("size > 0").join(small_side(stored(per_source, "buckets"), 100_000), "source_no")
    placed = placed.withColumn("bucket", F.pmod("key", F.col("buckets")))
    before = F.sum("size").over(Window.partitionBy("source_no").orderBy("bucket")) - F.col("size")
    offsets = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("size")).select("source_no", "bucket", before.alias("base"))
    begin = F.col("base") + F.sum("size").over(rows) - F.col("size")
    laid = placed.join(offsets, ["source_no", "bucket"]).select("source_no", "row", "size", begin.alias("begin"))
    edges = F.expr(f"sequence(begin div {BLOCK_WORDS}, (begin + size - 1) div {BLOCK_WORDS})")
    cut = laid.select("source_no", "row", "size", "begin", F.explode(edges).alias("block"))
    first = F.greatest(F.col("block") * BLOCK_WORDS - F.col("begin"), F.lit(0))
    after = F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("begin"), F.col("size"))
    parts = cut.select("source_no", "block", "row", first.alias("first"), (after - first).alias("words"))
    # Slots come from a few rows per source, so the planner would take them for a small side.
    return stored(filled.hint("merge").join(parts, ["source_no", "block"]).select("row", "first", "words", "shard", F.struct("source_no", "slot").alias("slot")), "pieces")


def permuted(place: np.ndarray, size: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """``place`` (0 to ``size`` - 1) under a pseudorandom permutation chosen by ``keys``.

    A four-round Feistel network permutes the next even power of two; values that fall
    outside ``size`` go through it again, which keeps the whole a permutation.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) >> np.uint64(1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    value = place.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = value[todo] >> h, value[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + keys[todo] + np.uint64(turn * 0x9E3779B9)) & m)
        value[todo] = (left << h) | right
        todo = todo[value[todo] >= size[todo].astype(np.uint64)]
    return value.astype(np.int64)


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its ``size`` in words, its source's size and ``target``, and the words
    that the mix takes of it (``taken``), repeats counted."""
    known, pieces = plan_mix(docs)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    joined = known.join(taken, "row", "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The mix itself: ``shard, source_no, slot, doc_id, first, words, text``, one row per
    piece of a document. White space inside a piece is kept as it is.

    Texts are stored with a row number and found by it, so documents without an id or with
    the id of another one are mixed like any other.
    """
    columns = [F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), "source"]
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), *columns), "texts")
    _, pieces = plan_mix(texts, row="row")
    uses = pieces.groupBy("row").agg(F.collect_list(F.struct("shard", "slot", "first", "words")).alias("uses"))
    words = F.split(F.ltrim(F.col("text"), F.lit(" \t\n\x0b\f\r")), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    split = texts.join(uses, "row").select("doc_id", "uses", F.explode(F.array(words)).alias("w"))
    cut = F.transform("uses", lambda u: F.struct(u.alias("u"), F.array_join(F.slice("w", (u["first"] + 1).cast("int"), u["words"].cast("int")), "").alias("text")))
    rows = split.select("doc_id", F.explode(cut).alias("p"))
    return rows.select("p.u.shard", "p.u.slot.source_no", "p.u.slot.slot", "doc_id", "p.u.first", "p.u.words", "p.text")
