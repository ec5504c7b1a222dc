"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

1. Every text becomes a set of word shingles and a signature of 32 coordinates. Texts with
   equal sets form one class, so thousands of exact copies cost one member.
2. A class is posted under its (coordinate, value) pairs. Pairs that only one class has
   cannot collide. Links need at least 16 collisions, so a class skips its 15 commonest
   pairs, which leaves the long lists, and is posted under the rest.
3. Inside a posting list, classes with 16 or more equal coordinates are chained together.
   The chains give groups that no sought link leaves, but for a chance of about 2 in
   100,000 for a pair right at the threshold of 0.8.
4. Inside a group, links are confirmed on the full shingle sets.

Nothing emits all pairs of a group: a comparison leaves out members that are connected
already and returns only the links that connect new ones. Groups too large for one task
are cut into blocks (see ``_links``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.words import WHITE_SPACE, hash_words, map_texts, mix, shingles, text_bytes, text_slices
from weft.operators.paths import connected_components
from weft.session import small_side, stored

COORDINATES = 32
MATCHES = 16
LIST_MEMBERS = 4096
GROUP_WEIGHT = 2048
SHINGLES_PER_WEIGHT = 2000

_FACTORS = np.random.Generator(np.random.PCG64(77)).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` per row of ``docs``.

    Two texts are linked if 100 * shared shingles >= ``percent`` * all their shingles.
    ``component_id`` is the smallest id that links reach, itself included, and ``kept`` marks
    that row. ``percent`` must be 80 or more, which the number of required collisions is made for.

    A text with fewer words than ``shingle`` is one shingle of all its words; a null or empty
    text has none, links to nothing and is kept. Repeated rows are copies of each other and
    share their id's fate. A row without an id has no component of its own: it is kept
    unless its text has a copy with an id. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    source = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    sketches = stored(map_texts(source, _sketcher(shingle), "id bigint, n int, key_a bigint, key_b bigint, signature array<int>"), "sketches")
    keys = ["key_a", "key_b", "n"]
    filled = sketches.where("n > 0")
    classes = filled.groupBy(*keys).agg(F.min("id").alias("rep"))
    known = filled.where("id is not null").groupBy(*keys).agg(F.min(F.struct("id", "signature")).alias("m"))
    reps = stored(known.select(F.col("m.id").alias("id"), "n", F.col("m.signature").alias("signature")), "classes")
    groups = stored(connected_components(_no_ids(docs), _list_links(reps)), "groups")
    links = _confirmed(source, reps, groups, shingle, percent)
    found = stored(connected_components(_no_ids(docs), links), "components").select(F.col("id").alias("rep"), "component")
    placed = sketches.drop("signature").join(classes, keys, "left").join(small_side(found), "rep", "left")
    component = F.coalesce("component", "rep", "id")
    return placed.select(
        F.col("id").alias("doc_id"),
        F.col("n").cast("bigint").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def _no_ids(docs: DataFrame) -> DataFrame:
    # An empty list given to createDataFrame would be read by Python workers of its own.
    return docs.sparkSession.range(0)


def _sketcher(shingle: int, with_sets: bool = False) -> Callable:
    """A task function: id, number of distinct shingles, a 128-bit key of their set, the
    signature and, if asked for, the sorted set itself (64-bit hashes) instead of the keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                items, ends = shingles(hash_words(data, offsets, WHITE_SPACE), shingle)
                for a, b in zip(ends[:-1], ends[1:]):
                    items[a:b].sort()
                fresh = np.ones(len(items), bool)
                fresh[1:] = items[1:] != items[:-1]
                fresh[ends[:-1][ends[:-1] < ends[1:]]] = True
                ends = np.concatenate([[0], np.cumsum(fresh)])[ends]
                items = items[fresh]
                sizes = np.diff(ends)
                full = sizes > 0
                at = ends[:-1][full]
                signature = np.zeros((len(sizes), COORDINATES), np.int32)
                keys = np.zeros((2, len(sizes)), np.uint64)
                if len(at):
                    for k, factor in enumerate(_FACTORS):
                        low = np.minimum.reduceat((items * factor) >> np.uint64(32), at)
                        signature[full, k] = low.astype(np.uint32).view(np.int32)
                    for k in (0, 1):
                        keys[k][full] = np.add.reduceat(mix(items + np.uint64(k)), at)
                where = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES)
                lists = pa.ListArray.from_arrays(where, pa.array(signature.ravel()))
                if with_sets:
                    raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends * 8), pa.py_buffer(items)])
                    columns = [*[part.column(c) for c in part.schema.names if c != "text"], lists, raw.cast(pa.binary())]
                    names = [*[c for c in part.schema.names if c != "text"], "signature", "shingles"]
                else:
                    columns = [part.column("id"), pa.array(sizes.astype(np.int32)), *[pa.array(k.view(np.int64)) for k in keys], lists]
                    names = ["id", "n", "key_a", "key_b", "signature"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _list_links(reps: DataFrame) -> DataFrame:
    """Chain classes with enough equal coordinates inside each posting list."""
    coordinate = F.posexplode("signature").alias("place", "value")
    pairs = reps.select("id", coordinate).select("id", (F.col("value").cast("bigint") * COORDINATES + F.col("place")).alias("pair"))
    shared = pairs.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    ranked = pairs.join(shared, "pair").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "pair"))).alias("pairs"))
    rare = F.slice("pairs", 1, F.size("pairs") - (MATCHES - 1))
    posted = stored(ranked.where(F.size("pairs") >= MATCHES).select("id", rare["pair"].alias("pairs")), "postings")
    lists = posted.select("id", F.explode("pairs").alias("grp"))
    members = posted.join(reps.select("id", "signature"), "id").select("id", "signature", F.explode("pairs").alias("grp"))
    return _links(members.withColumn("shingles", F.lit(None).cast("binary")), lists.withColumn("weight", F.lit(1.0)), LIST_MEMBERS, None)


def _confirmed(source: DataFrame, reps: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between classes of a group whose full shingle sets are similar enough."""
    chosen = groups.select("id", F.col("component").alias("grp"))
    rows = source.join(small_side(chosen), "id").select("id", "grp", "text")
    members = map_texts(rows, _sketcher(shingle, with_sets=True), "id bigint, grp bigint, signature array<int>, shingles binary")
    weights = chosen.join(reps, "id").select("id", "grp", (1 + F.col("n") / SHINGLES_PER_WEIGHT).alias("weight"))
    return _links(members, weights, GROUP_WEIGHT, percent)


def _links(members: DataFrame, weights: DataFrame, limit: int, percent: int | None) -> DataFrame:
    """Links ``(src, dst)`` that connect the similar members of each group ``grp``.

    A group within ``limit`` is compared in one task. A heavier one is cut into blocks.
    First each block is compared with the next, which connects most of a group of copies.
    Then the members outside the group's largest connected part are compared with all
    others. So every pair is either compared or connected already.
    """
    run, schema = _comparer(percent), "src bigint, dst bigint"
    total = weights.groupBy("grp").agg(F.sum("weight").alias("w")).where(F.col("w") > limit)
    heavy = stored(total.select("grp", F.ceil(F.col("w") / (limit // 2)).cast("int").alias("blocks")), "heavy")
    none = F.lit(None).cast("bigint")
    if heavy.isEmpty():
        rows = members.select(F.col("grp").alias("unit"), "id", none.alias("part"), "signature", "shingles")
        return stored(_by_unit(rows).mapInArrow(run, schema), "links")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    places = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.array_distinct(F.array(block, (block + 1) % F.col("blocks"))))
    cut = members.join(small_side(heavy), "grp", "left").withColumn("place", F.explode(places))
    rows = cut.select(F.xxhash64("grp", "place").alias("unit"), "id", none.alias("part"), "signature", "shingles")
    first = stored(_by_unit(rows).mapInArrow(run, schema), "links")

    parts = stored(connected_components(weights.select("id").limit(0), first), "parts").select("id", F.col("component").alias("part"))
    placed = weights.join(small_side(heavy), "grp").join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
    by_part = placed.groupBy("grp", "part").agg(F.sum("weight").alias("w"), F.first("blocks").alias("blocks"))
    main = by_part.groupBy("grp").agg(F.max_by("part", F.struct("w", "part")).alias("main"), F.sum("w").alias("w"), F.max("w").alias("top"), F.first("blocks").alias("blocks"))
    left = main.where(F.col("w") > F.col("top")).select("grp", "main", "blocks", F.ceil((F.col("w") - F.col("top")) / (limit // 2)).cast("int").alias("rests"))
    left = stored(left, "rest")
    if left.isEmpty():
        return first
    rest = F.pmod(F.xxhash64("id", F.lit(1)), F.col("rests")).cast("int")
    across = F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda r: r * F.col("blocks") + block)
    down = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: rest * F.col("blocks") + b)
    places = F.when(F.col("part") == F.col("main"), across).otherwise(F.array_union(across, down))
    again = members.join(small_side(left), "grp").join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
    rows = again.withColumn("place", F.explode(places)).select(F.xxhash64("grp", "place").alias("unit"), "id", "part", "signature", "shingles")
    return first.unionByName(stored(_by_unit(rows).mapInArrow(run, schema), "links"))


def _by_unit(rows: DataFrame) -> DataFrame:
    return rows.repartition("unit").sortWithinPartitions("unit")


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches into tables that never end within a unit."""
    held, unit = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        units = batch.column("unit").to_numpy(zero_copy_only=False)
        if held and units[-1] == unit:
            held.append(batch)
            continue
        cut = int(np.searchsorted(units, units[-1]))
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
        held, unit = [batch.slice(cut)], units[-1]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _comparer(percent: int | None) -> Callable:
    """A task function that connects the similar members of each unit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_units(batches):
            columns = [table.column(c).combine_chunks() for c in ("unit", "id", "part", "signature", "shingles")]
            columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
            units, ids = (c.to_numpy(zero_copy_only=False) for c in columns[:2])
            parts = ids if columns[2].null_count else columns[2].to_numpy(zero_copy_only=False)
            signatures = columns[3].flatten().to_numpy(zero_copy_only=False).reshape(-1, COORDINATES)
            data, offsets = text_bytes(columns[4])
            items, ends = np.frombuffer(data.tobytes(), np.uint64), offsets // 8
            starts = np.flatnonzero(np.diff(units, prepend=units[0] - 1 if units[0] > -(2**63) else 1))
            src, dst = [], []
            for a, b in zip(starts, np.append(starts[1:], len(units))):
                if b - a > 1:
                    for i, j in connect(signatures[a:b], parts[a:b], items, ends[a : b + 1], percent):
                        src.append(ids[a + i])
                        dst.append(ids[a + j])
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return run


def connect(signatures: np.ndarray, parts: np.ndarray, items: np.ndarray, ends: np.ndarray, percent: int | None) -> list[tuple[int, int]]:
    """Index pairs of similar members that connect different ``parts``, each such pair once.

    Members are alike if enough coordinates are equal and, with ``percent``, their sets
    ``items[ends[i]:ends[i + 1]]`` overlap by that much.
    """
    parts, links = parts.copy(), []
    for i in range(len(parts) - 1):
        others = i + 1 + np.flatnonzero(parts[i + 1 :] != parts[i])
        if not len(others):
            continue
        others = others[(signatures[others] == signatures[i]).sum(1) >= MATCHES]
        if percent is not None and len(others):
            others = others[_similar(i, others, items, ends, percent)]
        if len(others):
            merged, first = np.unique(parts[others], return_index=True)
            links += [(i, int(j)) for j in others[first]]
            parts[np.isin(parts, merged)] = parts[i]
    return links


def _similar(i: int, others: np.ndarray, items: np.ndarray, ends: np.ndarray, percent: int) -> np.ndarray:
    own = items[ends[i] : ends[i + 1]]
    sizes = ends[others + 1] - ends[others]
    shared = np.zeros(len(others), np.int64)
    near = np.flatnonzero(100 * np.minimum(sizes, len(own)) >= percent * np.maximum(sizes, len(own)))
    if len(near):
        theirs = np.concatenate([items[ends[j] : ends[j + 1]] for j in others[near]])
        found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        at = np.cumsum(sizes[near]) - sizes[near]
        shared[near] = np.add.reduceat(found.astype(np.int64), at)
    return 100 * shared >= percent * (sizes + len(own) - shared)
