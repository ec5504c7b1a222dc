"""Find benchmark passages in documents with a prefix-filtered join.

Benchmark items are cut into windows of ten consecutive words; an item of fewer words is
one window. A window must occur as a whole, so all its five-word shingles occur, and it is
enough to look for one of them: the rarest among the items. Documents send only places
where such a shingle may stand, with the words around it. The join with the windows then
checks the position and every word of the window.

Words are compared by 64-bit hashes. A bit table of fixed size tells tasks which shingles
are worth sending; with very many items it lets more through, which costs time, not results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.words import NOT_ALPHANUMERIC, Words, chain, hash_words, map_texts, text_bytes, text_slices
from weft.session import small_side, stored

WINDOW = 10
SHINGLE = 5
TABLE_BITS = 1 << 24
_CHUNK_BITS = 1 << 15


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, spans, item_ids``.

    ``spans`` are the stretches of words ``(first, after)`` that lie in an occurrence of any
    window, in order and without overlap; ``n_hit`` is the number of words in them, and
    ``item_ids`` the sorted ids (as strings) of the items whose windows occur.

    Words are runs of letters and digits with A-Z in lower case; any character beyond ASCII
    counts as a letter. Null and empty texts have no words, and an item without words or id
    has no window. Rows that repeat a document are each reported.
    """
    cut = stored(_cut(items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))), "item-windows")
    windows = stored(_anchored(cut.select("window").distinct()).withColumn("window_no", F.monotonically_increasing_id()), "windows")
    # Items may share any number of windows, so a window's items are rows, not a list.
    holders = stored(cut.join(windows.select("window", "window_no"), "window").select("window_no", "item").distinct(), "holders")
    table, lengths = _bit_table(windows), sorted(r[0] for r in windows.select(F.size("key")).distinct().collect())
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("row", F.monotonically_increasing_id())
    kind = source.schema["doc_id"].dataType.simpleString()
    place = "array<struct<shingle: bigint, start: int, before: array<bigint>, after: array<bigint>>>"
    sent = map_texts(source, _places(table, lengths), f"doc_id {kind}, row bigint, n_words bigint, places {place}")
    sent = stored(sent, "places")

    places = sent.select("row", "n_words", F.explode("places").alias("p")).select("row", "n_words", "p.*")
    first = F.col("start") - F.col("offset")
    fits = (first >= 0) & (first + F.size("window") <= F.col("n_words"))
    around = F.concat(F.slice("before", F.size("before") - F.col("offset") + 1, F.col("offset")), F.slice("after", 1, F.size("window") - F.col("offset")))
    known = small_side(windows.select("shingle", "offset", "window", "window_no"), 100_000)
    hits = places.join(known, "shingle").where(fits).where(around == F.col("window"))
    found = hits.select("row", F.struct(first.alias("first"), (first + F.size("window")).alias("after")).alias("span"), "window_no")
    spans = found.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    held = found.select("row", "window_no").distinct().join(small_side(holders, 500_000), "window_no")
    ids = held.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("item_ids"))
    none = F.array().cast("array<struct<first: int, after: int>>")
    joined = sent.select("row", "doc_id", "n_words").join(spans.join(ids, "row"), "row", "left").withColumn("spans", F.coalesce(_merged(F.col("spans")), none))
    length = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["after"] - s["first"])
    return joined.select("doc_id", "n_words", length.alias("n_hit"), "spans", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def _merged(spans: Column) -> Column:
    """Join sorted spans that touch or overlap; covers runs in one pass over the list."""
    kind = "array<struct<first: int, after: int>>"
    begin = F.struct(F.array().cast(kind).alias("done"), F.lit(-1).alias("first"), F.lit(-1).alias("after"))
    last = lambda s: F.array(F.struct(s["first"].alias("first"), s["after"].alias("after")))

    def step(s: Column, x: Column) -> Column:
        apart = x["first"] > s["after"]
        done = F.when(apart & (s["first"] >= 0), F.concat(s["done"], last(s))).otherwise(s["done"])
        return F.struct(done.alias("done"), F.when(apart, x["first"]).otherwise(s["first"]).alias("first"), F.greatest(s["after"], x["after"]).alias("after"))

    return F.aggregate(spans, begin, step, lambda s: F.concat(s["done"], last(s)))


def _hashed(texts: pa.Array) -> Words:
    return hash_words(*text_bytes(texts), NOT_ALPHANUMERIC)


def _cut(items: DataFrame) -> DataFrame:
    """``(item, window)``: the windows of each item, as lists of word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _hashed(batch.column("text"))
            owners, rows = [], []
            for item, a, b in zip(batch.column("item").to_pylist(), words.bounds[:-1], words.bounds[1:]):
                own = words.hashes[a:b].view(np.int64)
                starts = range(max(len(own) - WINDOW, 0) + 1) if len(own) and item is not None else ()
                owners += [item] * len(starts)
                rows += [own[s : s + WINDOW] for s in starts]
            yield pa.RecordBatch.from_arrays([pa.array(owners, pa.string()), pa.array(rows, pa.list_(pa.int64()))], ["item", "window"])

    return items.mapInArrow(run, "item string, window array<bigint>")


def _anchored(windows: DataFrame) -> DataFrame:
    """Each distinct window with the rarest of its shingles and that one's place."""
    size = F.least(F.lit(SHINGLE), F.size("window"))
    each = windows.select("window", F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("offset"))
    each = each.withColumn("key", F.slice("window", F.col("offset") + 1, size))
    counts = each.groupBy("key").agg(F.count("*").alias("n"))
    # Equally rare ones are told apart by their words, so that neighbouring windows agree.
    best = each.join(counts.hint("merge"), "key").groupBy("window").agg(F.min_by(F.struct("key", "offset"), F.struct("n", "key", "offset")).alias("b"))
    return best.select("window", "b.*").mapInArrow(_name_shingles, "window array<bigint>, key array<bigint>, offset int, shingle bigint")


def _name_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [np.array(k, np.int64).view(np.uint64) for k in batch.column("key").to_pylist()]
        names = [int(chain([k[i : i + 1] for i in range(len(k))]).view(np.int64)[0]) for k in keys]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.int64())], [*batch.schema.names, "shingle"])


def _bit_table(windows: DataFrame) -> np.ndarray:
    """A bit for each value that the shingles' low bits take; 2 MB whatever the input."""
    bit = F.pmod("shingle", F.lit(TABLE_BITS))
    chunks = windows.groupBy(F.floor(bit / _CHUNK_BITS).alias("chunk")).agg(F.bitmap_construct_agg(F.pmod(bit, F.lit(_CHUNK_BITS))).alias("bits"))
    table = np.zeros((TABLE_BITS // _CHUNK_BITS, _CHUNK_BITS // 8), np.uint8)
    for chunk, bits in chunks.collect():
        table[chunk] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _places(table: np.ndarray, lengths: list[int]) -> Callable:
    """A task function: per document its word count, and each place where a sought shingle
    may stand, with the words around it that a window can reach. One of fewer words than a
    shingle is a whole window, so it comes with its own words only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = _hashed(part.column("text"))
                h, bounds = words.hashes, words.bounds
                found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
                for size in lengths:
                    if len(h) >= size:
                        names = chain([h[j : len(h) - size + 1 + j] for j in range(size)])
                        low = names & np.uint64(TABLE_BITS - 1)
                        at = np.flatnonzero(table[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1)
                        found.append((at, names[at], np.full(len(at), size)))
                at, names, size = (np.concatenate(c) for c in zip(*found))
                doc = np.searchsorted(bounds, at, side="right") - 1
                order = np.argsort(doc, kind="stable")
                at, names, size, doc = at[order], names[order], size[order], doc[order]
                whole = size < SHINGLE
                low = np.maximum(at - np.where(whole, 0, WINDOW - SHINGLE), bounds[doc])
                high = np.minimum(at + np.where(whole, size, WINDOW), bounds[doc + 1])
                places = pa.StructArray.from_arrays(
                    [pa.array(names.view(np.int64)), pa.array((at - bounds[doc]).astype(np.int32)), _lists(h, low, at), _lists(h, at, high)],
                    ["shingle", "start", "before", "after"],
                )
                ends = np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32)
                columns = [part.column("doc_id"), part.column("row"), pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), places)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_words", "places"])

    return run


def _lists(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.ListArray:
    sizes = stops - starts
    ends = np.concatenate([[0], np.cumsum(sizes)])
    index = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[index].view(np.int64)))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``find_passages`` with counts in place of lists: ``n_items``, the SHA-256 of the
    comma-joined item ids, and ``contaminated``, true if any word is hit."""
    return find_passages(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
