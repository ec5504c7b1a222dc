"""Iterative graph algorithms over edge DataFrames ``(src, dst)``.

Each round is a join and an aggregation; the driver only decides whether to go
on, from a count. Every round's result is checkpointed, which cuts the lineage
and lets a lost executor recompute from the last round only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from weft.operators.tables import dense_index
from weft.session import new_path, small_side, stored

# Links that one task can join up within a second and 100 MB.
TASK_LINKS = 1_000_000
# Users through whom most walks lead; a set of them fits one number, so at most 62.
HUBS = 62
# Rounds of PageRank whose changes are weighted together.
CYCLE = 8


def _buckets(df: DataFrame, table: str, path: str, *keys: str, folders: tuple[str, ...] = ()) -> None:
    """Append to a table with files by the hash of ``keys``, which joins on them need not shuffle."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(parts, *keys).write.mode("append").option("path", path)
    (rows.partitionBy(*folders) if folders else rows).bucketBy(parts, *keys).sortBy(*keys).saveAsTable(table)


def breadth_first(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Shortest hop counts from each seed: ``(seed, node, hops)``, seeds included at 0.

    ``edges`` holds ``(src, dst)``; ``seeds`` holds ``seed``.
    """
    words = seed_words(seeds)
    return listed(reached_sets(edges, words), words).select("seed", "node", "hops")


def seed_words(seeds: DataFrame) -> DataFrame:
    """``(word, seeds)``: the distinct seeds, 64 to a row. A seed's place there is its bit in sets."""
    numbered = dense_index(seeds.select("seed").distinct(), [F.asc("seed")], "number")
    placed = F.array_sort(F.collect_list(F.struct("number", "seed"))).getField("seed").alias("seeds")
    return stored(numbered.groupBy(F.expr("number div 64").alias("word")).agg(placed), "seeds")


def listed(sets: DataFrame, words: DataFrame) -> DataFrame:
    """``sets`` with a row and its ``seed`` for each bit, instead of ``word`` and ``bits``."""
    others = [c for c in sets.columns if c not in ("word", "bits")]
    each = sets.join(words, "word").select(*others, "bits", F.posexplode("seeds").alias("bit", "seed"))
    return each.where(F.getbit("bits", F.col("bit")) == 1).select("seed", *others)


def reached_sets(edges: DataFrame, words: DataFrame) -> DataFrame:
    """``(node, word, bits, hops)``: the seeds of ``words`` that first reach a node after ``hops``.

    A search from 64 seeds costs about as much as one from a single seed. The loop stops when a
    level adds nothing. All levels are in one stored table, so the plan of a level does not grow
    with its depth. Edges and visited nodes lie in buckets; a level shuffles only what it reaches.
    """
    spark = edges.sparkSession
    pairs, visited = (f"{name}_{uuid.uuid4().hex}" for name in ("edges", "visited"))
    path = new_path(spark, "visited")
    _buckets(edges.select("src", "dst").distinct(), pairs, new_path(spark, "edges"), "src")
    own_bit = F.expr("shiftleft(1L, bit)").alias("bits")
    reached, level = words.select("word", F.posexplode("seeds").alias("bit", "node")).select("node", "word", own_bit), 0
    while True:
        _buckets(reached.withColumn("hops", F.lit(level)), visited, path, "node", "word", folders=("hops",))
        known = spark.table(visited)
        frontier = known.where(F.col("hops") == level).select(F.col("node").alias("src"), "word", "bits")
        if frontier.isEmpty():
            break
        step = spark.table(pairs).join(frontier, "src").groupBy(F.col("dst").alias("node"), "word").agg(F.bit_or("bits").alias("bits"))
        before = known.groupBy("node", "word").agg(F.bit_or("bits").alias("before"))
        new = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("before", F.lit(0)))).alias("bits")
        reached, level = step.join(before, ["node", "word"], "left").select("node", "word", new).where("bits != 0"), level + 1
    for table in (pairs, visited):
        spark.sql(f"DROP TABLE {table}")
    schema = StructType([*reached.schema, StructField("hops", IntegerType())])
    return spark.read.schema(schema).parquet(path)


def trails(follows: DataFrame, hops: int = 3, starts: DataFrame | None = None, ends: DataFrame | None = None) -> DataFrame:
    """Distinct ``(start_id, end_id)`` joined by a walk of ``hops`` pairwise different edges.

    ``follows`` holds ``(src, dst, dup)``; an edge is the whole triple. ``starts``
    (``start_id``) and ``ends`` (``end_id``) limit where walks begin and end.

    Walks are never listed. The ends in reach of a node are a set of bits, 64 ends to a row, and
    the sets of a node's neighbours are united. Ends are numbered by their followers, so the
    often reached ones share rows. A walk uses an edge twice only by going to and fro between two
    nodes or by staying at one, so self-loops are kept apart, and of a to-and-fro that has no
    second way back, the one end that it reaches wrongly is taken out.
    """
    if hops not in (1, 2, 3):
        raise ValueError("hops must be 1, 2 or 3")
    pairs = follows.groupBy("src", "dst").agg(F.count("*").alias("copies"))
    last = pairs if ends is None else pairs.join(ends.select(F.col("end_id").alias("dst")), "dst", "left_semi")
    begin = None if starts is None else stored(starts.select(F.col("start_id").alias("src")).distinct(), "starts")
    from_start = lambda df: df if begin is None else df.join(begin, "src", "left_semi")
    if hops == 1:
        return from_start(last).select(F.col("src").alias("start_id"), F.col("dst").alias("end_id"))

    followed = last.groupBy("dst").agg(F.count("*").alias("followers"))
    numbers = stored(dense_index(followed, [F.desc("followers"), F.asc("dst")], "number").select("dst", "number"), "numbers")
    place = [F.expr("number div 64").alias("word"), F.expr("shiftleft(1L, cast(number % 64 as int))").alias("bits")]
    placed = pairs.join(numbers, "dst", "left").select("src", "dst", "copies", *place)
    loops = stored(placed.where("src = dst").select("src", F.col("copies").alias("loops"), "word", "bits"), "loops")
    looped = lambda end: loops.select(F.col("src").alias(end), F.col("loops").alias(f"{end}_loops"))
    steps = placed.where("src != dst").join(looped("src"), "src", "left").join(looped("dst"), "dst", "left")
    steps = stored(steps.fillna(0, ["src_loops", "dst_loops"]), "steps")
    final = steps.where("bits is not null")

    one = _united(final).select(F.col("src").alias("dst"), "word", "bits")
    two = stored(_united(steps.select("src", "dst").join(one, "dst")), "two-steps")
    with_loop = final.where("src_loops > 0 or dst_loops > 0").select("src", "word", "bits")
    after_two = two.unionByName(with_loop)
    only_loops = loops.where((F.col("loops") >= hops) & F.col("bits").isNotNull()).select("src", "word", "bits")
    if hops == 2:
        reached = after_two.unionByName(only_loops)
    else:
        back = steps.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        mutual = steps.select("src", "dst", "copies").join(back, ["src", "dst"])
        only_way = mutual.groupBy("dst").agg(F.count("*").alias("n"), F.min("src").alias("src"), F.min("copies").alias("copies"))
        lone = only_way.where("n = 1 and copies = 1").select("src", "dst", F.lit(True).alias("lone"))
        first = from_start(steps).join(lone, ["src", "dst"], "left").select("src", "dst", "lone", F.col("word").alias("own_word"), F.col("bits").alias("own"))
        wrong = F.when(F.col("lone") & (F.col("word") == F.col("own_word")), F.col("own")).otherwise(F.lit(0))
        onward = first.join(after_two.withColumnRenamed("src", "dst"), "dst").select("src", "word", F.col("bits").bitwiseAND(F.bitwise_not(wrong)).alias("bits"))
        stay_then_two = two.join(loops.select("src"), "src", "left_semi")
        two_loops = final.where("src_loops > 1 or dst_loops > 1 or (src_loops > 0 and dst_loops > 0)").select("src", "word", "bits")
        reached = onward.unionByName(stay_then_two).unionByName(two_loops).unionByName(only_loops)
    bit = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")
    found = _united(from_start(reached)).select("src", "word", "bits", bit).where(F.getbit("bits", F.col("bit")) == 1)
    return found.select("src", (F.col("word") * 64 + F.col("bit")).alias("number")).join(numbers, "number").select(F.col("src").alias("start_id"), F.col("dst").alias("end_id"))


def joined_by_trail(follows: DataFrame, starts: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of ``asked`` to whose ``end_id`` a walk of three pairwise different edges leads from
    any start of their ``team``. ``starts`` holds ``(team, start_id)``.

    Only the given rows are decided, so no start's ends are listed. Most walks lead through a
    few hubs. A walk whose second or third node is a hub other than its ends uses no edge twice, so
    sets of hubs settle these rows. For the rows left, walks from or to a hub are searched by
    ``trails``, and edges are followed one by one only between other nodes.
    """
    edges = stored(follows.select("src", "dst", "dup"), "follows")
    pairs = stored(edges.select("src", "dst").distinct(), "pairs")
    through = pairs.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n")).join(pairs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("m")), "id")
    hubs = F.lit([r.id for r in through.orderBy(F.desc(F.col("n") * F.col("m")), "id").limit(HUBS).collect()]).cast("array<bigint>")
    is_hub = lambda node: F.array_contains(hubs, F.col(node))
    bit = lambda node: F.when(is_hub(node), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.array_position(hubs, F.col(node)).cast("int"))).otherwise(0)
    union = lambda sets, node, *bits: sets.groupBy(node).agg(*[F.bit_or(b).alias(b) for b in bits])

    out = union(pairs.where(is_hub("dst")).select("src", bit("dst").alias("out")), "src", "out")
    out_2 = union(pairs.join(out.toDF("dst", "out_2"), "dst"), "src", "out_2")
    into = union(pairs.where(is_hub("src")).select("dst", bit("src").alias("into")), "dst", "into")
    into_2 = union(pairs.join(into.toDF("src", "into_2"), "src"), "dst", "into_2")
    others = F.bitwise_not(bit("start_id"))
    reach = starts.join(out.join(out_2, "src", "full").withColumnRenamed("src", "start_id"), "start_id")
    reach = stored(union(reach.select("team", *[F.col(c).bitwiseAND(others).alias(c) for c in ("out", "out_2")]), "team", "out", "out_2"), "reach")
    reached = stored(into.join(into_2, "dst", "full").withColumnRenamed("dst", "end_id"), "reached")
    met = lambda a, b: F.coalesce(F.col(a).bitwiseAND(F.col(b)) != 0, F.lit(False))
    known = asked.join(small_side(reach), "team", "left").join(small_side(reached), "end_id", "left")
    settled = ~is_hub("end_id") & (met("out", "into_2") | met("out_2", "into"))
    known = stored(known.select(*asked.columns, settled.alias("settled")), "known")

    left = stored(known.where("not settled").select("team", "end_id").distinct(), "left")
    hub_ends = pairs.select(F.col("dst").alias("end_id")).where(is_hub("end_id"))
    to_hubs = left.where(is_hub("end_id")).join(starts.join(trails(edges, 3, starts, hub_ends), "start_id"), ["team", "end_id"], "left_semi")
    by_hubs = stored(left.where(~is_hub("end_id")).join(starts.where(is_hub("start_id")), "team"), "by-hubs")
    back = trails(edges.toDF("dst", "src", "dup"), 3, by_hubs.select(F.col("end_id").alias("start_id")), by_hubs.select(F.col("start_id").alias("end_id")))
    from_hubs = by_hubs.join(back.toDF("end_id", "start_id"), ["end_id", "start_id"], "left_semi")

    step = lambda a, b, number: edges.toDF(a, b, f"dup_{number}").where(~is_hub(a) & ~is_hub(b))
    begun = starts.join(step("start_id", "x", 1), "start_id").join(step("x", "y", 2), "x")
    ended = left.join(step("y", "end_id", 3), "end_id")
    first, second, third = F.struct("start_id", "x", "dup_1"), F.struct("x", "y", "dup_2"), F.struct("y", "end_id", "dup_3")
    walked = ended.join(begun, ["team", "y"]).where((first != second) & (second != third) & (first != third))
    found = reduce(DataFrame.unionByName, [df.select("team", "end_id") for df in (to_hubs, from_hubs, walked)]).distinct()
    return known.where("settled").unionByName(known.where("not settled").join(found, ["team", "end_id"], "left_semi").select(known.columns)).drop("settled")


def _united(sets: DataFrame) -> DataFrame:
    return sets.groupBy("src", "word").agg(F.bit_or("bits").alias("bits"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id of each node's undirected component.

    Nodes that only ``edges`` names are included; null ends are ignored. Each task first
    replaces its links by those from nodes to the smallest id that they reach. If few links are
    left, one task joins them up. For more, the large-star and small-star steps of Kiveris et
    al. (2014) take turns: each links neighbours to the smallest id in reach, so even a long
    chain is done after about log(n)^2 rounds, and a hub's neighbours are joined to one number
    and never gathered in one list.
    """
    ends = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where(F.col("u") > F.col("v"))
    links = stored(ends.mapInArrow(_joined_up, ends.schema), "links")
    if links.count() <= TASK_LINKS:
        links = stored(links.coalesce(1).mapInArrow(_joined_up, ends.schema), "links")
    else:
        links, before = stored(links.distinct(), "links"), None
        while True:
            state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
            if state == before:
                break
            before = state
            links = stored(_small_star(_large_star(links)), "links")
    alone = nodes.select("id").distinct().join(links.select(F.col("u").alias("id")), "id", "left_anti")
    roots = links.select(F.col("v").alias("id")).distinct().join(alone, "id", "left_anti")
    return (
        links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        .unionByName(alone.select("id", F.col("id").alias("component")))
        .unionByName(roots.select("id", F.col("id").alias("component")))
    )


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links ``(u, v)`` by ones from each node to the smallest that it reaches, ``TASK_LINKS`` at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows > TASK_LINKS:
            yield _to_smallest(pa.Table.from_batches(held))
            held, rows = [], 0
    if rows:
        yield _to_smallest(pa.Table.from_batches(held))


def _to_smallest(links: pa.Table) -> pa.RecordBatch:
    ids, ends = np.unique(np.concatenate([links.column(c).to_numpy() for c in ("u", "v")]), return_inverse=True)
    one, two = ends.reshape(2, -1)
    low = np.arange(len(ids))
    while len(one):
        np.minimum.at(low, np.maximum(one, two), np.minimum(one, two))
        while (low[low] != low).any():
            low = low[low]
        one, two = low[one], low[two]
        apart = one != two
        one, two = one[apart], two[apart]
    moved = low != np.arange(len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[low[moved]])], ["u", "v"])


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    larger = links.select(F.col("v").alias("u"), F.col("u").alias("far"))
    return larger.join(low, "u").select(F.col("far").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(low, "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """``(id, rank)``: stationary PageRank with dangling mass spread evenly.

    ``rank(v) = (1 - d)/N + d * (sum over u -> v of rank(u)/out(u) + dangling/N)``.
    Ranks start even, and each round passes on what the round before changed. After every
    ``CYCLE`` rounds their changes are weighted so that the least is left to change, as in
    restarted GMRES, which takes far fewer rounds where groups mostly follow their own members.
    It stops once the L1 change of a round is below ``tolerance``. Links, nodes and changes lie in
    buckets, so a round shuffles only the sums that nodes receive.
    """
    spark = nodes.sparkSession
    links, places, changes = (f"{name}_{uuid.uuid4().hex}" for name in ("links", "places", "changes"))
    pairs = stored(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "pairs")
    out = pairs.groupBy("src").agg(F.count("*").alias("out"))
    _buckets(pairs.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w")), links, new_path(spark, "links"), "src")
    ids = nodes.select("id").distinct().join(out.withColumnRenamed("src", "id"), "id", "left")
    _buckets(ids.select("id", F.col("out").isNull().alias("dangling")), places, new_path(spark, "places"), "id")
    total = max(spark.table(places).count(), 1)

    def weighted(weights: dict[int, float]) -> DataFrame:
        weight = F.element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), F.col("level"))
        chosen = spark.table(changes).where(F.col("level").isin(*weights))
        return chosen.groupBy("id").agg(F.first("dangling").alias("dangling"), F.sum(F.col("change") * weight).alias("change"))

    path, level, cycle, weights = new_path(spark, "changes"), 0, [], {0: 1.0}
    fresh = spark.table(places).withColumn("change", F.lit(1.0 / total))
    while True:
        _buckets(fresh.withColumn("level", F.lit(level)), changes, path, "id", folders=("level",))
        last = spark.table(changes).where(F.col("level") == level)
        moved, dangling = last.agg(F.sum(F.abs("change")), F.sum(F.when(F.col("dangling"), F.col("change")).otherwise(0.0))).first()
        if level:
            cycle.append(level)
        if (moved or 0.0) < tolerance:
            weights |= dict.fromkeys(cycle, 1.0)
            break
        if len(cycle) > CYCLE:
            taken, left = _least_left(spark.table(changes), cycle)
            weights |= dict(zip(cycle, taken))
            fresh, cycle = weighted(dict(zip(cycle, left))), []
        else:
            passed = spark.table(links).join(last.select(F.col("id").alias("src"), "change"), "src")
            inflow = passed.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("change") * F.col("w")).alias("inflow"))
            # The even start gives way to the share that every node has by itself.
            even = (dangling if level else dangling - 1.0) / total
            change = F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(even))
            fresh = spark.table(places).join(inflow, "id", "left").select("id", "dangling", change.alias("change"))
        level += 1
    ranks = stored(weighted(weights).select("id", F.col("change").alias("rank")), "ranks")
    for table in (links, places, changes):
        spark.sql(f"DROP TABLE {table}")
    return ranks


def _least_left(changes: DataFrame, levels: list[int]) -> tuple[list[float], list[float]]:
    """How much of each level's changes to add to the ranks, and the weights whose sum is then left to add.

    Each level is what the one before passes on, so taking a level once leaves the next in its place.
    """
    each = [F.sum(F.when(F.col("level") == level, F.col("change"))).alias(f"c{level}") for level in levels]
    by_node = changes.where(F.col("level").isin(*levels)).groupBy("id").agg(*each)
    products = by_node.agg(*[F.sum(F.col(f"c{a}") * F.col(f"c{b}")) for a in levels for b in levels]).first()
    products = np.array(products).reshape(len(levels), -1)
    step = np.eye(len(levels))[:, :-1] - np.eye(len(levels), k=-1)[:, :-1]
    normal, wanted = step.T @ products @ step, step.T @ products[:, 0]
    scale = 1 / np.sqrt(np.diag(normal))
    taken = scale * np.linalg.lstsq(normal * np.outer(scale, scale), wanted * scale, rcond=1e-12)[0]
    left = np.eye(len(levels))[0] - step @ taken
    return [*taken.tolist(), 0.0], left.tolist()
