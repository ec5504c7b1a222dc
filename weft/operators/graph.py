"""The social graph as DataFrames, and its pattern queries and updates.

Nodes: users ``(user_id, name)``, tweets ``(tweet_id, text)``, hashtags
``(hashtag_id, tag)``. Edges: ``(src, dst, dup)`` per type, where ``dup``
numbers parallel edges 1..k, so an edge's identity is ``(type, src, dst, dup)``.
Names compare exactly. Updates return a new ``Graph``; nothing is changed in place.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.operators import baskets, paths
from weft.operators.tables import dense_index
from weft.session import checkpoint, small_side, stored

EDGE_TYPES = ("Follows", "Sent", "Mentions", "Contains")
NODE_LABELS = ("User", "Tweet", "Hashtag")
# Co-senders of tweets with more senders are counted with bitmaps.
LARGE_TWEET = 512
# Accounts whose followers share rankings of whom to follow; at most 30.
HUBS = 16


@dataclass(frozen=True)
class Graph:
    users: DataFrame
    tweets: DataFrame
    hashtags: DataFrame
    follows: DataFrame
    sent: DataFrame
    mentions: DataFrame
    contains: DataFrame

    def replace(self, **tables: DataFrame) -> "Graph":
        return dataclasses.replace(self, **tables)

    def edges(self, edge_type: str) -> DataFrame:
        return {"Follows": self.follows, "Sent": self.sent, "Mentions": self.mentions, "Contains": self.contains}[
            edge_type
        ]


def node_table(users: DataFrame, tweets: DataFrame, hashtags: DataFrame) -> DataFrame:
    """All nodes as ``(label, id, prop)``; ids are scoped per label."""
    return (
        users.select(F.lit("User").alias("label"), F.col("user_id").alias("id"), F.col("name").alias("prop"))
        .unionByName(tweets.select(F.lit("Tweet").alias("label"), F.col("tweet_id").alias("id"), F.col("text").alias("prop")))
        .unionByName(hashtags.select(F.lit("Hashtag").alias("label"), F.col("hashtag_id").alias("id"), F.col("tag").alias("prop")))
    )


def number_edges(raw: DataFrame, src_ids: DataFrame, dst_ids: DataFrame) -> DataFrame:
    """Keep edges whose both ends exist and number parallel copies: ``(src, dst, dup)``.

    Parallel copies are counted first, so the existence checks and the numbering
    run on distinct pairs and no per-pair sort is needed.
    """
    pairs = raw.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).groupBy("src", "dst").agg(
        F.count("*").alias("copies")
    )
    pairs = pairs.join(src_ids.select(F.col("id").alias("src")), "src", "left_semi")
    pairs = pairs.join(dst_ids.select(F.col("id").alias("dst")), "dst", "left_semi")
    return pairs.select("src", "dst", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("dup"))


def build_graph(
    members: DataFrame,
    tweets: DataFrame,
    hashtags: DataFrame,
    follows: DataFrame,
    sent: DataFrame,
    mentions: DataFrame,
    tweet_tags: DataFrame,
) -> Graph:
    """Build the graph from the stored node tables and edge lists."""
    users = members.select("user_id", "name")
    tweets = tweets.select("tweet_id", "text")
    hashtags = hashtags.select("hashtag_id", "tag")
    user_ids = users.select(F.col("user_id").alias("id"))
    tweet_ids = tweets.select(F.col("tweet_id").alias("id"))
    tag_ids = hashtags.select(F.col("hashtag_id").alias("id"))

    def raw(df, src, dst):
        return df.select(F.col(src).alias("src"), F.col(dst).alias("dst"))

    return Graph(
        users=users,
        tweets=tweets,
        hashtags=hashtags,
        follows=number_edges(raw(follows, "follower_id", "followee_id"), user_ids, user_ids),
        sent=number_edges(raw(sent, "user_id", "tweet_id"), user_ids, tweet_ids),
        mentions=number_edges(raw(mentions, "tweet_id", "user_id"), tweet_ids, user_ids),
        contains=number_edges(raw(tweet_tags, "tweet_id", "hashtag_id"), tweet_ids, tag_ids),
    )


def edge_table(g: Graph) -> DataFrame:
    """All edges as ``(edge_type, src, dst, dup)``."""
    parts = [g.edges(t).select(F.lit(t).alias("edge_type"), "src", "dst", "dup") for t in EDGE_TYPES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# The labels at both ends of each edge type.
EDGE_LABELS = {"Follows": ("User", "User"), "Sent": ("User", "Tweet"), "Mentions": ("Tweet", "User"), "Contains": ("Tweet", "Hashtag")}


def node_degrees(g: Graph) -> DataFrame:
    """``(label, id, prop, out_edges, in_edges)``: every node with the number of edges that start
    and end at it. Parallel edges count each, and a self-loop counts on both sides."""
    ends = []
    for edge_type, labels in EDGE_LABELS.items():
        for label, end, counts in zip(labels, ("src", "dst"), ((1, 0), (0, 1))):
            starts, stops = (F.lit(n).alias(c) for n, c in zip(counts, ("out_edges", "in_edges")))
            ends.append(g.edges(edge_type).select(F.lit(label).alias("label"), F.col(end).alias("id"), starts, stops))
    sums = reduce(DataFrame.unionByName, ends).groupBy("label", "id").agg(F.sum("out_edges").alias("out_edges"), F.sum("in_edges").alias("in_edges"))
    nodes = node_table(g.users, g.tweets, g.hashtags).join(sums, ["label", "id"], "left")
    return nodes.select("label", "id", "prop", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("out_edges", "in_edges")])


GRAPH_TABLES = ("users", "tweets", "hashtags", "follows", "sent", "mentions", "contains")


def _named(g: Graph, name: str) -> DataFrame:
    return g.users.where(F.col("name") == F.lit(name)).select("user_id")


def mentioned_via_tags(g: Graph, name: str) -> DataFrame:
    """Distinct names mentioned in tweets sharing a hashtag node with a tweet the named user sent."""
    sent_by = g.sent.join(_named(g, name).select(F.col("user_id").alias("src")), "src", "left_semi")
    tags = g.contains.join(sent_by.select(F.col("dst").alias("src")), "src", "left_semi").select("dst").distinct()
    tweets = g.contains.join(tags, "dst", "left_semi").select("src").distinct()
    mentioned = g.mentions.join(tweets, "src", "left_semi").select(F.col("dst").alias("user_id")).distinct()
    return g.users.join(mentioned, "user_id", "left_semi").select("name").distinct()


def _follow_pairs(g: Graph, direction: str) -> DataFrame:
    if direction == "out":
        return g.follows.select("src", "dst")
    if direction == "in":
        return g.follows.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    raise ValueError("direction must be 'out' or 'in'")


def shortest_hops(g: Graph, name: str, direction: str = "out") -> DataFrame:
    """``(seed, user_id, hops)`` for every user reachable from a seed named ``name``."""
    seeds = _named(g, name).select(F.col("user_id").alias("seed"))
    reached = paths.breadth_first(_follow_pairs(g, direction), seeds)
    return reached.where(F.col("node") != F.col("seed")).select(
        "seed", F.col("node").alias("user_id"), F.col("hops").cast("int").alias("hops")
    )


def _both_ways(g: Graph, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The seeds named ``name`` in words, the sets of them that reach a user and are reached by it,
    ``(node, word, both)``, and those sets by their hops in either direction, with ``bits`` and ``hops``."""
    words = paths.seed_words(_named(g, name).select(F.col("user_id").alias("seed")))
    out, back = (paths.reached_sets(_follow_pairs(g, direction), words) for direction in ("out", "in"))
    every = [sets.groupBy("node", "word").agg(F.bit_or("bits").alias(end)) for sets, end in ((out, "a"), (back, "b"))]
    both = every[0].join(every[1], ["node", "word"]).select("node", "word", F.col("a").bitwiseAND(F.col("b")).alias("both"))
    return words, both.where("both != 0"), out.unionByName(back)


def reachable_both_ways(g: Graph, name: str) -> DataFrame:
    """``(seed, user_id)`` where the seed reaches the user and the user reaches the seed."""
    words, both, _ = _both_ways(g, name)
    return paths.listed(both.withColumnRenamed("both", "bits"), words).where("seed != node").select("seed", F.col("node").alias("user_id"))


def max_hops(g: Graph, name: str) -> DataFrame:
    """One row: the largest shortest distance either way to users reachable both ways,
    whose name is non-null and differs from ``name``; null when there is none."""
    _, both, by_hops = _both_ways(g, name)
    others = g.users.where(F.col("name").isNotNull() & (F.col("name") != F.lit(name))).select(F.col("user_id").alias("node"))
    met = by_hops.join(both.join(others, "node", "left_semi"), ["node", "word"]).where(F.col("bits").bitwiseAND(F.col("both")) != 0)
    return met.agg(F.max("hops").cast("int").alias("hops"))


def more_followed_than(g: Graph, name: str) -> DataFrame:
    """Users with strictly more distinct followers than all users named ``name`` pooled."""
    pairs = g.follows.select("src", "dst").distinct()
    named = _named(g, name).select(F.col("user_id").alias("dst"))
    threshold = pairs.join(named, "dst", "left_semi").agg(F.count_distinct("src")).scalar()
    followers = pairs.groupBy("dst").agg(F.count("*").alias("followers"))
    winners = followers.where((F.col("followers") > threshold) & (threshold > 0)).select(F.col("dst").alias("user_id"))
    return g.users.join(winners, "user_id", "left_semi").select("user_id", "name")


def least_followed(g: Graph, k: int = 5) -> DataFrame:
    """The k users with fewest incoming follow edges (parallel edges and self-loops count)."""
    counts = g.follows.groupBy("dst").agg(F.count("*").alias("followers"))
    joined = g.users.join(counts, g.users["user_id"] == counts["dst"], "left").select(
        "user_id", "name", F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers")
    )
    return joined.orderBy("followers", F.asc_nulls_last("name"), "user_id").limit(k)


def cosender_counts(g: Graph, k: int | None = None) -> DataFrame:
    """``(user_id, cosenders)``: distinct users who sent one of the user's tweets by another edge.

    Tweets of up to ``LARGE_TWEET`` senders list them to each other. The senders of larger ones
    are bitmaps, which are united once for each set of large tweets that some user sent, so
    many users with the same large tweets list no pairs. With ``k``, users who cannot be
    among the k highest (their tweets' senders together are fewer than what the k best are
    sure of) are left out before anything is listed.
    """
    user_tweet = checkpoint(g.sent.select(F.col("src").alias("u"), F.col("dst").alias("t")).distinct())
    placed = user_tweet.join(user_tweet.groupBy("t").agg(F.count("*").alias("senders")), "t")
    itself = g.sent.where(F.col("dup") >= 2).select(F.col("src").alias("u")).distinct().withColumn("self", F.lit(1))
    others = F.col("senders") - 1
    large = F.array_sort(F.collect_list(F.when(F.col("senders") > LARGE_TWEET, F.col("t"))))
    bounds = placed.groupBy("u").agg(F.max(others).alias("sure"), F.sum(others).alias("most"), large.alias("large"))
    bounds = bounds.join(itself, "u", "left").withColumn("self", F.coalesce("self", F.lit(0)))
    bounds = checkpoint(bounds.where(F.col("most") + F.col("self") > 0))
    if k is not None:
        floor = bounds.orderBy(F.desc(F.col("sure") + F.col("self"))).limit(k).agg(F.min(F.col("sure") + F.col("self"))).first()[0]
        bounds = bounds.where(F.col("most") + F.col("self") >= F.lit(floor))

    # A user's one large tweet is its most sent, so ``sure`` counts its other senders.
    in_large = F.when(F.size("large") == 1, F.col("sure")).when(F.size("large") == 0, 0)
    sets = bounds.where(F.size("large") > 1).select("large").distinct()
    if sets.isEmpty():
        bounds = bounds.withColumn("in_large", in_large)
    else:
        bounds = bounds.join(_senders_together(sets, user_tweet), "large", "left").withColumn("in_large", F.coalesce(in_large, F.col("together") - 1))

    small = placed.where(F.col("senders").between(2, LARGE_TWEET)).select("u", "t")
    senders = user_tweet.select(F.col("u").alias("v"), "t")
    listed = small.join(bounds.select("u", "large"), "u").join(senders, "t").where(F.col("u") != F.col("v")).select("u", "v", "large").distinct()
    known = listed.select("u", "v", F.explode_outer("large").alias("t")).join(senders.withColumn("known", F.lit(1)), ["v", "t"], "left")
    new = known.groupBy("u", "v").agg(F.max("known").alias("known")).where("known is null").groupBy("u").agg(F.count("*").alias("new"))
    total = F.col("in_large") + F.coalesce("new", F.lit(0)) + F.col("self")
    return bounds.join(new, "u", "left").select(F.col("u").alias("user_id"), total.cast("bigint").alias("cosenders"))


def _senders_together(sets: DataFrame, user_tweet: DataFrame) -> DataFrame:
    """``(large, together)``: the distinct senders of each set of tweets ``large``."""
    chosen = sets.select("large", F.explode("large").alias("t"))
    sent = user_tweet.join(chosen.select("t").distinct(), "t", "left_semi")
    # Dense numbers keep the bitmaps full, whatever the ids look like.
    numbered = sent.join(dense_index(sent.select("u").distinct(), [F.asc("u")], "number", 1), "u")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
    bitmaps = numbered.groupBy("t", F.bitmap_bucket_number("number").alias("bucket")).agg(bits)
    united = chosen.join(bitmaps, "t").groupBy("large", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    return united.groupBy("large").agg(F.sum(F.bitmap_count("bits")).alias("together"))


def top_cosenders(g: Graph, k: int = 5) -> DataFrame:
    return (
        g.users.join(cosender_counts(g, k), "user_id")
        .select("user_id", "name", "cosenders")
        .orderBy(F.desc("cosenders"), F.asc_nulls_last("name"), "user_id")
        .limit(k)
    )


def tagged_with_prefix(g: Graph, tag: str, prefix: str) -> DataFrame:
    """One row per Contains edge to a hashtag ``tag`` from a tweet whose text starts with ``prefix``."""
    tags = g.hashtags.where(F.col("tag") == F.lit(tag)).select(F.col("hashtag_id").alias("dst"))
    edges = g.contains.join(tags, "dst", "left_semi")
    tweets = g.tweets.where(F.col("text").startswith(prefix))
    return edges.join(tweets, edges["src"] == tweets["tweet_id"]).select("tweet_id", "text")


def full_match(text, pattern: str):
    """True when the whole text matches ``pattern`` (``rlike`` alone searches)."""
    return text.rlike(r"\A(?:" + pattern + r")\z")


def count_matching(g: Graph, pattern: str) -> DataFrame:
    return g.tweets.where(full_match(F.col("text"), pattern)).agg(F.count("*").alias("n"))


def most_tagged(g: Graph, k: int = 1) -> DataFrame:
    """Tweet texts with most Contains edges; equal texts pool, null text is one group."""
    texts = g.contains.join(g.tweets, g.contains["src"] == g.tweets["tweet_id"]).groupBy("text").agg(
        F.count("*").alias("n")
    )
    return texts.orderBy(F.desc("n"), F.asc_nulls_last("text")).limit(k)


def set_property(g: Graph, old: str, new: str) -> Graph:
    """Rename every user named exactly ``old``; edges are untouched."""
    renamed = g.users.select(
        "user_id", F.when(F.col("name") == F.lit(old), F.lit(new)).otherwise(F.col("name")).alias("name")
    )
    return g.replace(users=renamed)


def delete_mentioned(g: Graph, name: str) -> Graph:
    """Delete users mentioned in tweets sent by users named ``name``, with all their edges."""
    tweets = g.sent.join(_named(g, name).select(F.col("user_id").alias("src")), "src", "left_semi").select(
        F.col("dst").alias("src")
    )
    gone = g.mentions.join(tweets, "src", "left_semi").select(F.col("dst").alias("user_id")).distinct()
    gone_src = gone.select(F.col("user_id").alias("src"))
    gone_dst = gone.select(F.col("user_id").alias("dst"))
    return g.replace(
        users=g.users.join(gone, "user_id", "left_anti"),
        follows=g.follows.join(gone_src, "src", "left_anti").join(gone_dst, "dst", "left_anti").select("src", "dst", "dup"),
        sent=g.sent.join(gone_src, "src", "left_anti").select("src", "dst", "dup"),
        mentions=g.mentions.join(gone_dst, "dst", "left_anti").select("src", "dst", "dup"),
    )


def distant_mentions(g: Graph, hops: int = 3, tag_longer_than: int = 15) -> DataFrame:
    """Distinct ``(name, text)`` of user A and tweet T where a sender D of T has a
    walk of ``hops`` different follow edges to A, T mentions some B who follows A,
    and T carries a hashtag longer than ``tag_longer_than`` characters."""
    long_tags = g.hashtags.where(F.length("tag") > tag_longer_than).select(F.col("hashtag_id").alias("dst"))
    tagged = g.contains.join(long_tags, "dst", "left_semi").select(F.col("src").alias("t")).distinct()
    mentioned = g.mentions.select(F.col("src").alias("t"), F.col("dst").alias("b")).distinct().join(tagged, "t", "left_semi")
    followed = g.follows.select(F.col("src").alias("b"), F.col("dst").alias("a")).distinct()
    sent = g.sent.select(F.col("src").alias("start_id"), F.col("dst").alias("t")).distinct().join(mentioned, "t", "left_semi")
    # The tweets of a user who alone sent them share one search; other tweets have one of their own.
    senders = sent.groupBy("t").agg(F.count("*").alias("n"), F.min("start_id").alias("only"))
    senders = stored(senders.select("t", F.when(F.col("n") == 1, F.col("only")).alias("only"), F.when(F.col("n") > 1, F.col("t")).alias("own")), "senders")
    numbers = dense_index(senders.select("only", "own").distinct(), [F.asc("only"), F.asc("own")], "team")
    same = senders["only"].eqNullSafe(numbers["only"]) & senders["own"].eqNullSafe(numbers["own"])
    teams = stored(senders.join(numbers, same).select("t", "team"), "teams")
    starts = stored(sent.join(teams, "t").select("team", "start_id").distinct(), "starts")
    asked = mentioned.join(teams, "t").join(followed, "b").select("team", "t", F.col("a").alias("end_id"))
    if hops == 3:
        matched = paths.joined_by_trail(g.follows, starts, asked)
    else:
        reached = starts.join(paths.trails(g.follows, hops, starts, asked), "start_id")
        matched = asked.join(reached, ["team", "end_id"], "left_semi")
    named = matched.join(g.users, matched["end_id"] == g.users["user_id"]).join(g.tweets, matched["t"] == g.tweets["tweet_id"])
    return named.select("name", "text").distinct().orderBy(F.asc_nulls_last("text"), F.asc_nulls_last("name"))


def tag_popularity(g: Graph) -> DataFrame:
    """Distinct tweets per tag text, pooling hashtag nodes with equal text."""
    tagged = g.contains.join(g.hashtags, g.contains["dst"] == g.hashtags["hashtag_id"]).select("tag", "src")
    return tagged.groupBy("tag").agg(F.count_distinct("src").alias("tweets"))


def tag_cooccurrence(g: Graph) -> DataFrame:
    """Pairs of tag texts ``tag_a < tag_b`` used together on a tweet, with the number of such tweets.

    Tags with equal text pool, and null texts are left out. Each tweet's tags are
    its basket: the pair listing is the one market baskets use, so a tweet with k
    distinct texts yields k(k-1)/2 rows however many tweets a popular tag is on,
    and counting aggregates partially before the shuffle.
    """
    tagged = (
        g.contains.join(g.hashtags, g.contains["dst"] == g.hashtags["hashtag_id"])
        .where(F.col("tag").isNotNull())
        .groupBy(F.col("src").alias("basket_id"))
        .agg(F.array_sort(F.collect_set("tag")).alias("items"))
    )
    pairs = baskets.pairs_of(tagged).groupBy(F.col("item_a").alias("tag_a"), F.col("item_b").alias("tag_b"))
    return pairs.agg(F.count("*").alias("tweets")).orderBy(F.desc("tweets"), "tag_a", "tag_b")


def user_activity_summary(g: Graph) -> DataFrame:
    """Per user: distinct followers, followed users, sent tweets and tweets mentioning them."""
    facts = (
        g.follows.select(F.col("dst").alias("user_id"), F.lit("followers").alias("kind"), F.col("src").alias("other"))
        .unionByName(g.follows.select(F.col("src").alias("user_id"), F.lit("following").alias("kind"), F.col("dst").alias("other")))
        .unionByName(g.sent.select(F.col("src").alias("user_id"), F.lit("sent").alias("kind"), F.col("dst").alias("other")))
        .unionByName(g.mentions.select(F.col("dst").alias("user_id"), F.lit("mentioned_in").alias("kind"), F.col("src").alias("other")))
        .distinct()
    )
    kinds = ("followers", "following", "sent", "mentioned_in")
    counts = facts.groupBy("user_id").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    joined = g.users.join(counts, "user_id", "left")
    return joined.select("user_id", "name", *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in kinds])


def mutual_follows(g: Graph) -> DataFrame:
    """Pairs ``user_a < user_b`` that follow each other; one shuffle, no self-join."""
    pairs = g.follows.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("user_a"),
        F.greatest("src", "dst").alias("user_b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    both = pairs.groupBy("user_a", "user_b").agg(F.count_distinct("forward").alias("directions"))
    return both.where(F.col("directions") == 2).select("user_a", "user_b")


def follow_triangles(g: Graph) -> DataFrame:
    """Per user: ``neighbours`` (users linked by a follow either way), ``triangles``
    (pairs of those neighbours linked to each other) and ``clustering`` (triangles
    out of all neighbour pairs; null under two neighbours).

    Each link is pointed from its end of lower (degree, id) to the other, and a user
    lists pairs only among the neighbours it points to. No user points to more than
    sqrt(2m) of m links, so a user followed by a third of the graph lists few pairs,
    and every triangle is found once, at its lowest-ranked corner.
    """
    links = (
        g.follows.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .distinct()
    )
    ends = links.select(F.col("u").alias("id")).unionByName(links.select(F.col("v").alias("id")))
    degree = ends.groupBy("id").agg(F.count("*").alias("neighbours"))
    ranked = links.join(degree.select(F.col("id").alias("u"), F.col("neighbours").alias("du")), "u").join(
        degree.select(F.col("id").alias("v"), F.col("neighbours").alias("dv")), "v"
    )
    u_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    # The pointed links are stored once; the degrees, the wedge self-join and the
    # closing check all read them, so none of them rebuilds the link set.
    pointed = checkpoint(
        ranked.select(
            F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("x"),
            F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("y"),
        )
    )
    stored_ends = pointed.select(F.col("x").alias("id")).unionByName(pointed.select(F.col("y").alias("id")))
    stored_degree = stored_ends.groupBy("id").agg(F.count("*").alias("neighbours"))
    wedges = pointed.join(pointed.select("x", F.col("y").alias("z")), "x").where(F.col("y") < F.col("z"))
    undirected = pointed.select(F.least("x", "y").alias("y"), F.greatest("x", "y").alias("z"))
    closed = wedges.join(undirected, ["y", "z"], "left_semi")
    corners = closed.select(F.explode(F.array("x", "y", "z")).alias("id"))
    per_user = corners.groupBy("id").agg(F.count("*").alias("triangles"))
    stats = stored_degree.join(per_user, "id", "left")
    joined = g.users.join(stats, g.users["user_id"] == stats["id"], "left")
    n = F.coalesce(F.col("neighbours"), F.lit(0))
    t = F.coalesce(F.col("triangles"), F.lit(0))
    return joined.select(
        "user_id",
        "name",
        n.alias("neighbours"),
        t.alias("triangles"),
        F.when(n >= 2, t / (n * (n - 1) / 2)).alias("clustering"),
    )


def follow_components(g: Graph) -> DataFrame:
    nodes = g.users.select(F.col("user_id").alias("id"))
    comps = paths.connected_components(nodes, g.follows)
    return comps.select(F.col("id").alias("user_id"), "component")


def follow_pagerank(g: Graph, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    nodes = g.users.select(F.col("user_id").alias("id"))
    ranks = paths.pagerank(nodes, g.follows, damping=damping, tolerance=tolerance)
    return ranks.select(F.col("id").alias("user_id"), "rank")


def mention_reciprocity(g: Graph) -> DataFrame:
    """Per pair of users of whom one mentions the other: the tweets in which ``user_a``
    mentions ``user_b`` (``a_to_b``) and the reverse. Who merely mentions the same account
    is not paired, so a hot account adds one row per user it talks with."""
    sent = g.sent.select(F.col("src").alias("x"), F.col("dst").alias("t")).distinct()
    mentions = g.mentions.select(F.col("src").alias("t"), F.col("dst").alias("y")).distinct()
    told = sent.join(mentions, "t").where(F.col("x") != F.col("y"))
    pair = told.groupBy(F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b"))
    return pair.agg(F.count_if(F.col("x") < F.col("y")).alias("a_to_b"), F.count_if(F.col("x") > F.col("y")).alias("b_to_a"))


def follow_suggestions(g: Graph, k: int = 5) -> DataFrame:
    """``(user_id, suggested_id, via)``: per user the ``k`` accounts it does not follow yet
    that most of those it follows do (``via`` of them), ties by the smaller id.

    Most two-step follows pass through a few hubs, so these are not listed user by user. Users who
    follow the same hubs share one ranking of the accounts that the hubs follow, and each reads
    only as many of its places as it could have to skip, and ``k`` more.
    """
    pairs = stored(g.follows.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "pairs")
    steps = pairs.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n")).join(pairs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("m")), "id")
    hubs = [r.id for r in steps.orderBy(F.desc(F.col("n") * F.col("m")), "id").limit(HUBS).collect()]
    place = lambda end: F.array_position(F.lit(hubs).cast("array<bigint>"), F.col(end))  # from 1; 0: no hub
    bit = lambda end: F.when(place(end) > 0, F.call_function("shiftleft", F.lit(1), place(end).cast("int")).cast("bigint"))
    none = F.lit(0).cast("bigint")
    mine = stored(pairs.groupBy(F.col("src").alias("user_id")).agg(F.count("*").alias("n"), F.coalesce(F.bit_or(bit("dst")), none).alias("hubs")), "followed-hubs")
    theirs = stored(pairs.where(place("src") > 0).groupBy(F.col("dst").alias("suggested_id")).agg(F.bit_or(bit("src")).alias("by")), "following-hubs")
    known = pairs.toDF("user_id", "suggested_id")
    order = F.desc("via"), F.asc("suggested_id")
    best = lambda df: df.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order))).where(F.col("rank") <= k).drop("rank")

    first = pairs.where(place("dst") == 0).select(F.col("src").alias("user_id"), F.col("dst").alias("w"))
    second = pairs.select(F.col("src").alias("w"), F.col("dst").alias("suggested_id"))
    counts = first.join(second, "w").where(F.col("user_id") != F.col("suggested_id")).groupBy("user_id", "suggested_id").agg(F.count("*").alias("others"))
    fresh = counts.join(known, ["user_id", "suggested_id"], "left_anti")
    fresh = fresh.join(small_side(theirs), "suggested_id", "left").join(small_side(mine.select("user_id", "hubs")), "user_id")
    shared = F.bit_count(F.col("hubs").bitwiseAND(F.coalesce("by", none)))
    listed = best(fresh.select("user_id", "suggested_id", (F.col("others") + shared).alias("via")))

    users = mine.where("hubs != 0")
    alike = users.groupBy("hubs").agg(F.max("n").alias("most")).withColumn("place", F.explode(F.sequence(F.lit(1), F.lit(HUBS))))
    followed = pairs.where(place("src") > 0).select(place("src").cast("int").alias("place"), F.col("dst").alias("suggested_id"))
    together = alike.where(F.getbit("hubs", F.col("place")) == 1).join(followed, "place").groupBy("hubs", "most", "suggested_id").agg(F.count("*").alias("via"))
    ranked = together.withColumn("rank", F.row_number().over(Window.partitionBy("hubs").orderBy(*order))).where(F.col("rank") <= F.col("most") + k + 1)
    asked = users.select("user_id", "hubs", F.explode(F.sequence(F.lit(1), (F.col("n") + k + 1).cast("int"))).alias("rank"))
    through_hubs = asked.join(ranked, ["hubs", "rank"]).where(F.col("user_id") != F.col("suggested_id")).join(known, ["user_id", "suggested_id"], "left_anti")

    found = listed.unionByName(through_hubs.select("user_id", "suggested_id", "via"))
    return best(found.groupBy("user_id", "suggested_id").agg(F.max("via").alias("via")))


def communities(g: Graph) -> DataFrame:
    """``(user_id, community)``: groups of users with many more follows inside than chance gives.

    Every user starts alone. In each round communities merge with the neighbour that raises
    modularity most, and become one node of a smaller graph, until no merge raises it. About
    a third of the communities that can gain merge in a round, so rounds grow with the
    logarithm of the users. Modularity weighs shared follows against those expected from a
    community's size, so a large one draws no one by size alone. Users without follows are
    their own community. A community bears its smallest user's id.
    """
    pairs = g.follows.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    counted = stored(both.groupBy("src", "dst").agg(F.count("*").alias("n")), "counted")
    degrees = counted.groupBy("src").agg(F.sum("n").alias("degree"))
    links = stored(counted.join(degrees, "src").join(degrees.toDF("dst", "goal"), "dst"), "links")
    total = links.agg(F.sum("n")).first()[0] or 0
    merged = links.select("src", "dst").limit(0)
    while True:
        moves = stored(_merges(_wishes(links, total), total), "merges")
        count = moves.count()
        if not count:
            break
        merged = merged.unionByName(moves.select("src", "dst"))
        grown = moves.select(F.col("dst").alias("src"), "dst", "size").distinct()
        places = moves.unionByName(grown)
        places = F.broadcast(places) if count <= 500_000 else places
        ends = links.join(places.toDF("src", "a", "a_size"), "src", "left").join(places.toDF("dst", "b", "b_size"), "dst", "left")
        pooled = ends.groupBy(F.coalesce("a", "src").alias("src"), F.coalesce("b", "dst").alias("dst"))
        sizes = F.max(F.coalesce("a_size", "degree")).alias("degree"), F.max(F.coalesce("b_size", "goal")).alias("goal")
        links = stored(pooled.agg(F.sum("n").alias("n"), *sizes), "links")
    found = paths.connected_components(g.users.select(F.col("user_id").alias("id")), merged)
    return found.select(F.col("id").alias("user_id"), F.col("component").alias("community"))


def _product(a: Column, b: Column, total: int) -> Column:
    """Exact product of two whole numbers up to ``total``, so that equal gains compare as equal."""
    width = "bigint" if total < 3_000_000_000 else "decimal(18,0)"
    return a.cast(width) * b.cast(width)


def _wishes(links: DataFrame, total: int) -> DataFrame:
    """``(node, into, n, degree, goal)``: per node that can gain, the neighbour to merge with, their
    links and both degrees. Links of a node to itself are those inside its community."""
    gain = _product(F.col("n"), F.lit(total), total) - _product(F.col("degree"), F.col("goal"), total)
    best = F.max_by(F.struct(F.col("dst").alias("into"), "n", "degree", "goal"), F.struct("gain", -F.col("dst"))).alias("best")
    placed = links.where("src != dst").withColumn("gain", gain).where("gain > 0")
    return placed.groupBy(F.col("src").alias("node")).agg(best).select("node", "best.*")


def _merges(wishes: DataFrame, total: int) -> DataFrame:
    """``(src, dst, size)``: wishes granted at once, at least one if there are any, and the degree
    of ``dst`` after them. A node moves if its hash is above that of its goal and the goal itself
    stays. Of several nodes with one goal, those with most links go first, and each must still
    gain after the ones before it."""
    up = F.xxhash64("node", "n", "degree") > F.xxhash64("into", "n", "goal")
    moving = wishes.withColumn("up", up)
    stays = moving.where("not up").select(F.col("node").alias("into"))
    before = Window.partitionBy("into").orderBy(F.desc("n"), "node").rowsBetween(Window.unboundedPreceding, -1)
    asked = moving.where("up").join(stays, "into", "left_semi").withColumn("before", F.coalesce(F.sum("degree").over(before), F.lit(0)))
    gains = _product(F.col("n"), F.lit(total), total) > _product(F.col("degree"), F.col("goal") + F.col("before"), 2 * total)
    size = F.col("goal") + F.sum("degree").over(Window.partitionBy("into"))
    return asked.where(gains).select(F.col("node").alias("src"), F.col("into").alias("dst"), size.alias("size"))


def upsert_edges(stored: DataFrame, batch: DataFrame, src_ids: DataFrame, dst_ids: DataFrame) -> DataFrame:
    """New edges of one type, numbered after the copies already stored.

    ``stored`` holds ``(src, dst, dup)``; ``batch`` holds raw ``(src, dst)``. Only
    the stored pairs that the batch touches are read for their highest ``dup``.
    """
    fresh = number_edges(batch, src_ids, dst_ids).groupBy("src", "dst").agg(F.max("dup").alias("copies"))
    known = stored.join(fresh.select("src", "dst"), ["src", "dst"], "left_semi").groupBy("src", "dst").agg(
        F.max("dup").alias("known")
    )
    joined = fresh.join(known, ["src", "dst"], "left").select(
        "src", "dst", F.coalesce("known", F.lit(0)).alias("known"), "copies"
    )
    return joined.select(
        "src",
        "dst",
        F.explode(
            F.sequence((F.col("known") + 1).cast("int"), (F.col("known") + F.col("copies")).cast("int"))
        ).alias("dup"),
    )


