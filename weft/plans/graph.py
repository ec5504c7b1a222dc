"""Social-graph jobs over the stored node tables and edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import graph as G
from weft.session import new_path
from weft.sources.files import read_edge_csv, read_node_csv
from weft.sources.tables import read_table
from weft.streaming.sinks import read_or_none

EDGE_SOURCES = (("Follows", "follows"), ("Sent", "sent"), ("Mentions", "mentions"), ("Contains", "contains"))


def load(spark: SparkSession, root: str) -> G.Graph:
    t = {name: read_table(spark, root, name) for name in ("members", "tweets", "hashtags", "follows", "sent", "mentions", "tweet_tags")}
    return G.build_graph(t["members"], t["tweets"], t["hashtags"], t["follows"], t["sent"], t["mentions"], t["tweet_tags"])


def graph_load_nodes(spark, root):
    """Write one node table per label and return all nodes read back."""
    g = load(spark, root)
    path = new_path(spark, "graph-nodes")
    nodes = G.node_table(g.users, g.tweets, g.hashtags)
    for label in G.NODE_LABELS:
        nodes.where(F.col("label") == label).write.parquet(f"{path}/{label}")
    out = None
    for label in G.NODE_LABELS:
        part = spark.read.parquet(f"{path}/{label}")
        out = part if out is None else out.unionByName(part)
    return out


def graph_load_edges(spark, root):
    """Write one edge table per type and return all edges read back."""
    g = load(spark, root)
    path = new_path(spark, "graph-edges")
    out = None
    for edge_type, attr in EDGE_SOURCES:
        getattr(g, attr).write.parquet(f"{path}/{edge_type}")
        part = spark.read.parquet(f"{path}/{edge_type}").select(F.lit(edge_type).alias("edge_type"), "src", "dst", "dup")
        out = part if out is None else out.unionByName(part)
    return out


# The seven files of a graph and their columns, by position.
NODE_FILES = {"members": ("user_id", "name"), "tweets": ("tweet_id", "text"), "hashtags": ("hashtag_id", "tag")}
EDGE_FILES = {
    "follows": ("follower_id", "followee_id"),
    "sent": ("user_id", "tweet_id"),
    "mentions": ("tweet_id", "user_id"),
    "tweet_tags": ("tweet_id", "hashtag_id"),
}


def graph_csv_load(spark, folder):
    """Build the graph from the CSV files ``folder/members``, ``folder/follows`` and so on, store
    a table for each node label and edge type, and count each node's edges."""
    parts = {name: read_node_csv(spark, f"{folder}/{name}", *columns) for name, columns in NODE_FILES.items()}
    parts |= {name: read_edge_csv(spark, f"{folder}/{name}", *columns) for name, columns in EDGE_FILES.items()}
    g, path = G.build_graph(**parts), new_path(spark, "graph-from-csv")
    for name in G.GRAPH_TABLES:
        getattr(g, name).write.parquet(f"{path}/{name}")
    return G.node_degrees(G.Graph(**{name: spark.read.parquet(f"{path}/{name}") for name in G.GRAPH_TABLES}))


def graph_mentioned_via_tags(spark, root, name: str = "Orlin"):
    return G.mentioned_via_tags(load(spark, root), name)


def graph_shortest_hops(spark, root, name: str = "Maelis", direction: str = "out"):
    return G.shortest_hops(load(spark, root), name, direction)


def graph_max_hops(spark, root, name: str = "Maelis"):
    return G.max_hops(load(spark, root), name)


def graph_reachable_both_ways(spark, root, name: str = "Maelis"):
    return G.reachable_both_ways(load(spark, root), name)


def graph_more_followed_than(spark, root, name: str = "Tobiah"):
    return G.more_followed_than(load(spark, root), name)


def graph_least_followed(spark, root, k: int = 5):
    return G.least_followed(load(spark, root), k)


def graph_top_cosenders(spark, root, k: int = 5):
    return G.top_cosenders(load(spark, root), k)


def graph_tagged_with_prefix(spark, root, tag: str = "flashsale", prefix: str = "we"):
    return G.tagged_with_prefix(load(spark, root), tag, prefix)


def graph_count_matching(spark, root, pattern: str = ".*run.*"):
    return G.count_matching(load(spark, root), pattern)


def graph_most_tagged(spark, root, k: int = 1):
    return G.most_tagged(load(spark, root), k)


GRAPH_TABLES = ("users", "tweets", "hashtags", "follows", "sent", "mentions", "contains")


def write_version(spark: SparkSession, g: G.Graph, base: str | None = None, before: G.Graph | None = None) -> str:
    """Store ``g`` as a new version and return its folder. Only tables that differ from
    ``before`` are written; the others stay in ``base``, the version or the folder of source
    tables that ``before`` was read from."""
    path = new_path(spark, "graph")
    changed = [t for t in GRAPH_TABLES if before is None or getattr(g, t) is not getattr(before, t)]
    for table in changed:
        getattr(g, table).write.parquet(f"{path}/{table}")
    spark.createDataFrame([(base, changed)], "base string, changed array<string>").write.parquet(f"{path}/version")
    return path


def read_version(spark: SparkSession, path: str) -> G.Graph:
    """The graph stored at ``path`` by ``write_version``, or loaded from source tables."""
    version = read_or_none(spark, f"{path}/version")
    if version is None:
        return load(spark, path)
    base, changed = version.first()
    tables = {t: spark.read.parquet(f"{path}/{t}") for t in changed}
    return read_version(spark, base).replace(**tables) if base else G.Graph(**tables)


def graph_set_property(spark, root, old: str = "Tobiah", new: str = "Tobi"):
    """Rename users, store the updated graph as a new version and return its users."""
    g = load(spark, root)
    return read_version(spark, write_version(spark, G.set_property(g, old, new), root, g)).users


def graph_delete_mentioned(spark, root, name: str = "Orlin"):
    """Delete mentioned users, store the updated graph as a new version and return its users."""
    g = load(spark, root)
    return read_version(spark, write_version(spark, G.delete_mentioned(g, name), root, g)).users


def graph_trails(spark, root, hops: int = 3):
    return G.paths.trails(load(spark, root).follows, hops)


def graph_distant_mentions(spark, root, hops: int = 3, tag_longer_than: int = 15):
    return G.distant_mentions(load(spark, root), hops, tag_longer_than)


def graph_follow_components(spark, root):
    return G.follow_components(load(spark, root))


def graph_pagerank(spark, root):
    return G.follow_pagerank(load(spark, root))


def graph_user_activity_summary(spark, root):
    return G.user_activity_summary(load(spark, root))


def graph_tag_popularity(spark, root):
    return G.tag_popularity(load(spark, root))


def graph_tag_cooccurrence(spark, root):
    return G.tag_cooccurrence(load(spark, root))


def graph_follow_triangles(spark, root):
    return G.follow_triangles(load(spark, root))


def graph_mutual_follows(spark, root):
    return G.mutual_follows(load(spark, root))


def graph_mention_reciprocity(spark, root):
    return G.mention_reciprocity(load(spark, root))


def graph_follow_suggestions(spark, root, k: int = 5):
    return G.follow_suggestions(load(spark, root), k)


def graph_communities(spark, root):
    return G.communities(load(spark, root))


def query_session(spark: SparkSession, version: str) -> DataFrame:
    """The eleven graph questions in order on one stored graph. The rename (step 9) and
    the deletion (step 11) change the graph that later steps see.

    Returns ``(step, question, row)`` with each answer row as JSON.
    """
    g, answers = read_version(spark, version), []

    def ask(step, question, df):
        answers.append(df.select(F.lit(step).alias("step"), F.lit(question).alias("question"), F.to_json(F.struct(*df.columns)).alias("row")))

    ask(1, "mentioned_via_tags", G.mentioned_via_tags(g, "Orlin"))
    ask(2, "max_hops", G.max_hops(g, "Maelis"))
    ask(3, "more_followed_than", G.more_followed_than(g, "Tobiah"))
    ask(4, "least_followed", G.least_followed(g, 5))
    ask(5, "top_cosenders", G.top_cosenders(g, 5))
    ask(6, "tagged_with_prefix", G.tagged_with_prefix(g, "flashsale", "we"))
    ask(7, "count_matching", G.count_matching(g, ".*run.*"))
    ask(8, "most_tagged", G.most_tagged(g, 1))
    version = write_version(spark, G.set_property(g, "Tobiah", "Tobi"), version, g)
    g = read_version(spark, version)
    ask(9, "set_property", g.users.where(F.col("name") == "Tobi"))
    ask(10, "distant_mentions", G.distant_mentions(g, 3, 15))
    g = read_version(spark, write_version(spark, G.delete_mentioned(g, "Orlin"), version, g))
    ask(11, "delete_mentioned", g.users.agg(F.count("*").alias("users_left")))
    out = answers[0]
    for part in answers[1:]:
        out = out.unionByName(part)
    return out


def graph_query_session(spark, root):
    """Build the graph once and store it, so the questions read numbered edges
    instead of each rebuilding them from the source tables."""
    return query_session(spark, write_version(spark, load(spark, root)))


# DuckDB SQL stating the same results, for tests (stored tables registered as views by name).
GRAPH_SQL = r"""
WITH users AS (SELECT user_id, name FROM members),
fol AS (SELECT follower_id AS src, followee_id AS dst,
               row_number() OVER (PARTITION BY follower_id, followee_id) AS dup
        FROM follows WHERE follower_id IN (SELECT user_id FROM members) AND followee_id IN (SELECT user_id FROM members)),
snt AS (SELECT user_id AS src, tweet_id AS dst, row_number() OVER (PARTITION BY user_id, tweet_id) AS dup
        FROM sent WHERE user_id IN (SELECT user_id FROM members) AND tweet_id IN (SELECT tweet_id FROM tweets)),
men AS (SELECT tweet_id AS src, user_id AS dst, row_number() OVER (PARTITION BY tweet_id, user_id) AS dup
        FROM mentions WHERE tweet_id IN (SELECT tweet_id FROM tweets) AND user_id IN (SELECT user_id FROM members)),
con AS (SELECT tweet_id AS src, hashtag_id AS dst, row_number() OVER (PARTITION BY tweet_id, hashtag_id) AS dup
        FROM tweet_tags WHERE tweet_id IN (SELECT tweet_id FROM tweets) AND hashtag_id IN (SELECT hashtag_id FROM hashtags))
"""

LOAD_NODES_SQL = """
SELECT 'User' AS label, user_id AS id, name AS prop FROM members
UNION ALL SELECT 'Tweet', tweet_id, text FROM tweets
UNION ALL SELECT 'Hashtag', hashtag_id, tag FROM hashtags
"""
LOAD_EDGES_SQL = GRAPH_SQL + """
SELECT 'Follows' AS edge_type, src, dst, dup FROM fol UNION ALL SELECT 'Sent', src, dst, dup FROM snt
UNION ALL SELECT 'Mentions', src, dst, dup FROM men UNION ALL SELECT 'Contains', src, dst, dup FROM con
"""
MENTIONED_VIA_TAGS_SQL = GRAPH_SQL + """
SELECT DISTINCT u2.name FROM users u1 JOIN snt s ON s.src = u1.user_id JOIN con c1 ON c1.src = s.dst
JOIN con c2 ON c2.dst = c1.dst JOIN men m ON m.src = c2.src JOIN users u2 ON u2.user_id = m.dst
WHERE u1.name = 'Orlin'
"""


def _bfs(direction: str, name: str = "Maelis") -> str:
    src, dst = ("src", "dst") if direction == "out" else ("dst", "src")
    return f"""
bfs_{direction}(seed, node, hops) USING KEY (seed, node) AS (
  SELECT user_id, user_id, 0 FROM users WHERE name = '{name}'
  UNION
  SELECT b.seed, e.{dst}, min(b.hops + 1) FROM bfs_{direction} b JOIN fol e ON e.{src} = b.node
  WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs_{direction} r WHERE r.seed = b.seed AND r.node = e.{dst})
  GROUP BY b.seed, e.{dst}
)"""


SHORTEST_HOPS_SQL = (
    "WITH RECURSIVE " + GRAPH_SQL.strip()[len("WITH "):] + "," + _bfs("out")
    + " SELECT seed, node AS user_id, CAST(hops AS INTEGER) AS hops FROM bfs_out WHERE node <> seed"
)
_BOTH = "WITH RECURSIVE " + GRAPH_SQL.strip()[len("WITH "):] + "," + _bfs("out") + "," + _bfs("in")
REACHABLE_BOTH_WAYS_SQL = _BOTH + """
SELECT o.seed, o.node AS user_id FROM bfs_out o JOIN bfs_in i ON o.seed = i.seed AND o.node = i.node
WHERE o.node <> o.seed
"""
MAX_HOPS_SQL = _BOTH + """
SELECT CAST(max(greatest(o.hops, i.hops)) AS INTEGER) AS hops
FROM bfs_out o JOIN bfs_in i ON o.seed = i.seed AND o.node = i.node
JOIN users u ON u.user_id = o.node
WHERE o.node <> o.seed AND u.name IS NOT NULL AND u.name <> 'Maelis'
"""
MORE_FOLLOWED_THAN_SQL = GRAPH_SQL + """,
counts AS (SELECT dst, count(DISTINCT src) AS n FROM fol GROUP BY dst),
threshold AS (SELECT count(DISTINCT f.src) AS t FROM fol f JOIN users u ON u.user_id = f.dst WHERE u.name = 'Tobiah')
SELECT u.user_id, u.name FROM counts c JOIN users u ON u.user_id = c.dst, threshold
WHERE threshold.t > 0 AND c.n > threshold.t
"""
LEAST_FOLLOWED_SQL = GRAPH_SQL + """
SELECT u.user_id, u.name, CAST(coalesce(c.n, 0) AS BIGINT) AS followers
FROM users u LEFT JOIN (SELECT dst, count(*) AS n FROM fol GROUP BY dst) c ON c.dst = u.user_id
ORDER BY followers, u.name ASC NULLS LAST, u.user_id LIMIT 5
"""
TOP_COSENDERS_SQL = GRAPH_SQL + """,
co AS (SELECT a.src AS u, count(DISTINCT b.src) AS n FROM snt a JOIN snt b ON a.dst = b.dst
       AND NOT (a.src = b.src AND a.dup = b.dup) GROUP BY a.src)
SELECT u.user_id, u.name, co.n AS cosenders FROM co JOIN users u ON u.user_id = co.u
ORDER BY cosenders DESC, u.name ASC NULLS LAST, u.user_id LIMIT 5
"""
TAGGED_WITH_PREFIX_SQL = GRAPH_SQL + """
SELECT t.tweet_id, t.text FROM con c JOIN hashtags h ON h.hashtag_id = c.dst JOIN tweets t ON t.tweet_id = c.src
WHERE h.tag = 'flashsale' AND starts_with(t.text, 'we')
"""
COUNT_MATCHING_SQL = "SELECT count(*) AS n FROM tweets WHERE regexp_full_match(text, '.*run.*')"
MOST_TAGGED_SQL = GRAPH_SQL + """
SELECT t.text, count(*) AS n FROM con c JOIN tweets t ON t.tweet_id = c.src GROUP BY t.text
ORDER BY n DESC, t.text ASC NULLS LAST LIMIT 1
"""
SET_PROPERTY_SQL = "SELECT user_id, CASE WHEN name = 'Tobiah' THEN 'Tobi' ELSE name END AS name FROM members"
TRAILS_SQL = GRAPH_SQL + """
SELECT DISTINCT e1.src AS start_id, e3.dst AS end_id
FROM fol e1 JOIN fol e2 ON e2.src = e1.dst JOIN fol e3 ON e3.src = e2.dst
WHERE NOT (e1.src = e2.src AND e1.dst = e2.dst AND e1.dup = e2.dup)
  AND NOT (e2.src = e3.src AND e2.dst = e3.dst AND e2.dup = e3.dup)
  AND NOT (e1.src = e3.src AND e1.dst = e3.dst AND e1.dup = e3.dup)
"""
DISTANT_MENTIONS_SQL = GRAPH_SQL + """
SELECT DISTINCT a.name, t.text
FROM snt s
JOIN fol e1 ON e1.src = s.src JOIN fol e2 ON e2.src = e1.dst JOIN fol e3 ON e3.src = e2.dst
JOIN users a ON a.user_id = e3.dst
JOIN fol fb ON fb.dst = a.user_id
JOIN men m ON m.dst = fb.src AND m.src = s.dst
JOIN tweets t ON t.tweet_id = s.dst
WHERE NOT (e1.src = e2.src AND e1.dst = e2.dst AND e1.dup = e2.dup)
  AND NOT (e2.src = e3.src AND e2.dst = e3.dst AND e2.dup = e3.dup)
  AND NOT (e1.src = e3.src AND e1.dst = e3.dst AND e1.dup = e3.dup)
  AND EXISTS (SELECT 1 FROM con c JOIN hashtags h ON h.hashtag_id = c.dst
              WHERE c.src = s.dst AND length(h.tag) > 15)
"""
DELETE_MENTIONED_SQL = GRAPH_SQL + """
SELECT user_id, name FROM users WHERE user_id NOT IN (
  SELECT m.dst FROM users u JOIN snt s ON s.src = u.user_id JOIN men m ON m.src = s.dst WHERE u.name = 'Orlin')
"""
TAG_POPULARITY_SQL = GRAPH_SQL + """
SELECT h.tag, count(DISTINCT c.src) AS tweets FROM con c JOIN hashtags h ON h.hashtag_id = c.dst GROUP BY h.tag
"""
USER_ACTIVITY_SUMMARY_SQL = GRAPH_SQL + """
SELECT u.user_id, u.name,
  (SELECT count(DISTINCT src) FROM fol WHERE dst = u.user_id) AS followers,
  (SELECT count(DISTINCT dst) FROM fol WHERE src = u.user_id) AS following,
  (SELECT count(DISTINCT dst) FROM snt WHERE src = u.user_id) AS sent,
  (SELECT count(DISTINCT src) FROM men WHERE dst = u.user_id) AS mentioned_in
FROM users u
"""
MENTION_RECIPROCITY_SQL = GRAPH_SQL + """,
told AS (SELECT DISTINCT s.src AS x, m.dst AS y, s.dst AS t FROM snt s JOIN men m ON m.src = s.dst WHERE s.src <> m.dst)
SELECT least(x, y) AS user_a, greatest(x, y) AS user_b,
       count(*) FILTER (x < y) AS a_to_b, count(*) FILTER (x > y) AS b_to_a FROM told GROUP BY 1, 2
"""
FOLLOW_SUGGESTIONS_SQL = GRAPH_SQL + """,
pairs AS (SELECT DISTINCT src, dst FROM fol WHERE src <> dst),
counts AS (SELECT a.src AS user_id, b.dst AS suggested_id, count(*) AS via FROM pairs a JOIN pairs b ON b.src = a.dst
           WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.src = a.src AND p.dst = b.dst) GROUP BY 1, 2)
SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY via DESC, suggested_id) <= 5
"""
TAG_COOCCURRENCE_SQL = GRAPH_SQL + """
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.src) AS tweets
FROM (SELECT DISTINCT c.src, h.tag FROM con c JOIN hashtags h ON h.hashtag_id = c.dst WHERE h.tag IS NOT NULL) a
JOIN (SELECT DISTINCT c.src, h.tag FROM con c JOIN hashtags h ON h.hashtag_id = c.dst WHERE h.tag IS NOT NULL) b
  ON a.src = b.src AND a.tag < b.tag
GROUP BY 1, 2
"""
FOLLOW_TRIANGLES_SQL = GRAPH_SQL + """,
links AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM fol WHERE src <> dst),
und AS (SELECT u AS a, v AS b FROM links UNION ALL SELECT v, u FROM links),
deg AS (SELECT a AS id, count(*) AS neighbours FROM und GROUP BY a),
tri AS (SELECT n1.a AS id, count(*) AS triangles FROM und n1 JOIN und n2 ON n1.a = n2.a AND n1.b < n2.b
        JOIN links l ON l.u = n1.b AND l.v = n2.b GROUP BY n1.a)
SELECT us.user_id, us.name, coalesce(d.neighbours, 0) AS neighbours, coalesce(t.triangles, 0) AS triangles,
       CASE WHEN d.neighbours >= 2 THEN coalesce(t.triangles, 0) / (d.neighbours * (d.neighbours - 1) / 2) END AS clustering
FROM users us LEFT JOIN deg d ON d.id = us.user_id LEFT JOIN tri t ON t.id = us.user_id
"""
MUTUAL_FOLLOWS_SQL = GRAPH_SQL + """
SELECT DISTINCT a.src AS user_a, a.dst AS user_b FROM fol a JOIN fol b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""
FOLLOW_COMPONENTS_SQL = "WITH RECURSIVE " + GRAPH_SQL.strip()[len("WITH "):] + """,
und AS (SELECT src AS a, dst AS b FROM fol UNION SELECT dst, src FROM fol),
reach(user_id, other) USING KEY (user_id, other) AS (
  SELECT user_id, user_id FROM users
  UNION
  SELECT r.user_id, und.b FROM reach r JOIN und ON und.a = r.other
  WHERE NOT EXISTS (SELECT 1 FROM recurring.reach x WHERE x.user_id = r.user_id AND x.other = und.b)
)
SELECT user_id, min(other) AS component FROM reach GROUP BY user_id
"""
NODE_DEGREES_SQL = f"""
WITH nodes AS ({LOAD_NODES_SQL}), edges AS ({LOAD_EDGES_SQL}),
labels AS (SELECT * FROM (VALUES ('Follows', 'User', 'User'), ('Sent', 'User', 'Tweet'), ('Mentions', 'Tweet', 'User'), ('Contains', 'Tweet', 'Hashtag')) t(edge_type, a, b)),
ends AS (
  SELECT a AS label, src AS id, 1 AS o, 0 AS i FROM edges JOIN labels USING (edge_type)
  UNION ALL SELECT b, dst, 0, 1 FROM edges JOIN labels USING (edge_type)
)
SELECT n.label, n.id, nullif(n.prop, '') AS prop, coalesce(sum(o), 0) AS out_edges, coalesce(sum(i), 0) AS in_edges
FROM nodes n LEFT JOIN ends e ON n.label = e.label AND n.id = e.id GROUP BY n.label, n.id, n.prop
"""
