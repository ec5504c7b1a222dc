import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_json_matches_sql, assert_matches_sql, rows
from weft.operators import graph as G
from weft.operators import paths
from weft.plans import graph as plans
from weft.sources import schemas as S

ORACLES = [
    ("graph_load_nodes", "LOAD_NODES_SQL"),
    ("graph_load_edges", "LOAD_EDGES_SQL"),
    ("graph_mentioned_via_tags", "MENTIONED_VIA_TAGS_SQL"),
    ("graph_shortest_hops", "SHORTEST_HOPS_SQL"),
    ("graph_max_hops", "MAX_HOPS_SQL"),
    ("graph_reachable_both_ways", "REACHABLE_BOTH_WAYS_SQL"),
    ("graph_more_followed_than", "MORE_FOLLOWED_THAN_SQL"),
    ("graph_least_followed", "LEAST_FOLLOWED_SQL"),
    ("graph_top_cosenders", "TOP_COSENDERS_SQL"),
    ("graph_tagged_with_prefix", "TAGGED_WITH_PREFIX_SQL"),
    ("graph_count_matching", "COUNT_MATCHING_SQL"),
    ("graph_most_tagged", "MOST_TAGGED_SQL"),
    ("graph_set_property", "SET_PROPERTY_SQL"),
    ("graph_trails", "TRAILS_SQL"),
    ("graph_distant_mentions", "DISTANT_MENTIONS_SQL"),
    ("graph_delete_mentioned", "DELETE_MENTIONED_SQL"),
    ("graph_follow_components", "FOLLOW_COMPONENTS_SQL"),
    ("graph_user_activity_summary", "USER_ACTIVITY_SUMMARY_SQL"),
    ("graph_tag_popularity", "TAG_POPULARITY_SQL"),
    ("graph_tag_cooccurrence", "TAG_COOCCURRENCE_SQL"),
    ("graph_follow_triangles", "FOLLOW_TRIANGLES_SQL"),
    ("graph_mutual_follows", "MUTUAL_FOLLOWS_SQL"),
    ("graph_mention_reciprocity", "MENTION_RECIPROCITY_SQL"),
    ("graph_follow_suggestions", "FOLLOW_SUGGESTIONS_SQL"),
]


@pytest.mark.parametrize("job,sql", ORACLES)
def test_matches_duckdb_sql(spark, sf01, duck01, job, sql):
    assert_matches_sql(getattr(plans, job)(spark, sf01), duck01, getattr(plans, sql))


def graph(spark, users=None, follows=(), sent=(), mentions=(), tags=(), tweets=None, hashtags=None):
    users = users or [(i, f"u{i}") for i in range(1, 7)]
    tweets = tweets or [(i, f"t{i}") for i in range(1, 7)]
    hashtags = hashtags or [(i, f"h{i}") for i in range(1, 4)]
    return G.build_graph(
        spark.createDataFrame(users, S.MEMBERS),
        spark.createDataFrame(tweets, S.TWEETS),
        spark.createDataFrame(hashtags, S.HASHTAGS),
        spark.createDataFrame(list(follows), S.FOLLOWS),
        spark.createDataFrame(list(sent), S.SENT),
        spark.createDataFrame(list(mentions), S.MENTIONS),
        spark.createDataFrame(list(tags), S.TWEET_TAGS),
    )


def test_two_cycle_has_no_three_edge_trail(spark):
    g = graph(spark, follows=[(1, 2), (2, 1)])
    assert paths.trails(g.follows, 3).count() == 0


def test_three_cycle_trails_return_home(spark):
    g = graph(spark, follows=[(1, 2), (2, 3), (3, 1)])
    assert rows(paths.trails(g.follows, 3)) == [(1, 1), (2, 2), (3, 3)]


def test_parallel_edges_make_distinct_trails(spark):
    g = graph(spark, follows=[(1, 2), (2, 1), (2, 1), (1, 1)])
    got = set(rows(paths.trails(g.follows, 3)))
    want = set()
    edges = [(1, 2, 1), (2, 1, 1), (2, 1, 2), (1, 1, 1)]
    for a in edges:
        for b in edges:
            for c in edges:
                if a[1] == b[0] and b[1] == c[0] and len({a, b, c}) == 3:
                    want.add((a[0], c[1]))
    assert got == want


@pytest.mark.parametrize("hops", [1, 2, 3])
def test_trails_match_brute_force(spark, hops):
    # Many small graphs side by side, with self-loops and parallel edges.
    rng = random.Random(hops)
    edges = []
    for part in range(60):
        nodes = [part * 10 + i for i in range(rng.randint(1, 5))]
        pairs = collections.Counter((rng.choice(nodes), rng.choice(nodes)) for _ in range(rng.randint(1, 8)))
        edges += [(a, b, dup) for (a, b), n in pairs.items() for dup in range(1, n + 1)]
    walks = [[e] for e in edges]
    for _ in range(hops - 1):
        walks = [[*w, e] for w in walks for e in edges if w[-1][1] == e[0] and e not in w]
    want = {(w[0][0], w[-1][1]) for w in walks}
    follows = spark.createDataFrame(edges, "src bigint, dst bigint, dup bigint")
    assert rows(paths.trails(follows, hops)) == sorted(want)
    some = lambda name, keep: spark.createDataFrame([(e[0],) for e in edges if keep(e[0])], f"{name} bigint")
    limited = paths.trails(follows, hops, some("start_id", lambda i: i % 3), some("end_id", lambda i: i % 2))
    froms = {e[0] for e in edges}
    assert rows(limited) == sorted((s, e) for s, e in want if s % 3 and e % 2 and e in froms)
    assert paths.trails(follows.limit(0), hops).count() == 0


def test_unknown_ends_dropped_and_copies_numbered(spark):
    g = graph(spark, follows=[(1, 2), (1, 2), (1, 99), (None, 2), (3, None)])
    assert rows(g.follows) == [(1, 2, 1), (1, 2, 2)]


def test_shortest_hops_and_empty_answers(spark):
    g = graph(spark, follows=[(1, 2), (2, 3)])
    assert rows(G.shortest_hops(g, "u1", "out")) == [(1, 2, 1), (1, 3, 2)]
    assert G.max_hops(g, "u1").first().hops is None
    assert G.more_followed_than(g, "u1").count() == 0


def test_hops_along_a_chain(spark):
    chain = spark.range(1, 41).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = G.paths.breadth_first(chain.union(chain.limit(3)), spark.createDataFrame([(1,), (38,), (38,), (99,)], "seed bigint"))
    want = [(1, n, n - 1) for n in range(1, 42)] + [(38, n, n - 38) for n in range(38, 42)] + [(99, 99, 0)]
    assert rows(found) == sorted(want)


def brute_hops(edges, seed):
    hops, level = {seed: 0}, {seed}
    while level:
        level = {b for a, b in edges if a in level} - set(hops)
        hops |= dict.fromkeys(level, max(hops.values()) + 1)
    return hops


def test_hops_from_many_seeds_share_rows(spark):
    """All 150 users are seeds: three rows a node and level hold what would be 150."""
    rng = random.Random(4)
    edges = sorted({(rng.randrange(150), rng.randrange(150)) for _ in range(400)})
    follows, seeds = spark.createDataFrame(edges, "src bigint, dst bigint"), spark.range(150).toDF("seed")
    want = [(s, n, h) for s in range(150) for n, h in brute_hops(edges, s).items()]
    assert rows(paths.breadth_first(follows, seeds)) == sorted(want)
    sets = paths.reached_sets(follows, paths.seed_words(seeds))
    assert sets.count() == len({(n, s // 64, h) for s, n, h in want}) < len(want) / 4


def test_users_reached_both_ways_from_many_seeds(spark):
    rng = random.Random(6)
    follows = sorted({(rng.randrange(1, 121), rng.randrange(1, 121)) for _ in range(260)})
    g = graph(spark, users=[(u, "seed" if u <= 80 else None if u == 81 else "other") for u in range(1, 121)], follows=follows)
    hops = {s: brute_hops(follows, s) for s in range(1, 121)}
    want = [(s, u) for s in range(1, 81) for u in hops[s] if u != s and s in hops[u]]
    assert rows(G.reachable_both_ways(g, "seed")) == sorted(want)
    assert G.max_hops(g, "seed").first().hops == max(max(hops[s][u], hops[u][s]) for s, u in want if u > 81)


def test_followers_of_a_hub_are_suggested_whom_it_follows(spark):
    """Listing every two-step follow would take 10^10 rows."""
    n = 100_000
    follows = spark.range(1, n + 1).select(F.col("id").alias("src"), F.lit(0).cast("bigint").alias("dst"))
    follows = follows.unionByName(spark.range(n + 1, 2 * n + 1).select(F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst")))
    one_known = spark.createDataFrame([(7, n + 2)], "src bigint, dst bigint")
    g = graph(spark).replace(follows=follows.unionByName(one_known).withColumn("dup", F.lit(1)))
    found = G.follow_suggestions(g, 2).groupBy("suggested_id", "via").count()
    assert rows(found) == [(n + 1, 1, n), (n + 2, 1, n - 1), (n + 3, 1, 1)]


@pytest.mark.parametrize("hubs", [1, 4, 16])
def test_suggestions_match_brute_force(spark, monkeypatch, hubs):
    monkeypatch.setattr(G, "HUBS", hubs)
    rng = random.Random(hubs)
    some = lambda: min(rng.randrange(1, 41), rng.randrange(1, 41))
    follows = {(some(), some()) for _ in range(220)}
    links = {(a, b) for a, b in follows if a != b}
    via = collections.Counter((a, c) for a, b in links for b2, c in links if b == b2 and a != c and (a, c) not in links)
    want = []
    for u in range(1, 41):
        want += sorted(((u, v, n) for (a, v), n in via.items() if a == u), key=lambda r: (-r[2], r[1]))[:3]
    g = graph(spark, users=[(u, "u") for u in range(1, 41)], follows=sorted(follows))
    assert rows(G.follow_suggestions(g, 3)) == sorted(want)


def test_pagerank_without_users(spark):
    nobody = spark.createDataFrame([], "id bigint")
    assert G.paths.pagerank(nobody, spark.createDataFrame([], "src bigint, dst bigint")).collect() == []


def test_node_degrees_count_parallel_edges_and_self_loops(spark):
    g = graph(spark, users=[(1, "a"), (2, "b")], tweets=[(1, "t")], hashtags=[(1, "h")], follows=[(1, 1), (1, 2), (1, 2)], sent=[(2, 1)], tags=[(1, 1)])
    want = [("Hashtag", 1, "h", 0, 1), ("Tweet", 1, "t", 1, 1), ("User", 1, "a", 3, 1), ("User", 2, "b", 1, 2)]
    assert rows(G.node_degrees(g)) == want


def test_cosender_counts_itself_only_through_parallel_edges(spark):
    g = graph(spark, sent=[(1, 1), (1, 1), (2, 2)])
    assert rows(G.cosender_counts(g)) == [(1, 1)]


def brute_cosenders(sent):
    edges = [(u, t, i) for i, (u, t) in enumerate(sent)]
    out = {}
    for a in edges:
        for b in edges:
            if a[1] == b[1] and a[2] != b[2]:
                out.setdefault(a[0], set()).add(b[0])
    return {u: len(v) for u, v in out.items()}


@pytest.mark.parametrize("large", [3, 12, 512])
def test_cosenders_with_hot_tweets_match_brute_force(spark, monkeypatch, large):
    import random

    monkeypatch.setattr(G, "LARGE_TWEET", large)

    rng = random.Random(5)
    users = [(i, f"u{i}") for i in range(1, 31)]
    tweets = [(i, f"t{i}") for i in range(1, 21)]
    sent = [(rng.randint(1, 30), 1) for _ in range(25)] + [(rng.randint(1, 30), 2) for _ in range(15)]
    sent += [(rng.randint(1, 30), rng.randint(3, 20)) for _ in range(60)]
    g = graph(spark, users=users, tweets=tweets, sent=sent)
    want = brute_cosenders(sent)
    assert dict(rows(G.cosender_counts(g))) == want
    best = sorted(want.values(), reverse=True)[:5]
    assert [r.cosenders for r in G.top_cosenders(g, 5).collect()] == best


def test_two_tweets_of_the_same_many_senders_list_no_pairs(spark):
    """Listing them would take 2 * 10^10 pairs."""
    n = 100_000
    users = spark.range(1, n + 1).select(F.col("id").alias("user_id"), F.lit("a").alias("name"))
    twice = users.select(F.col("user_id").alias("src"), F.expr("explode(array(1L, 2L))").alias("dst"), F.lit(1).alias("dup"))
    one_more = spark.createDataFrame([(5, 3, 1), (n + 7, 3, 1)], "src bigint, dst bigint, dup int")
    g = graph(spark).replace(users=users, sent=twice.unionByName(one_more))
    counts = G.cosender_counts(g).groupBy("cosenders").count()
    assert {(r.cosenders, r["count"]) for r in counts.collect()} == {(n - 1, n - 1), (n, 1), (1, 1)}


def test_full_match_of_regular_expression(spark):
    # Made-up tweet texts: 'run' must match the whole text and '.' stops at line breaks.
    texts = [(1, "brunch"), (2, "Run"), (3, "go\nrun"), (4, "sunrun"), (5, None), (6, "running late")]
    g = graph(spark, tweets=texts)
    assert G.count_matching(g, ".*run.*").first().n == 3


def test_delete_leaves_no_dangling_edges(spark, sf01):
    g = plans.load(spark, sf01)
    after = G.delete_mentioned(g, "Orlin")
    ids = after.users.select(F.col("user_id").alias("id"))
    assert after.follows.join(ids, after.follows["src"] == ids["id"], "left_anti").count() == 0
    assert after.follows.join(ids, after.follows["dst"] == ids["id"], "left_anti").count() == 0
    assert after.mentions.join(ids, after.mentions["dst"] == ids["id"], "left_anti").count() == 0
    assert after.tweets.count() == g.tweets.count()


@pytest.mark.parametrize("task_links", [1_000_000, 0])
def test_components_match_union_find(spark, sf01, monkeypatch, task_links):
    monkeypatch.setattr(G.paths, "TASK_LINKS", task_links)  # 0: links are joined up in rounds
    g = plans.load(spark, sf01)
    parent = {r.user_id: r.user_id for r in g.users.collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in g.follows.collect():
        a, b = find(r.src), find(r.dst)
        if a != b:
            parent[max(a, b)] = min(a, b)
    got = dict(rows(plans.graph_follow_components(spark, sf01)))
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    want = {u: min(members) for members in groups.values() for u in members}
    assert got == want


def test_pagerank_solves_the_linear_system(spark, sf01):
    g = plans.load(spark, sf01)
    ids = sorted(r.user_id for r in g.users.collect())
    index = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    edges = {(r.src, r.dst) for r in g.follows.collect() if r.src != r.dst}
    out = np.zeros(n)
    for s, _ in edges:
        out[index[s]] += 1
    m = np.zeros((n, n))
    for s, d in edges:
        m[index[d], index[s]] += 1 / out[index[s]]
    dangling = (out == 0).astype(float)
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    want = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = dict(rows(plans.graph_pagerank(spark, sf01)))
    assert abs(sum(got.values()) - 1) < 1e-8
    assert max(abs(got[u] - want[index[u]]) for u in ids) < 1e-9


def test_pagerank_of_groups_that_follow_their_own_takes_few_jobs(spark):
    """Power iteration alone needs over 100 rounds here, as rank leaves the second group slowly."""
    groups = [range(0, 10), range(10, 40)]
    follows = [(a, b) for group in groups for a in group for b in group if a != b] + [(12, 3)]
    g = graph(spark, users=[(u, "u") for u in range(41)], follows=follows)
    spark.sparkContext.setJobGroup("pagerank", "pagerank")
    got = dict(rows(G.follow_pagerank(g)))
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("pagerank"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    out = collections.Counter(a for a, _ in follows)
    m = np.zeros((41, 41))
    for a, b in follows:
        m[b, a] = 1 / out[a]
    m[:, 40] = 1 / 41
    want = np.linalg.solve(np.eye(41) - 0.85 * m, np.full(41, 0.15 / 41))
    assert max(abs(got[u] - want[u]) for u in range(41)) < 1e-9
    assert jobs < 250


def test_upsert_numbers_after_stored_copies(spark):
    stored = spark.createDataFrame([(1, 2, 1), (1, 2, 2)], "src long, dst long, dup int")
    batch = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (1, 9)], "src long, dst long")
    ids = spark.createDataFrame([(1,), (2,)], "id long")
    assert rows(G.upsert_edges(stored, batch, ids, ids)) == [(1, 2, 3), (1, 2, 4), (2, 1, 1)]


RENAMED = "CASE WHEN name = 'Tobiah' THEN 'Tobi' ELSE name END"
SESSION_SQL = [
    plans.MENTIONED_VIA_TAGS_SQL,
    plans.MAX_HOPS_SQL,
    plans.MORE_FOLLOWED_THAN_SQL,
    plans.LEAST_FOLLOWED_SQL,
    plans.TOP_COSENDERS_SQL,
    plans.TAGGED_WITH_PREFIX_SQL,
    plans.COUNT_MATCHING_SQL,
    plans.MOST_TAGGED_SQL,
    f"SELECT * FROM ({plans.SET_PROPERTY_SQL}) WHERE name = 'Tobi'",
    f"SELECT DISTINCT {RENAMED} AS name, text FROM ({plans.DISTANT_MENTIONS_SQL})",
    f"SELECT count(*) FROM ({plans.DELETE_MENTIONED_SQL})",
]


def test_every_answer_of_the_query_session(spark, sf01, duck01):
    answers = {}
    for r in plans.graph_query_session(spark, sf01).collect():
        answers.setdefault(r.step, []).append(r.row)
    for step, sql in enumerate(SESSION_SQL, 1):
        assert_json_matches_sql(answers.get(step, []), duck01, sql)


def test_a_version_stores_only_changed_tables(spark, sf01):
    first = plans.write_version(spark, plans.load(spark, sf01))
    g = plans.read_version(spark, first)
    second = plans.write_version(spark, G.set_property(g, "Tobiah", "Tobi"), first, g)
    assert spark.read.parquet(f"{second}/version").first().changed == ["users"]
    again = plans.read_version(spark, second)
    assert again.users.where("name = 'Tobiah'").isEmpty()
    assert again.follows.count() == g.follows.count()


def test_communities_find_planted_groups(spark):
    """Three rings of users who follow all of their group, with one follow between groups."""
    groups = [range(1, 9), range(11, 19), range(21, 29)]
    follows = [(a, b) for group in groups for a in group for b in group if a != b] + [(1, 11), (11, 21)]
    g = graph(spark, users=[(u, "u") for group in groups for u in group] + [(99, "alone")], follows=follows)
    found = dict(rows(G.communities(g)))
    assert [len({found[u] for u in group}) for group in groups] == [1, 1, 1]
    assert len(set(found.values())) == 4


def test_merges_tell_the_degree_of_the_grown_community(spark):
    """A ring of 12 communities with one link to each neighbour."""
    links = [(u, (u + step) % 12, 1, 2, 2) for u in range(12) for step in (1, 11)]
    links = spark.createDataFrame(links, "src long, dst long, n long, degree long, goal long")
    merges = rows(G._merges(G._wishes(links, 24), 24))
    joined = collections.Counter(dst for _, dst, _ in merges)
    assert merges and all(size == 2 + 2 * joined[dst] for _, dst, size in merges)


def test_no_merge_improves_communities(spark):
    """Two large groups whose members each follow only two of it, and a long chain."""
    rng = random.Random(3)
    follows = {(u, rng.randrange(start, start + 150)) for start in (0, 150) for u in range(start, start + 150) for _ in range(2)}
    follows = sorted((a, b) for a, b in follows | {(u, u + 1) for u in range(299, 400)} if a != b)
    found = dict(rows(G.communities(graph(spark, users=[(u, "u") for u in range(401)], follows=follows))))
    size = collections.Counter(found[u] for pair in follows for u in pair)
    shared = collections.Counter(frozenset((found[a], found[b])) for a, b in follows)
    for a, b in itertools.combinations(size, 2):
        assert shared[frozenset((a, b))] * 2 * len(follows) <= size[a] * size[b]


def test_tag_cooccurrence_pools_equal_texts_and_skips_nulls(spark):
    hashtags = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, "c")]
    tags = [(1, 1), (1, 2), (1, 3), (1, 4), (2, 3), (2, 2), (2, 2), (3, 5), (4, 1)]
    g = graph(spark, hashtags=hashtags, tags=tags)
    assert rows(G.tag_cooccurrence(g)) == [("a", "b", 2)]


def test_triangles_ignore_direction_repeats_and_self_loops(spark):
    # 1-2-3 is a triangle through both directions and a repeated edge; 3-4 hangs off it;
    # 5 follows only itself; 6 has no links.
    follows = [(1, 2), (2, 1), (2, 3), (2, 3), (3, 1), (3, 4), (5, 5)]
    got = {r.user_id: (r.neighbours, r.triangles, r.clustering) for r in G.follow_triangles(graph(spark, follows=follows)).collect()}
    assert got == {1: (2, 1, 1.0), 2: (2, 1, 1.0), 3: (3, 1, 1 / 3), 4: (1, 0, None), 5: (0, 0, None), 6: (0, 0, None)}


def test_triangles_of_a_hot_hub_match_brute_force(spark):
    import itertools
    import random

    rng = random.Random(5)
    follows = [(1, v) for v in range(2, 60)] + [(rng.randrange(2, 60), rng.randrange(2, 60)) for _ in range(150)]
    users = [(i, f"u{i}") for i in range(1, 60)]
    links = {(min(a, b), max(a, b)) for a, b in follows if a != b}
    adjacent = {i: set() for i, _ in users}
    for a, b in links:
        adjacent[a].add(b)
        adjacent[b].add(a)
    expected = {i: sum((min(p, q), max(p, q)) in links for p, q in itertools.combinations(adjacent[i], 2)) for i, _ in users}
    got = {r.user_id: r.triangles for r in G.follow_triangles(graph(spark, users=users, follows=follows)).collect()}
    assert got == expected


@pytest.mark.parametrize("seed", range(3))
def test_trails_are_decided_for_given_pairs_whatever_is_a_hub(spark, monkeypatch, seed):
    """Made-up graphs with self-loops, parallel edges and two-way follows, against all walks listed."""
    draw = random.Random(seed)
    monkeypatch.setattr(paths, "HUBS", 2)
    edges = [(u, v, dup) for u in range(14) for v in range(14) if draw.random() < 0.09 for dup in range(1, draw.choice((2, 2, 3, 5)))]
    teams = {team: draw.sample(range(14), team % 3 + 1) for team in range(14)}
    after = {u: [e for e in edges if e[0] == u] for u in range(14)}
    walks = {(a[0], c[1]) for a in edges for b in after[a[1]] for c in after[b[1]] if len({a, b, c}) == 3}
    starts = spark.createDataFrame([(team, u) for team, users in teams.items() for u in users], "team bigint, start_id bigint")
    asked = spark.createDataFrame([(team, v, f"{team} {v}") for team in teams for v in range(14)], "team bigint, end_id bigint, note string")
    got = paths.joined_by_trail(spark.createDataFrame(edges, "src bigint, dst bigint, dup int"), starts, asked)
    want = [(team, v, f"{team} {v}") for team, users in teams.items() for v in range(14) if any((u, v) in walks for u in users)]
    assert rows(got) == sorted(want) and 0 < len(want) < 14 * 14
