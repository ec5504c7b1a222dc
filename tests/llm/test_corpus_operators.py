"""Operators that compare or combine documents, against brute force and round trips."""

import base64
import gzip
import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weft.llm import mixing
from weft.llm import near_duplicates as near
from weft.llm.decontamination import contamination_report, find_passages
from weft.llm.host_reputation import host_reputation, judge_urls, site_levels
from weft.llm.mixing import mix_report, mixed_texts, permuted
from weft.llm.warc import archive_pages, read_warc, write_warc


def varied(rng, words, edits):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"e{rng.random()}"
    return " ".join(words)


def brute_components(texts, size):
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size, 0) + 1)} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    base = [f"b{i}" for i in range(150)]
    texts = [varied(rng, base, rng.choice([0, 1, 2, 4, 6, 9])) for _ in range(120)]
    texts += [" ".join(base[:12]) + " " + " ".join(f"u{rng.random()}" for _ in range(60)) for _ in range(40)]
    texts += [None, "", "one two", "one two", "ONE two", "a\tb c d e f"]
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(docs).collect()}
    assert got == brute_components([(i, t) for i, t, _ in rows], 5)


def test_large_groups_cut_into_blocks_give_the_same_parts(spark, monkeypatch):
    monkeypatch.setattr(near, "LIST_MEMBERS", 16)
    monkeypatch.setattr(near, "GROUP_WEIGHT", 16)
    rng = random.Random(2)
    base = [f"b{i}" for i in range(120)]
    rows = [(i, varied(rng, base, rng.choice([1, 2, 3, 5, 6]))) for i in range(150)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == brute_components(rows, 5)


def test_near_duplicates_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None), (4, "a b c"), (4, "a b c")], "doc_id bigint, text string")
    got = near.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 4, False), (4, 4, True), (4, 4, True)]
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_an_empty_list_of_ids_needs_no_python_worker(spark, capsys):
    near._no_ids(spark.range(1)).explain()
    assert "ExistingRDD" not in capsys.readouterr().out


def test_passages_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"v{i}" for i in range(40)]
    pick = lambda n: [rng.choice(words) for _ in range(n)]
    items = [pick(n) for n in (25, 14, 10, 9, 5, 3, 1)] + [[], None]
    docs = [pick(60) + (items[i % 7][: 10 + i % 3]) + pick(5) for i in range(40)] + [[], None, items[0] * 3]
    join = lambda w: None if w is None else ", ".join(w).upper()
    table = lambda rows, key: spark.createDataFrame([(i, join(r)) for i, r in enumerate(rows)] + [(None, "v1 v2")], f"{key} bigint, text string")
    got = {r.doc_id: r for r in contamination_report(table(docs, "doc_id"), table(items, "item_id")).where("doc_id is not null").collect()}
    for i, doc in enumerate(docs):
        hit, found, doc = set(), set(), doc or []
        for k, item in enumerate(items):
            for s in range(max(len(item) - 10, 0) + 1 if item else 0):
                window = item[s : s + 10]
                for at in range(len(doc) - len(window) + 1):
                    if doc[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(k))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[i])[1:] == (len(doc), len(hit), len(found), digest, bool(hit))
    spans = find_passages(table([items[0] * 2], "doc_id"), table(items[:1], "item_id")).where("doc_id = 0").first().spans
    assert [tuple(s) for s in spans] == [(0, 50)]
    assert contamination_report(table(docs, "doc_id"), table(items, "item_id").limit(0)).where("contaminated").isEmpty()


def test_mix_meets_targets_and_keeps_texts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 40)
    rng = random.Random(4)
    rows = [(i, "\n".join(f"w{rng.random():.3f} z" for _ in range(rng.randint(0, 120))), rng.choice(["a", "a", "a", "b", "é", None])) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "only one", "tiny")], "doc_id bigint, text string, source string")
    report = mix_report(docs).collect()
    assert sorted(report) == sorted(mix_report(docs).collect())
    total = sum(r.size for r in report)
    by_source = {}
    for r in report:
        assert r.taken <= 2 * r.size and r.target <= 2 * r.source_size
        by_source.setdefault(r.source_size, [r.target, 0])[1] += r.taken
    assert all(abs(taken - target) <= 130 for target, taken in by_source.values())
    assert abs(sum(t for t, _ in by_source.values()) - 1.5 * total) < 1
    texts = {i: t for i, t, _ in rows} | {901: "only one"}
    filled = {}
    for piece in mixed_texts(docs).collect():
        slot = (piece.source_no, piece.slot)
        filled[slot] = filled.get(slot, 0) + piece.words
        assert piece.text.split() == texts[piece.doc_id].split()[piece.first : piece.first + piece.words]
        assert piece.text.strip() in texts[piece.doc_id]
    assert max(filled.values()) == mixing.BLOCK_WORDS
    assert sum(filled.values()) == sum(taken for _, taken in by_source.values())
    assert mix_report(docs.limit(0)).count() == 0


def test_mixed_texts_skip_any_leading_white_space(spark):
    texts = ["\none two three", "\t\r\n\x0b\f one two", "\nsingle", " \tlast word\n", "plain text"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    pieces = mixed_texts(docs).collect()
    assert {p.doc_id for p in pieces} == set(range(len(texts)))
    for piece in pieces:
        assert piece.text.split() == texts[piece.doc_id].split()[piece.first : piece.first + piece.words]


def test_mix_holds_documents_without_an_id_or_with_a_shared_one(spark):
    texts = [f"a{i} b{i} c{i}" + " d" * i for i in range(60)]
    docs = spark.createDataFrame([(None if i % 2 else i % 4, t, "a") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    pieces = mixed_texts(docs).collect()
    assert {w for p in pieces for w in p.text.split()} == {w for t in texts for w in t.split()}
    assert all(len(p.text.split()) == p.words for p in pieces)
    assert sum(p.words for p in pieces) == sum(r.taken for r in mix_report(docs).collect())


def test_targets_follow_the_weights(spark):
    """A made-up corpus whose second source is too small for its share, and whose third has no words."""
    sizes = {"a": 400, "b": 10, "c": 0, "d": 900, None: 300}
    sized = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size bigint")
    weights, wanted, full = dict(zip(sizes, (5, 2, 1, 5, 2))), {}, set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        wanted = {s: 2 * n if s in full else rest * weights[s] / sum(w for t, w in weights.items() if t not in full) for s, n in sizes.items()}
        above = {s for s, t in wanted.items() if t > 2 * sizes[s]}
        if not above:
            break
        full |= above
    assert {r.source: round(r.target, 6) for r in mixing.source_targets(sized).collect()} == {s: round(t, 6) for s, t in wanted.items()}


def test_slots_are_drawn_for_every_shard(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 50)
    monkeypatch.setattr(mixing, "TASK_SLOTS", 20)
    docs = spark.range(400).selectExpr("id as doc_id", "repeat('word ', 100) as text", "if(id % 3 = 0, 'b', 'a') as source")
    documents, pieces = mixing.plan_mix(docs)
    slots = pieces.select("shard", "slot").distinct()
    per_shard = {(r.shard, r.source_no): r["count"] for r in slots.groupBy("shard", "slot.source_no").count().collect()}
    shards = {shard for shard, _ in per_shard}
    assert len(shards) == -(-sum(per_shard.values()) // 50) and len(per_shard) == 2 * len(shards)
    for source, in documents.select("source_no").distinct().collect():
        counts = [per_shard[shard, source] for shard in shards]
        mean = sum(counts) / len(counts)
        assert all(abs(n - mean) < 5 * mean**0.5 for n in counts)
    assert sum(r.taken for r in mix_report(docs).collect()) == pieces.agg({"words": "sum"}).first()[0]


def test_index_permutations():
    for size in (1, 2, 3, 17, 1000):
        for key in (0, 99):
            assert sorted(permuted(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))) == list(range(size))


def test_archives_round_trip_with_records_inside_payloads(spark, tmp):
    # Payloads that themselves look like archives, right and wrong ones.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [None, "", "<p>é</p>", inner * 50, inner + "WARC/1.0\r\nContent-Length: 99999\r\n\r\n", "x" * 30_000, "<p>é</p>", "\r\n\r\n", "WARC/1.", "<p>é</p>"]
    rows = [(i, f"http://h/{i}\r\nX: y" if i % 2 else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    first = {}
    for row in sorted(archive_pages(pages).collect()):
        body = (html[row.page_id] or "").encode()
        kept = first.setdefault(body, row.page_id)
        assert row.payload_bytes == len(body) and row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if kept == row.page_id else ("revisit", kept))
    path = write_warc(pages, f"{tmp}/warc", least_bytes=1_000_000)
    for size in (64, 1000, 1 << 20):
        found = read_warc(spark, path, range_bytes=size).collect()
        assert sorted(bytes(r.payload) for r in found) == sorted((h or "").encode() for h in html)


def test_host_reputation_shrinks_small_hosts(spark):
    rows = [("big.bad.com", i % 10 == 0) for i in range(500)] + [("new.bad.com", True)] + [(f"h{k}.fine.org", True) for k in range(50)]
    table = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, ok boolean")).collect()}
    assert table["big.bad.com"].upper < 0.2
    assert table["big.bad.com"].mean < table["new.bad.com"].mean < 0.5 < table["h1.fine.org"].mean
    pages = [(1, "http://Big.BAD.com/x?y", "### ###"), (2, "https://a.example.net/en/x", "<p>"), (3, "https://example.net/e", None), (4, None, "ok"), (5, "x://net", "ok")]
    pages += [(100 + i, "http://big.bad.com/", "$$$$ spam") for i in range(60)] + [(300 + i, f"http://g{i}.org/", "fine") for i in range(60)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("big.bad.com", "/x", None, "block")
    assert (got[2].rule, got[2].verdict, got[3].rule, got[3].verdict) == ("example.net/en/", "allow", "net/", "block")
    assert (got[4].host, got[4].path, got[5].host, got[5].path, got[5].rule) == ("", "", "net", "", None)


def shrunk(rows, levels):
    """Posterior mean by host, level by level in plain Python; ``rows`` are (host, ok)."""
    groups = lambda depth: {levels[host][:depth] for host, _ in rows}
    parent = {(): (sum(ok for _, ok in rows) + 1) / (len(rows) + 2)}
    for depth in (1, 2, 3):
        n = {g: sum(levels[h][:depth] == g for h, _ in rows) for g in groups(depth)}
        k = {g: sum(ok for h, ok in rows if levels[h][:depth] == g) for g in n}
        prior = {g: parent[g[:-1]] for g in n}
        noise = sum(p * (1 - p) for p in prior.values())
        spread = sum(n[g] * (k[g] / n[g] - prior[g]) ** 2 for g in n) - noise
        weight = sum(n.values()) - len(n)
        strength = min(max(noise / len(n) / (spread / weight) - 1, 1), 1000) if weight and spread > 0 else 1000
        parent = {g: (k[g] + prior[g] * strength) / (n[g] + strength) for g in n}
    return {g[2]: mean for g, mean in parent.items()}


def test_host_reputation_matches_plain_python_at_every_level(spark):
    rng = random.Random(8)
    levels, rows = {}, []
    for suffix, base in (("com", 0.8), ("co.uk", 0.6), ("org", 0.95)):
        for d in range(6):
            good = min(max(base + rng.uniform(-0.4, 0.3), 0), 1)
            for h in range(4):
                host = f"h{h}.d{d}.{suffix}"
                levels[host] = (suffix, f"d{d}.{suffix}", host)
                rows += [(host, rng.random() < good) for _ in range(rng.choice([1, 2, 10, 60]))]
    got = {r.host: r["mean"] for r in host_reputation(spark.createDataFrame(rows, "host string, ok boolean")).collect()}
    assert got == pytest.approx(shrunk(rows, levels))


def test_labelled_outcomes_decide_about_hosts(spark):
    # Made-up labels: one domain is bad throughout, so its host with a single page is, too.
    labelled = [(f"http://s{i % 5}.bad.example/{i}", False) for i in range(200)] + [(f"https://h{i % 40}.fine.example/{i}", True) for i in range(400)]
    labelled += [("http://new.bad.example/", False)]
    pages = [(1, "http://new.bad.example/x", "good text"), (2, "http://h1.fine.example", "$$$$"), (3, "http://unseen.example/", None), (3, "http://unseen.example/", None)]
    outcomes = spark.createDataFrame(labelled, "url string, ok boolean")
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = judge_urls(table, outcomes=outcomes)
    assert sorted((r.page_id, r.verdict) for r in got.collect()) == [(1, "block"), (2, "allow"), (3, "allow"), (3, "allow")]
    assert judge_urls(table.limit(0)).count() == 0
    assert judge_urls(table, outcomes=outcomes.limit(0)).where("verdict = 'allow' and upper is null").count() == 4


def test_registered_domains_follow_suffix_rules(spark):
    rules = ("com", "co.uk", "*.ck", "!www.ck", "a.b.example")
    want = {
        "x.y.com": ("com", "y.com"),
        "x.y.co.uk": ("co.uk", "y.co.uk"),
        "co.uk": ("co.uk", "co.uk"),
        "p.q.r.ck": ("r.ck", "q.r.ck"),
        "p.www.ck": ("ck", "www.ck"),
        "ck": ("ck", "ck"),
        "u:p@m.n.a.b.example:80": ("a.b.example", "n.a.b.example"),
        "10.0.0.1:8080": ("10.0.0.1", "10.0.0.1"),
        "": ("", ""),
    }
    levels = site_levels(F.col("host"), rules)
    got = spark.createDataFrame([(h,) for h in want], "host string").select("host", levels["suffix"], levels["domain"]).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == want


def test_pipeline_stages_keep_clean_documents_and_columns(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf01).toArrow())
        assert docs.columns == columns and 0.7 * before < docs.count() < before, name
        before = docs.count()
    assert contamination_report(docs, spark.read.parquet(f"{sf01}/benchmark.parquet")).where(F.col("contaminated")).isEmpty()


def test_pipeline_tells_documents_with_one_id_apart(spark, tmp):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(6)]
    a, b, c, d, e, leak = texts
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp}/benchmark.parquet")
    rows = [(1, a), (1, b), (1, b), (2, c), (3, c), (3, d), (None, e), (None, e), (None, a), (2, leak), (None, leak)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    once = corpus_pipeline.deduplicate(spark, docs, tmp)
    assert sorted(r.text for r in once.collect()) == sorted(texts)
    clean = corpus_pipeline.decontaminate(spark, docs, tmp)
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t in rows if t != leak)


def test_pipeline_takes_odd_columns_and_keeps_the_same_row_of_copies(spark, tmp):
    spark.createDataFrame([(1, "p q r s")], "item_id bigint, text string").write.parquet(f"{tmp}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp}/labels.parquet")
    schema = "doc_id bigint, text string, source string, key string, doc string, `a b` string, _toxicity string"
    rows = [(1, "a b c", s, "k", "d", "x", "y") for s in ("web", "books", "news")] + [(2, None, None, None, None, None, None), (3, "p q r s", "web", "", "", "", "")]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, schema)
        for stage in (corpus_pipeline.toxicity, corpus_pipeline.deduplicate, corpus_pipeline.decontaminate):
            docs = stage(spark, docs, tmp)
        assert docs.columns == ["doc_id", "text", "source", "key", "doc", "a b", "_toxicity"]
        assert sorted(map(tuple, docs.collect())) == [rows[1], rows[3]]


def test_pipeline_runs_on_empty_tables(spark, tmp):
    tables = {
        "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
        "labels": "doc_id bigint, quality int, toxic int",
        "benchmark": "item_id bigint, text string",
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp}/{name}.parquet")
    assert corpus_pipeline.run(spark, tmp).isEmpty()


def test_many_documents_share_many_items_windows(spark):
    # One window that all items hold, and one common word that is an item of its own.
    shared = " ".join(f"s{i}" for i in range(10))
    items = spark.range(300).select(F.col("id").alias("item_id"), F.when(F.col("id") == 0, "the").otherwise(shared).alias("text"))
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("the x "), 50), F.when(F.col("id") % 2 == 0, shared).otherwise("")).alias("text"))
    found = find_passages(docs, items).groupBy("n_hit", F.size("item_ids").alias("n")).count().collect()
    assert sorted(map(tuple, found)) == [(50, 1, 100), (60, 300, 100)]


def test_many_tasks_read_an_archive(spark, tmp):
    pages = spark.range(500).selectExpr("id as page_id", "'http://h/' as url", "repeat(cast(id as string), 300) as html").coalesce(1)
    found = read_warc(spark, write_warc(pages, f"{tmp}/warc"), range_bytes=5000)
    tasks = found.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == 500 and len(tasks) > 10


def test_compressed_archives_are_refused(spark, tmp):
    with gzip.open(f"{tmp}/a.warc.gz", "wb") as out:
        out.write(b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    with pytest.raises(Exception, match="is compressed"):
        read_warc(spark, tmp).collect()
