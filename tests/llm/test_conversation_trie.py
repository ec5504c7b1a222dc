"""The conversation trie against one built from written-out forks. The chats are made up."""

import collections
import hashlib
import re

from pyspark.sql import functions as F

from weft.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def expected(rows, forks):
    turns = collections.defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    members = collections.defaultdict(list)
    for conv in sorted(turns):
        base, head = forks.get(conv, (conv, 0))
        whole = turns.get(base, [])[:head] + turns[conv][head:]
        for depth in range(len(whole) + 1):
            members[tuple(whole[:depth])].append((conv, depth == len(whole)))
    children = collections.Counter(path[:-1] for path in members if path)
    found = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c, last in convs if last)
        parent = members[path[:-1]][0][0] if path else None
        leaves = sum(not children[p] for p in below)
        found.add((convs[0][0], len(path), parent, len(convs), children[path], leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


CHATS = [
    (1, 0, "user", "hello there", "x"),
    (1, 1, "assistant", "hi", "x"),
    (1, 2, "user", "a longer question", None),
    (2, 0, "user", "hello there", None),
    (2, 1, "assistant", "hi", None),
    (3, None, None, None, None),
    (3, 0, "user", "", None),
    (3, 0, "user", "", None),
    (4, 5, "user", "own first", None),
    (4, 6, "user", "own second", None),
    (4, 7, "user", "own third", None),
    (5, 0, "user", "only turn", None),
    (9000, 0, "user", "hello there", None),
    (9000, 1, "assistant", "hi", None),
    (9001, 0, "us", "er hello there", None),
    (None, 0, "user", "no conversation", None),
    (70_000, 0, "user", "long " * 40_000, None),
]


def test_trie_of_plain_conversations(spark):
    turns = spark.createDataFrame(CHATS, SCHEMA)
    got = conversation_trie(turns).collect()
    assert {tuple(r) for r in got} == expected(CHATS, {}) and len(got) == len(expected(CHATS, {}))
    assert conversation_trie(turns.limit(0)).count() == 0


def test_trie_of_forks(spark):
    # 4 continues two turns of 1, 5 has no turn left and no base, 9000 wants more turns than 2 has.
    forks = {4: (1, 2), 5: (6, 1), 9000: (2, 7), 1: (1, 1)}
    turns = spark.createDataFrame(CHATS, SCHEMA)
    pick = lambda k: F.coalesce(*[F.when(F.col("conv_id") == c, F.lit(f[k])) for c, f in forks.items()])
    got = conversation_trie(turns, pick(0), pick(1)).collect()
    assert {tuple(r) for r in got} == expected(CHATS, forks) and len(got) == len(expected(CHATS, forks))
