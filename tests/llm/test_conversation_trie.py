import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tardy.llm.conversation_trie import conversation_trie, subtree_totals
from tardy.llm.running import with_positions


def expected(turns, conversations=()):
    """The trie by plain recursion over all beginnings."""
    talks = {c: [] for c in conversations if c is not None}
    for c, turn, role, text in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            talks.setdefault(c, []).append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for c, t in talks.items():
        for d in range(len(t) + 1):
            members[tuple(t[:d])].append(c)
            if d:
                children[tuple(t[: d - 1])].add(tuple(t[:d]))
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = sum(x for x, _ in below) or 1, own + sum(x for _, x in below)
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(c for c in members[node] if len(talks[c]) == len(node)))).encode()).hexdigest()
    up = lambda node: min(members[node[:-1]]) if node else None
    return sorted((min(m), len(n), up(n), len(m), len(children[n]), *totals[n], digest(n)) for n, m in members.items())


def check(spark, turns, conversations=()):
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumns({"node": F.lit("x"), "depth": F.lit(1)}).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, conversation_trie(df, ids).collect())) == expected(turns, conversations)


def test_trie_of_conversations_with_shared_beginnings(spark):
    rng = random.Random(1)
    turns = [(c, t, rng.choice(["user", None, "assistant"]) if t > 2 else "user", rng.choice(["é😀", "ab", None])) for c in range(300) for t in range(rng.randint(0, 9))]
    check(spark, turns, range(302))


def test_odd_turns(spark):
    # Turns made up for the test: repeated rows, missing and repeated places, negative ids, a conversation without an id.
    turns = [(1, None, "user", "b"), (1, 2, None, "a"), (1, 2, None, "a"), (1, 2, "", ""), (-5, 0, "user", "b"), (None, 0, "user", "b"), (7, 3, "user", "b" * 50_000), (9, 1, "userb", ""), (8, 1, "user", "b")]
    check(spark, turns, [1, 4, None])
    check(spark, [], [])


def test_a_long_conversation_and_many_copies(spark):
    talk = [(t, "user", str(t % 7)) for t in range(700)]
    turns = [(1, *t) for t in talk] + [(2, *t) for t in talk[:650]] + [(c, *t) for c in range(10, 9000) for t in talk[:1]]
    check(spark, turns)


def test_subtree_totals_of_chains_stars_and_forests(spark):
    rng = random.Random(2)
    parents = [None, *range(0, 900), *(rng.randrange(900) for _ in range(300)), *[5] * 300, None]
    depth, total = [], [1] * len(parents)
    for p in parents:
        depth.append(0 if p is None else depth[p] + 1)
    for node in range(len(parents) - 1, -1, -1):
        if parents[node] is not None:
            total[parents[node]] += total[node]
    tree = spark.createDataFrame([(i, p, d, 1) for i, (p, d) in enumerate(zip(parents, depth))], "node long, parent long, depth long, size long")
    assert {r.node: r["size"] for r in subtree_totals(tree, ["size"]).collect()} == dict(enumerate(total))


def test_positions_in_groups_that_span_ranges(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b", "b", "b"]), rng.choice([None, rng.randint(0, 40)])) for _ in range(3000)]
    got = with_positions(spark.createDataFrame(rows, "g string, v long").repartition(7), ["g"], ["v"]).collect()
    for g in (None, "a", "b"):
        mine = sorted((r.position, r.v) for r in got if r.g == g)
        assert mine == list(enumerate(sorted((v for x, v in rows if x == g), key=lambda v: (v is not None, v or 0))))
