"""Prefix trie of conversations, with totals over every subtree.

Conversations that begin with the same turns share the nodes of those turns. Totals over subtrees come from a parallel
tree contraction: each round first rakes all leaves into their parents, then takes nodes with a single child out of the
chains that they form. Chains halve with every round, so even a conversation of millions of turns takes few rounds.
Nodes taken out of chains get their totals afterwards, last ones first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.running import in_ranges, with_totals
from tardy.llm.storage import saved

#: Neighbouring conversation ids that are joined to one text before they are hashed.
ID_BLOCK = 4096


def subtree_totals(tree: DataFrame, weights: list[str]) -> DataFrame:
    """(node, weights) with each weight summed over the subtree of the node, itself included.

    `tree` has a row for each node: node and parent (long; null for a root), depth, and the weights. A node may have any
    number of children, and paths may be of any length.
    """
    sums = lambda *more: [F.sum(w).alias(f"_{w}") for w in weights] + list(more)
    raised = {w: F.col(w) + F.coalesce(f"_{w}", F.lit(0)) for w in weights}
    # Of neighbours in a chain, the one of lower rank goes. By powers of two in the depth, every other node of a chain does.
    rank = F.struct(F.length(F.regexp_extract(F.bin("depth"), "0*$", 0)).alias("zeros"), F.xxhash64("depth").alias("mixed"), "node")
    now = saved(tree.select("node", "parent", "depth", *weights))
    done, taken = [], []
    while not now.isEmpty():
        children = now.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
        counted = saved(now.join(children, "node", "left").fillna(0, ["children"]))
        leaves = counted.where("children = 0")
        done.append(leaves.select("node", *weights))
        raked = leaves.groupBy(F.col("parent").alias("node")).agg(*sums(F.count("*").alias("raked")))
        inner = counted.where("children > 0").join(raked, "node", "left").withColumns({**raised, "children": F.col("children") - F.coalesce("raked", F.lit(0))})
        inner = saved(inner.select("node", "parent", "depth", "children", *weights))

        single = inner.where("children = 1 and parent is not null").select("node", "parent", rank.alias("rank"), *weights)
        upper = single.select(F.col("node").alias("parent"), F.col("rank").alias("above"))
        stays = single.join(upper, "parent").select(F.greatest("rank", "above")["node"].alias("node")).distinct()
        gone = saved(single.join(stays, "node", "left_anti").select("node", "parent", *weights))
        links = gone.select(F.col("node").alias("parent"), F.col("parent").alias("onto"))
        moved = inner.join(gone.select("node"), "node", "left_anti").join(links, "parent", "left")
        held = moved.where("onto is not null").select(F.col("parent").alias("node"), F.col("node").alias("child"))
        taken.append(saved(gone.drop("parent").join(held, "node")))
        merged = gone.groupBy(F.col("parent").alias("node")).agg(*sums())
        now = saved(moved.withColumn("parent", F.coalesce("onto", "parent")).join(merged, "node", "left").withColumns(raised).select("node", "parent", "depth", *weights))

    # What was taken out in a round hangs on nodes that were finished in later ones.
    known = [now.select("node", *weights)]
    for leaves, removed in zip(reversed(done), reversed(taken)):
        if not removed.isEmpty():
            below = reduce(DataFrame.union, known).select(F.col("node").alias("child"), *(F.col(w).alias(f"_{w}") for w in weights))
            known.append(saved(removed.join(below, "child").withColumns(raised).select("node", *weights)))
        known.append(leaves)
    return reduce(DataFrame.union, known)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from (node, conv_id): a digest of the ids in ascending order, joined by commas.

    Ids are first joined in blocks; a task then streams the blocks of its nodes through the hash, one after the other.
    """
    import hashlib

    import pyarrow as pa

    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    blocks = ends.groupBy("node", block).agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def run(batches):
        node, digest = None, None
        for batch in batches:
            out = []
            for n, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if n == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    out.append((node, digest.hexdigest()))
                node, digest = n, hashlib.sha256(ids.encode())
            if out:
                yield pa.record_batch([pa.array([n for n, _ in out], pa.int64()), pa.array([d for _, d in out])], ["node", "ends_sha256"])
        if digest:
            yield pa.record_batch([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(run, "node long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    `turns` has conv_id (long), turn, role and text. Turns are put in order by turn, nulls first, then by role and text; null roles
    and texts count as empty. `conversations` may name conversations (conv_id) that have no turns: they belong to the root only.
    Rows without a conv_id and other columns are ignored. Repeated rows are turns of their own. Without any conversation
    there is no node.

    Returns conv_id (smallest conversation that begins so; with depth it names the node), depth (number of turns),
    parent_conv_id (null for the root), n_convs (conversations that begin so), n_children, n_leaves (childless nodes in the
    subtree), saved_tokens (code points that need not be stored or computed again, as conversations share them, over
    the subtree) and ends_sha256 (digest of the ids of the conversations that end here, ascending and joined by commas).
    """
    empty = F.lit("")
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")).where("conv_id is not null")
    order = ["turn", "role", "text"]
    ranged = in_ranges(turns, "conv_id", *order)
    numbered = with_totals(ranged, ["conv_id"], order, {"depth": F.lit(1)})
    # A sequence of turns is known by the sums of two hashes that cover the place of each turn.
    wide = lambda *c: F.xxhash64(*c).cast("decimal(20,0)")
    hashed = saved(numbered.select("conv_id", "depth", F.length("text").cast("long").alias("length"), wide("depth", "role", "text").alias("h1"), wide("text", "depth", "role").alias("h2"), "__range", "__row"))
    prefixes = saved(with_totals(hashed, ["conv_id"], ["depth"], {"s1": F.col("h1"), "s2": F.col("h2")}).drop("__range", "__row"))

    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    everyone = everyone.distinct()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(0).cast("long").alias("node"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("length"), *(F.lit(0).cast("decimal(30,0)").alias(c) for c in ("s1", "s2", "u1", "u2")))

    kinds = prefixes.groupBy("depth", "s1", "s2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("length"), F.max("h1").alias("h1"), F.max("h2").alias("h2"))
    up = [(F.col(f"s{i}") - F.col(f"h{i}")).cast("decimal(30,0)").alias(f"u{i}") for i in (1, 2)]
    key = [F.col(c).cast("decimal(30,0)").alias(c) for c in ("s1", "s2")]
    named = kinds.select((F.monotonically_increasing_id() + 1).alias("node"), "depth", "conv_id", "n_convs", "length", *key, *up)
    nodes = saved(named.union(root))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("s1").alias("u1"), F.col("s2").alias("u2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.where("depth > 0").join(above, ["depth", "u1", "u2"]).select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "length")
    nothing = F.lit(None).cast("long")
    tree = saved(tree.union(nodes.where("depth = 0").select("node", nothing, "depth", "conv_id", nothing, "n_convs", "length")))

    children = tree.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = saved(tree.join(children, "node", "left").fillna(0, ["n_children"]))
    weighted = tree.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("length")})
    totals = subtree_totals(weighted, ["n_leaves", "saved_tokens"])

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "s1", "s2")).alias("last")).select("conv_id", "last.*")
    last = last.select("conv_id", "depth", *key).join(nodes.select("node", "depth", "s1", "s2"), ["depth", "s1", "s2"]).select("node", "conv_id")
    ends = last.union(everyone.join(prefixes.select("conv_id"), "conv_id", "left_anti").select(F.lit(0).cast("long"), "conv_id"))
    out = tree.join(totals, "node").join(_end_digests(ends), "node", "left")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(empty, 256)).alias("ends_sha256"))
