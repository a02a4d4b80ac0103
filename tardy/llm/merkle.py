"""Merkle manifest of a table: a digest for every row, one root for all, and what proves a row against the root.

Rows of a group are numbered, and the digits of a row's number say where it stands in the tree. Within a block of rows,
one digit after the other is grouped away: each grouping nests the structs of the one before as children and adds their
digests. In the end a block is one struct, from which its proofs are read. Block digests are the rows of the next
block level, so no task ever holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.llm.running import with_positions
from tardy.llm.storage import saved

#: Binary levels that one digit stands for, and digits of a block: blocks have up to 2 ** (LEVELS * DIGITS) rows.
LEVELS, DIGITS = 4, 3


def digest(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the parts put together."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column | str) -> Column:
    """Digest of a row of text and integer values: each as its number of UTF-8 bytes, a colon and itself, or `-` if null."""
    text = [(F.col(f"`{v}`") if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to: at each step of the proof, the digest of what stands left of it, itself and what stands right."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["left"], below, step["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, from the leaf up."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))


def _paired(nodes: Column) -> Column:
    """Digests of every two neighbours; a last one without a neighbour is digested alone."""
    starts = F.filter(F.transform(nodes, lambda _, i: i), lambda i: i % 2 == 0)
    return F.transform(starts, lambda i: digest(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))))


def _step(nodes: Column, place: Column) -> Column:
    """Proof step of the node at a place: the other node of its pair, if any, on its side."""
    right = place % 2 == 1
    other = lambda at: F.coalesce(F.get(nodes, at), F.lit(""))
    return F.struct(F.when(right, other(place - 1)).otherwise("").alias("left"), F.when(right, "").otherwise(other(place + 1)).alias("right"))


def _grouped_away(rows: DataFrame, digit: int) -> DataFrame:
    """Nest the rows that differ in this digit only, and digest them over as many levels as the tree still has."""
    rest = [f"digit{d}" for d in range(digit + 1, DIGITS)]
    nested = rows.groupBy("group", "block", "levels", *rest).agg(F.array_sort(F.collect_list(F.struct(F.col(f"digit{digit}").alias("place"), "node", "inner"))).alias("children"))
    level, steps = F.transform("children", lambda c: c["node"]), []
    for k in range(LEVELS):
        nested = nested.withColumn(f"level{k}", level)
        used = F.col("levels") > digit * LEVELS + k
        steps.append((used, k))
        level = F.when(used, _paired(F.col(f"level{k}"))).otherwise(F.col(f"level{k}"))
    # All children of a block's node share what lies above them, so each child carries its own steps only.
    none = F.array().cast("array<struct<left:string,right:string>>")
    proof = lambda place: F.concat(*(F.when(used, F.array(_step(F.col(f"level{k}"), F.shiftright(place, k)))).otherwise(none) for used, k in steps))
    children = F.transform("children", lambda c: F.struct(proof(c["place"]).alias("steps"), c["inner"].alias("inner")))
    return nested.select("group", "block", "levels", *rest, F.get(level, F.lit(0)).alias("node"), children.alias("inner"))


def _proofs(rows: DataFrame) -> DataFrame:
    """From (group, position, levels, node, item) to (group, item, root, proof) for each row.

    `levels` is the number of binary levels above the rows of the group, and `node` the digest of a row.
    """
    size = LEVELS * DIGITS
    digits = {f"digit{d}": F.expr(f"cast(shiftright(position, {d * LEVELS}) & {(1 << LEVELS) - 1} as int)") for d in range(DIGITS)}
    blocks = rows.withColumns({"block": F.shiftright("position", size), **digits}).withColumnRenamed("item", "inner")
    blocks = blocks.repartition("group", "block")
    for d in range(DIGITS):
        blocks = _grouped_away(blocks, d)
    blocks = saved(blocks)

    # Read the nested structs from the top: what proves a child comes before what proves its parent.
    paths = F.transform("inner", lambda c: F.struct(c["steps"].alias("proof"), c["inner"].alias("inner")))
    for _ in range(DIGITS - 1):
        paths = F.flatten(F.transform(paths, lambda p: F.transform(p["inner"], lambda c: F.struct(F.concat(c["steps"], p["proof"]).alias("proof"), c["inner"].alias("inner")))))
    found = blocks.select("group", "block", "levels", "node", F.explode(paths).alias("path")).select("group", "block", "levels", "node", "path.proof", F.col("path.inner").alias("item"))
    if blocks.where(F.col("levels") > size).isEmpty():
        return found.select("group", "item", F.col("node").alias("root"), "proof")
    upper = _proofs(blocks.select("group", F.col("block").alias("position"), F.greatest(F.col("levels") - size, F.lit(0)).alias("levels"), "node", F.col("block").alias("item")))
    upper = upper.select(F.col("group").alias("_group"), F.col("item").alias("_block"), "root", F.col("proof").alias("above"))
    joined = found.join(upper, F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block")))
    return joined.select("group", "item", "root", F.concat("proof", "above").alias("proof"))


def _trees(rows: DataFrame, order: list[str]) -> DataFrame:
    """From (group, leaf, item, order columns) to (group, item, root, proof): one tree for each group."""
    placed = saved(with_positions(rows, ["group"], order).select("group", "position", F.col("leaf").alias("node"), "item"))
    heights = placed.groupBy("group").agg(F.max("position").alias("last")).select(F.col("group").alias("_group"), F.when(F.col("last") > 0, F.length(F.bin("last"))).otherwise(0).alias("levels"))
    return _proofs(placed.join(heights, F.col("group").eqNullSafe(F.col("_group"))).drop("_group"))


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add subroot, root and proof to rows that carry their digest in `leaf`.

    The rows of each group, in ascending order of `order` (nulls first, equal ones by their leaf), form a binary tree: while a level has more
    than one node, every two neighbours become the digest of both, and a last one without a neighbour its own. What
    remains is the group's subroot. The subroots, in ascending order of `group` (null first), form a tree in the same way, and give the
    root. `proof` is an array of (left, right), one for each level from the leaf up, each side empty if nothing stands there; `fold` takes a leaf
    through it. A row alone in its group is its subroot. Other columns stay; subroot, root and proof are replaced. Carry few and small ones,
    as they travel through every step. An empty table has no root and no rows.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    item = F.struct(*(F.col(f"`{c}`") for c in kept))
    low = _trees(rows.select(F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("order"), F.col(f"`{leaf}`").alias("leaf"), item.alias("item")), ["order", "leaf"])
    low = saved(low.withColumnRenamed("root", "subroot"))
    tops = low.groupBy("group").agg(F.first("subroot").alias("leaf"))
    high = _trees(tops.select(F.lit(0).alias("group"), F.col("group").alias("order"), "leaf", F.col("group").alias("item")), ["order"])
    high = high.select(F.col("item").alias("_group"), "root", F.col("proof").alias("above"))
    out = low.join(high, F.col("group").eqNullSafe(F.col("_group")))
    return out.select("item.*", "subroot", "root", F.concat("proof", "above").alias("proof"))
