"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors again and again at the median of a random direction, and vectors close to a split go to both
sides. Vectors are compared within leaves only. Links that several leaves find count once. The first splits are fitted on
a sample; leaves that turn out too full for one label are split again at medians that Spark takes over all their vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.components import connected_components
from tardy.llm.storage import saved

#: Vectors that the splits are fitted on, and the most vectors in one block of a large leaf.
SAMPLE, BLOCK = 20_000, 1_500
#: Bits of a leaf's number below the number of its tree.
LEAF_BITS = 56


def spill_width(cosine: float, length: int) -> float:
    """How far from a split a vector still goes to both sides.

    Two unit vectors with this cosine lie sqrt(2 - 2 * cosine) apart, and a random direction sees about that over
    sqrt(length) of it. So the width covers the same share of linked pairs, and of all vectors, at every length.
    """
    return 0.64 * math.sqrt(max(0.0, 2 - 2 * cosine) / length)


class Tree:
    """Random splits fitted on a sample of unit vectors; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, population: float, leaf: int, spill: float, rng: np.random.Generator):
        self.spill, self.leaves, share = spill, 0, population / max(1, len(sample))
        self.root = self._grow(sample, share, leaf, rng)

    def _grow(self, part: np.ndarray, share: float, leaf: int, rng: np.random.Generator):
        if len(part) * share > leaf and len(part) >= 8:
            direction = rng.normal(size=part.shape[1])
            direction /= np.linalg.norm(direction)
            at = part @ direction
            middle = float(np.median(at))
            left, right = part[at < middle + self.spill], part[at >= middle - self.spill]
            # Vectors that are all close to each other can't be told apart by splits: they stay together.
            if max(len(left), len(right)) < 0.8 * len(part):
                return direction, middle, self._grow(left, share, leaf, rng), self._grow(right, share, leaf, rng)
        self.leaves += 1
        return self.leaves - 1

    def route(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf that some of the vectors reach, with their positions."""
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                yield node, rows
            elif len(rows):
                direction, middle, left, right = node
                at = vectors[rows] @ direction
                todo += [(left, rows[at < middle + self.spill]), (right, rows[at >= middle - self.spill])]


def _unit(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _leaves(forests: dict[int, list[Tree]]):
    """Arrow batches of (key, copies, grouping, vector) of one length to rows with all leaves of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.asarray(pa.compute.list_value_length(batch.column(3)))
            for size in np.unique(length).tolist():
                part = batch.filter(pa.array(length == size))
                vectors = _unit(part.column(3))
                found: list[list[int]] = [[] for _ in range(len(vectors))]
                for number, tree in enumerate(forests.get(size, [])):
                    for leaf, rows in tree.route(vectors):
                        for i in rows.tolist():
                            found[i].append(number << LEAF_BITS | leaf)
                yield part.append_column("leaves", pa.array([sorted(x) or [0] for x in found], pa.list_(pa.int64())))

    return run


def _projections(trees: int, turn: int):
    """Arrow batches of (key, vector) to (key, at): where the vector lies on one random direction for each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.asarray(pa.compute.list_value_length(batch.column(1)))
            for size in np.unique(length).tolist():
                part = batch.filter(pa.array(length == size))
                directions = np.random.default_rng([turn, size]).normal(size=(size, trees))
                at = _unit(part.column(1)) @ (directions / np.linalg.norm(directions, axis=0))
                yield pa.record_batch([part.column(0), pa.array(list(at), pa.list_(pa.float64()))], ["key", "at"])

    return run


def _split_full_leaves(routed: DataFrame, cosine: float, trees: int, leaf: int) -> DataFrame:
    """Split leaves with over 4 * leaf vectors of one label at a median, until none is left that a split helps.

    Vectors that are nearly all close to each other can't be told apart by splits: their leaf stays as it is.
    """
    group, turn = ["leaf", "length", "label"], 0
    while True:
        placed = routed.select("key", "label", F.size("vector").alias("length"), F.explode("leaves").alias("leaf"))
        full = saved(placed.groupBy(*group).agg(F.count("*").alias("n")).where(F.col("n") > 4 * leaf))
        if full.isEmpty():
            return routed
        turn += 1
        inside = placed.join(full, group)
        projected = routed.join(inside.select("key").distinct(), "key", "left_semi").select("key", "vector").mapInArrow(_projections(trees, turn), "key long, at array<double>")
        tree = F.shiftright("leaf", LEAF_BITS).cast("int")
        inside = saved(inside.join(projected, "key").withColumn("at", F.get("at", tree)))
        spill = F.lit(spill_width(cosine, 1)) / F.sqrt("length")
        cuts = inside.groupBy(*group).agg(F.percentile_approx("at", 0.5, 1000).alias("middle"))
        sides = inside.join(cuts, group).withColumns({"left": F.col("at") < F.col("middle") + spill, "right": F.col("at") >= F.col("middle") - spill})
        helped = sides.groupBy(*group).agg(F.greatest(F.count_if("left"), F.count_if("right")).alias("most"), F.first("n").alias("n"), F.first("middle").alias("middle"))
        helped = saved(helped.where("most < 0.8 * n").select(*group, "middle"))
        if helped.isEmpty():
            return routed
        number = lambda side: F.shiftleft(tree.cast("long"), LEAF_BITS).bitwiseOR(F.xxhash64("leaf", F.lit(side)).bitwiseAND(F.lit((1 << LEAF_BITS) - 1)))
        low, high = F.col("at") < F.col("middle") + spill, F.col("at") >= F.col("middle") - spill
        halves = F.array_compact(F.array(F.when(low, number(0)), F.when(high, number(1))))
        moved = inside.join(helped, group).groupBy("key").agg(F.collect_list("leaf").alias("old"), F.flatten(F.collect_list(halves)).alias("new"))
        leaves = F.when(F.col("old").isNull(), F.col("leaves")).otherwise(F.array_sort(F.concat(F.array_except("leaves", "old"), "new")))
        routed = saved(routed.join(moved, "key", "left").withColumn("leaves", leaves).drop("old", "new"))


def place_in_leaves(distinct: DataFrame, cosine: float, trees: int, leaf: int) -> DataFrame:
    """Add `leaves` to rows of (key, copies, label, vector): the leaves that the vector reaches, one or more in each tree.

    Keys are unique and vectors finite and not zero. A leaf holds at most 4 * leaf vectors of a label, unless they are
    nearly all close to each other. At every split about a fifth of the vectors goes to both sides.
    """
    rng = np.random.default_rng(7)
    forests = {}
    sizes = distinct.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).collect()
    total, labels = sum(r.n for r in sizes), max(1, distinct.select("label").distinct().count())
    drawn = distinct.where(F.expr(f"pmod(xxhash64(key), 1000000) < {int(1_000_000 * min(1, SAMPLE / max(1, total)))}")).orderBy("key").select("vector").toArrow()["vector"].combine_chunks()
    for length, n in sizes:
        sample = drawn.filter(pa.compute.equal(pa.compute.list_value_length(drawn), length))
        forests[length] = [Tree(_unit(sample), n / labels, leaf, spill_width(cosine, length), rng) for _ in range(trees)] if len(sample) else []

    named = distinct.select("key", "copies", "label", "vector")
    kind = dict(named.dtypes)["label"]
    routed = saved(named.mapInArrow(_leaves(forests), f"key long, copies long, label {kind}, vector array<double>, leaves array<long>"))
    return _split_full_leaves(routed, cosine, trees, leaf)


def _compare(cosine: float):
    """Rows of leaf blocks, in the order of their block pairs, to links (a, b) and to counts (a, null, n) of links."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])

    def links(group: tuple, table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        leaf, lo, hi = group[0], group[3], group[4]
        key, copies, side = (table[c].to_numpy() for c in ("key", "copies", "side"))
        vectors = _unit(table["vector"].combine_chunks())
        leaves = table["leaves"].to_pylist()
        wide = np.full((len(key), max(map(len, leaves))), -1, np.int64)
        for i, x in enumerate(leaves):
            x = [y for y in x if y < leaf]
            wide[i, : len(x)] = x
        left, right = np.flatnonzero(side == lo), np.flatnonzero(side == hi)
        near = vectors[left] @ vectors[right].T >= cosine
        if lo == hi:
            np.fill_diagonal(near, False)
        count = np.zeros(len(key), np.int64)
        for i in range(len(left)):
            to = right[near[i]]
            if len(to):
                mine = wide[left[i]]
                mine = mine[mine >= 0]
                # A pair that met in an earlier leaf was counted there.
                fresh = to[~np.isin(wide[to], mine).any(1)] if len(mine) else to
                count[left[i]] += copies[fresh].sum()
                if lo != hi:
                    count[fresh] += copies[left[i]]
        # Connect what the links connect with as few links as that takes.
        a, b = [], []
        rest, other = np.ones(len(left), bool), np.ones(len(right), bool)
        for start in range(len(left)):
            if not rest[start]:
                continue
            rest[start] = False
            rows = np.array([start])
            while len(rows):
                to = near[rows].any(0) & other
                other &= ~to
                rows = np.flatnonzero(near[:, to].any(1) & rest)
                rest[rows] = False
                b += [*key[right[to]], *key[left[rows]]]
            a += [key[left[start]]] * (len(b) - len(a))
        some = np.flatnonzero(count)
        yield pa.record_batch([pa.array([*a, *key[some]], pa.int64()), pa.array([*b, *[None] * len(some)], pa.int64()), pa.array([*[0] * len(a), *count[some]], pa.int64())], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_pylist() for k in range(5)]
            names = list(zip(*columns))
            cuts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
            for x, y in zip(cuts, cuts[1:]):
                if names[x] != group and parts:
                    yield from links(group, pa.Table.from_batches(parts))
                    parts = []
                group = names[x]
                parts.append(batch.slice(x, y - x))
        if parts:
            yield from links(group, pa.Table.from_batches(parts))

    return run


def near_duplicate_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93, trees: int = 6, leaf: int = 2_000) -> DataFrame:
    """Link vectors of one label with a cosine of `cosine` or more, as far as one of the trees brings them together.

    Returns one row for each input row: the id, n_links (other vectors linked directly), component_id (smallest id
    that links reach, its own included) and kept (whether it is that one). Cosines are taken in double precision,
    and no pair below the limit is linked. A vector that is null, zero, or holds null or non-finite components,
    and one without a label, is linked with nothing; so are vectors of different lengths. Copies are compared once. The
    first splits are fitted on a sample of about SAMPLE vectors; all vectors are routed through them and compared.
    """
    rows = vectors.select(F.col(f"`{id}`").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = saved(rows.withColumn("key", F.when(sound, F.xxhash64("label", "vector"))))
    distinct = saved(rows.where("key is not null").groupBy("key").agg(F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")))

    routed = place_in_leaves(distinct, cosine, trees, leaf)
    placed = routed.select("*", F.explode("leaves").alias("leaf")).withColumn("length", F.size("vector"))
    group = ["leaf", "length", "label"]
    blocks = placed.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sided = placed.join(blocks, group).withColumn("side", F.expr("cast(pmod(xxhash64(key), blocks) as int)")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    work = sided.select(*group, F.least("side", "other").alias("lo"), F.greatest("side", "other").alias("hi"), "key", "copies", "side", "vector", "leaves")
    order = [*group, "lo", "hi"]
    found = saved(work.repartition(*order).sortWithinPartitions(*order).mapInArrow(_compare(cosine), "a long, b long, n long"))

    counts = found.where("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("others"))
    reach = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "key")
    groups = distinct.select("key", "copies").join(counts, "key", "left").join(reach, "key", "left")
    groups = groups.select("key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "key").alias("component"))
    joined = rows.select("id", "key").join(groups, "key", "left")
    least = joined.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    out = joined.join(least, "component", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
