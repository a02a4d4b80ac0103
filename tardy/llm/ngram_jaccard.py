"""Similarity join of documents on the Jaccard similarity of their word n-grams.

The universe of n-grams is cut into segments by a hash, and two sets that differ in at most H n-grams must agree on
one of H + 1 segments. Documents meet through hashes of whole segments, and in a part of the segments also through
hashes of the segment without one n-gram, which lets that segment absorb one difference. Which documents are linked
is then decided on the n-grams themselves, so the result is exact up to collisions of 48-bit n-gram hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.components import connected_components
from tardy.llm.storage import saved
from tardy.llm.text import NOT_BLANK, hash_ranges, mix, ngram_hashes, ragged, slices, words

#: Text bytes for each bucket of index entries.
BUCKET_BYTES = 16_000_000
#: Size of the table that tells which texts must be compared, 8 MB.
FILTER_BITS = 1 << 26
LOW48 = np.uint64(2**48 - 1)


def allocation(top: int, percent: int) -> tuple[int, int]:
    """Segments for sets of up to `top` n-grams, and how many of them are also indexed without each one n-gram.

    The cheapest choice for a set of `top` n-grams, counting index entries, a surcharge for segments with a single
    n-gram (which unrelated documents share most often), and the n-grams that a set must index one by one if
    chance leaves it with too few filled segments.
    """
    need = 2 * top * (100 - percent) // (100 + percent) + 1
    best = None
    for fill in (0.5, 1, 1.5, 2, 2.25, 2.5, 2.75, 3, 3.5, 4, 5):
        m = max(1, ceil(top / fill))
        load = top / m
        some, lone = 1 - exp(-load), load * exp(-load)
        for share in (0, 0.02, 0.05, 0.1, 0.25, 0.5, 1):
            twice = ceil(share * m)
            spread = sqrt(m * some * (1 - some)) + 0.5
            short = 0.5 - 0.5 * erf((m * some + twice * (some - lone) - need) / spread / sqrt(2))
            cost = m * some + 2 * m * lone + twice * load * some + 2 * top * short
            if best is None or cost < best[0]:
                best = cost, m, twice
    return best[1:]


def shingle_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, and the text of each; a text of fewer words has one of all its words."""
    found = words(texts, NOT_BLANK)
    count = np.diff(found.first)
    grams = ngram_hashes(found.hash, n)
    at = ragged(found.first[:-1], np.maximum(count - n + 1, 0))
    owner = np.repeat(np.arange(len(texts)), np.maximum(count - n + 1, 0))
    hashes = grams[at] & LOW48
    few = np.flatnonzero((count > 0) & (count < n))
    if len(few):
        whole = [ngram_hashes(found.hash[a : a + c], c)[0] & LOW48 for a, c in zip(found.first[few], count[few])]
        hashes, owner = np.concatenate([hashes, np.array(whole, np.uint64)]), np.concatenate([owner, few])
    keys = np.sort((owner.astype(np.uint64) << np.uint64(48)) | hashes)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys & LOW48, (keys >> np.uint64(48)).astype(np.int64)


def set_keys(hashes: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each set and an even 64-bit key that equal sets share; an empty set has key 0."""
    size, key = np.bincount(owner, minlength=count), np.zeros(count, np.uint64)
    np.add.at(key, owner, mix(hashes + np.uint64(1)))
    return size, (np.where(size, mix(key ^ size.astype(np.uint64)), 0).astype(np.uint64) & np.uint64(2**64 - 2)).view(np.int64)


def index_entries(hashes: np.ndarray, owner: np.ndarray, size: np.ndarray, percent: int, plans: list[tuple[int, int]], upper: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index entries (hash, set) of all sets, and per set how many differences beyond the possible ones they absorb.

    Sizes are cut into bands that double, and `plans` has the allocation of each band. A set is indexed by the segments of its own band; with `upper` by those of
    the next band, and only if a set there can still be similar.
    """
    band = np.floor(np.log2(np.maximum(size, 1))).astype(np.int64) + upper
    here = (size * 100 >= percent << band) & (size > 0) if upper else size > 0
    segments, twice = (np.array([p[k] for p in plans])[band] for k in (0, 1))
    # Of all similar sets that the band can hold, the largest one differs most.
    largest = np.minimum(size * 100 // percent, (2 << band) - 1)
    need = np.where(here, (size + largest) * (100 - percent) // (100 + percent) + 1, 0)
    keep = here[owner]
    hashes, owner = hashes[keep], owner[keep]
    base = np.cumsum(np.where(here, segments, 0)) - np.where(here, segments, 0)
    mixed = mix(hashes + np.uint64(7))
    part = ((mixed >> np.uint64(20)) % segments[owner].astype(np.uint64)).astype(np.int64)
    cell = base[owner] + part
    cells = int(np.where(here, segments, 0).sum())
    total, filled = np.zeros(cells, np.uint64), np.bincount(cell, minlength=cells)
    np.add.at(total, cell, mixed)
    set_of = np.repeat(np.arange(len(size)), np.where(here, segments, 0))
    number = np.arange(cells) - base[set_of]
    double = (number < twice[set_of]) & (filled > 1)
    spare = np.bincount(set_of, (filled > 0) + double.astype(int), len(size)).astype(np.int64) - need
    used = np.flatnonzero(filled)
    less = np.flatnonzero(double[cell])
    alone = np.flatnonzero((spare < 0)[owner])
    salt = mix((number + 1).astype(np.uint64) ^ (band[set_of].astype(np.uint64) << np.uint64(40)))
    entry = np.concatenate([mix(total[used] ^ salt[used]), mix((total[cell[less]] - mixed[less]) ^ salt[cell[less]]), mix(mixed[alone] + band[owner[alone]].astype(np.uint64))])
    # The lowest bit tells how many differences a segment absorbs, so that sets know what they lose without a common entry.
    two = np.concatenate([number[used] < twice[set_of[used]], np.ones(len(less), bool), np.zeros(len(alone), bool)])
    return (entry & (LOW48 - np.uint64(1))) | two.astype(np.uint64), np.concatenate([set_of[used], owner[less], owner[alone]]), spare


def _rows(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema)


BUCKETS = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("a", pa.binary()), ("b", pa.binary()), ("c", pa.binary())])
FOUND = pa.schema([("kind", pa.int32()), ("x", pa.int64()), ("y", pa.int64()), ("n", pa.int64())])
DOCUMENT, SHARED, SPARE = range(3)


def _index(buckets: int, n: int, percent: int):
    """Arrow batches of (id, text) to rows that carry, for each bucket, packed index entries, and packed document facts."""
    plans = [allocation(2 << band, percent) for band in range(33)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, owners = [], []
            for rows, texts in slices(batch):
                hashes, owner = shingle_sets(texts, n)
                size, key = set_keys(hashes, owner, len(texts))
                ids = rows.column(0)
                known = np.asarray(ids.is_valid())
                where = int(key[0]) % buckets
                facts = np.stack([np.asarray(ids.fill_null(0)), key, size, known])
                yield _rows(BUCKETS, [where], [DOCUMENT], [facts.tobytes()], [b""], [b""])
                first = np.unique(key, return_index=True)[1]
                new = np.zeros(len(key), bool)
                new[first] = True
                for upper in (False, True):
                    mine = new[owner]
                    entry, who, spare = index_entries(hashes[mine], owner[mine], np.where(new, size, 0), percent, plans, upper)
                    has = np.flatnonzero(np.bincount(who, minlength=len(key)))
                    yield _rows(BUCKETS, [where], [SPARE], [np.stack([key[has] ^ upper, spare[has]]).tobytes()], [b""], [b""])
                    entries.append(entry)
                    owners.append(key[who] ^ upper)
            if not entries:
                continue
            entry, who = np.concatenate(entries), np.concatenate(owners)
            bucket = ((entry >> np.uint64(1)) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((who, bucket)) if len(entry) < 2 else np.argsort(bucket.astype(np.int64) << 32 | (who & 0xFFFFFFFF), kind="stable")
            entry, who, bucket = entry[order], who[order], bucket[order]
            edges = np.searchsorted(bucket, np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(edges)):
                e, w = entry[edges[k] : edges[k + 1]], who[edges[k] : edges[k + 1]]
                run_at = np.flatnonzero(np.concatenate([[True], w[1:] != w[:-1]]))
                length = np.diff(np.append(run_at, len(w))).astype(np.uint32)
                packed = e.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
                yield _rows(BUCKETS, [k], [SHARED], [packed], [w[run_at].tobytes()], [length.tobytes()])

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries that several sets share, from the rows of whole buckets in the order of their buckets."""
    parts: list[tuple[bytes, bytes, bytes]] = []
    last = None

    def flush() -> Iterator[pa.RecordBatch]:
        if not parts:
            return
        packed = np.frombuffer(b"".join(p[0] for p in parts), np.uint8).reshape(-1, 6)
        entry = np.zeros((len(packed), 8), np.uint8)
        entry[:, :6] = packed
        entry = entry.view(np.int64).ravel()
        who = np.repeat(np.frombuffer(b"".join(p[1] for p in parts), np.int64), np.frombuffer(b"".join(p[2] for p in parts), np.uint32))
        parts.clear()
        order = np.argsort(entry)
        entry = entry[order]
        same = np.concatenate([[False], entry[1:] == entry[:-1]])
        keep = same | np.append(same[1:], False)
        entry, who = entry[keep], who[order[keep]]
        order = np.lexsort((who, entry))
        entry, who = entry[order], who[order]
        fresh = np.ones(len(entry), bool)
        fresh[1:] = (entry[1:] != entry[:-1]) | (who[1:] != who[:-1])
        entry, who = entry[fresh], who[fresh]
        same = np.concatenate([[False], entry[1:] == entry[:-1]])
        shared = same | np.append(same[1:], False)
        yield _rows(FOUND, np.full(shared.sum(), SHARED), who[shared], entry[shared], 1 + (entry[shared] & 1))

    for batch in batches:
        for bucket, kind, a, b, c in zip(*(batch.column(k).to_pylist() for k in range(5))):
            if kind == DOCUMENT:
                ids, key, size, known = np.frombuffer(a, np.int64).reshape(4, -1)
                yield _rows(FOUND, np.full(len(ids), DOCUMENT), pa.array(ids, mask=known == 0), key, size)
            elif kind == SPARE:
                key, spare = np.frombuffer(a, np.int64).reshape(2, -1)
                yield _rows(FOUND, np.full(len(key), SPARE), key, np.zeros(len(key), int), spare)
            else:
                if bucket != last:
                    yield from flush()
                last = bucket
                parts.append((a, b, c))
    yield from flush()


def similar_pairs(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what similar sets connect: a spanning forest of the similar pairs.

    With two sides, only pairs across them are compared.
    """
    size = np.array([len(s) for s in sets])
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(hashes, kind="stable")
    posting, ordered = owner[order], hashes[order]
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    length = np.diff(np.append(start, len(ordered)))
    term = np.empty(len(hashes), np.int64)
    term[order] = np.repeat(np.arange(len(start)), length)
    begin = np.cumsum(size) - size
    parent = np.arange(len(sets))
    out = []
    two = side.min() != side.max()
    for d in np.flatnonzero(side == side.min()):
        if (parent == parent[d]).all():
            break
        t = term[begin[d] : begin[d] + size[d]]
        t = t[length[t] > 1]
        if not len(t):
            continue
        both = np.bincount(posting[ragged(start[t], length[t])], minlength=len(sets))
        near = 100 * both >= percent * (size + size[d] - both)
        near &= side != side[d] if two else np.arange(len(sets)) > d
        near &= parent != parent[d]
        for other in np.flatnonzero(near):
            if parent[other] != parent[d]:
                out.append((int(d), int(other)))
                parent[parent == parent[other]] = parent[d]
    return out


def _verify(n: int, percent: int):
    """Rows (work, lo, hi, key, side, text) in the order of their block pairs to links between set keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members = None, {}

        def flush() -> tuple[list[int], list[int]]:
            keys = list(members)
            links = similar_pairs([members[k][0] for k in keys], np.array([members[k][1] for k in keys]), percent) if len(keys) > 1 else []
            return [keys[a] for a, _ in links], [keys[b] for _, b in links]

        for batch in batches:
            for rows, texts in slices(batch):
                hashes, owner = shingle_sets(texts, n)
                size, found = set_keys(hashes, owner, len(texts))
                edges = np.searchsorted(owner, np.arange(len(texts) + 1))
                cluster, lo, hi, key, side = (rows.column(k).to_pylist() for k in range(5))
                for i in range(len(texts)):
                    if (cluster[i], lo[i], hi[i]) != group:
                        a, b = flush()
                        if a:
                            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                        group, members = (cluster[i], lo[i], hi[i]), {}
                    if found[i] == key[i]:
                        members[key[i]] = hashes[edges[i] : edges[i + 1]], side[i]
        a, b = flush()
        if a:
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _candidate_clusters(found: DataFrame) -> DataFrame:
    """(node, component) of sets that may be similar, directly or through others.

    A set differs from a similar one in fewer segments than it has filled. So if enough of its entries are its own,
    it has no similar set, whatever passages it shares with others; only sets that share more than that go on.
    """
    shared = found.where(F.col("kind") == SHARED).select(F.col("x").alias("who"), F.col("y").alias("entry"), F.col("n").alias("absorbed"))
    spare = found.where(F.col("kind") == SPARE).groupBy(F.col("x").alias("who")).agg(F.min("n").alias("spare"))
    unsettled = shared.groupBy("who").agg(F.sum("absorbed").alias("lost")).join(spare, "who").where("lost > spare").select("who")
    left = shared.join(unsettled, "who", "left_semi")
    pairs = left.join(left.groupBy("entry").agg(F.min("who").alias("first")), "entry").where("who != first")
    # A set indexed in two bands has two keys that differ in the lowest bit; both stand for the same set.
    return connected_components(pairs.select(F.expr("first & -2L").alias("x"), F.expr("who & -2L").alias("y")))


def _block_pairs(members: DataFrame, percent: int, block: int) -> DataFrame:
    """Deal the sets of each cluster to the pairs of blocks (lo, hi) in which they are compared.

    A small cluster is one block. A large one is cut by size, so that only equal and neighbouring size bands can hold
    similar sets, and each band into blocks of bounded size.
    """
    large = members.groupBy("component").agg((F.count("*") > block).alias("large"))
    band = F.when(F.col("large"), F.floor(F.log("size") / F.log(F.lit(100 / percent)) + 1e-9)).otherwise(0).cast("int")
    banded = members.join(large, "component").withColumn("band", band)
    sizes = banded.groupBy("component", "band").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    sizes = sizes.groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("blocks"))
    cell = "band * 1000000000L + pmod(xxhash64(key), blocks[band])"
    others = """flatten(transform(filter(array(band - 1, band, band + 1), b -> map_contains_key(blocks, b)),
                b -> transform(sequence(0, blocks[b] - 1), k -> b * 1000000000L + k)))"""
    dealt = banded.join(sizes, "component").withColumn("side", F.expr(cell)).withColumn("other", F.explode(F.expr(others)))
    return dealt.select("component", F.least("side", "other").alias("lo"), F.greatest("side", "other").alias("hi"), "key", "first", "side")


def _perhaps_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Leave out most documents whose id isn't in the one column of `wanted`, so that their texts needn't be moved.

    The ids set bits of a table of fixed size. It never misses one; the fuller it gets, the more others pass as well.
    """
    place = lambda id: F.pmod(F.xxhash64(id), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    set_bits = wanted.select(place(F.col(wanted.columns[0])).alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table.view(np.uint8))

    @F.pandas_udf("boolean")
    def known(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0)

    return docs.where(F.col("id").isNotNull()).where(known(place(F.col("id"))))


def jaccard_components(docs: DataFrame, id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75, block: int = 2048) -> DataFrame:
    """Group documents by links between texts whose sets of word n-grams have a Jaccard similarity of `percent` or more.

    Words are what white space separates, with A-Z lower-cased. A text of fewer than n words has one n-gram of all of
    them; a null or blank text has none and is linked with nothing. Returns one row for each input row: the id,
    n_shingles (size of the set) and component_id (smallest id that links reach, its own included). Ids are
    integers. A row without an id takes the component of its text, or null if no row has an id there. Rows that
    repeat an id count as documents of their own. Other columns are ignored. Clusters of possible partners are
    compared in pairs of blocks of about `block` texts, so that a task's memory doesn't grow with a cluster.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(total / BUCKET_BYTES))
    entries = docs.mapInArrow(_index(buckets, n, percent), "bucket int, kind int, a binary, b binary, c binary")
    found = saved(entries.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_meet, "kind int, x long, y long, n long"))
    facts = found.where(F.col("kind") == DOCUMENT).select(F.col("x").alias("id"), F.col("y").alias("key"), F.col("n").alias("n_shingles"))
    sets = facts.where("n_shingles > 0").groupBy("key").agg(F.min("id").alias("first"), F.max("n_shingles").alias("size"))

    members = saved(sets.join(_candidate_clusters(found), F.col("key") == F.col("node")).drop("node"))
    texts = _perhaps_among(docs, members.select("first"))
    work = _block_pairs(members, percent, block).join(texts, F.col("first") == texts["id"]).select("component", "lo", "hi", "key", "side", "text")
    order = ["component", "lo", "hi"]
    links = work.repartition(buckets, *order).sortWithinPartitions(*order).mapInArrow(_verify(n, percent), "a long, b long")

    joined = connected_components(links).join(sets, F.col("node") == F.col("key"))
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = joined.join(least, "component").select("key", "component_id")
    named = sets.join(linked, "key", "left").select("key", F.coalesce("component_id", "first").alias("component_id"))
    out = facts.join(named, "key", "left")
    return out.select(F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
