"""Shards of nearly equal size: ranges of a key between sampled splitters, cut where the running size says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.llm.running import in_ranges, with_totals
from tardy.llm.storage import saved

#: Rows that one range should have, most ranges that the first splitters make, and samples for each range.
RANGE_ROWS, MOST_RANGES, SAMPLES = 5_000, 4_096, 16
#: Most parts that an overfull range is cut into at once.
PARTS = 64


def _places(cuts: list[tuple], place: Column) -> Column:
    """How many splitters are not above a row's place, by a first look at every 64th and a second between two of those."""
    if not cuts:
        return F.lit(0)
    value = lambda c: F.struct(F.lit(c[0]).alias("key"), F.lit(c[1]).alias("row"))
    coarse = F.array(*map(value, cuts[::64]))
    fine = F.array(*(F.array(*map(value, cuts[i : i + 64])) for i in range(0, len(cuts), 64)))
    below = lambda array: F.size(F.filter(array, lambda c: c <= place))
    first = below(coarse)
    return F.when(first == 0, 0).otherwise((first - 1) * 64 + below(F.element_at(fine, F.greatest(first, F.lit(1)))))


def _divide_overfull(ranged: DataFrame, place: Column) -> DataFrame:
    """Cut every range of over 4 * RANGE_ROWS rows at new splitters drawn from its own rows, until there is none.

    A row is drawn half by its size and half by chance, so that ranges of many small rows are cut as well. Each pass
    makes up to PARTS ranges of one, and the splitters stay in a table, so neither passes nor memory limit the rows.
    """
    turn = 0
    while True:
        full = saved(ranged.groupBy("__range").agg(F.count("*").alias("__n"), F.sum("__size").alias("__sum")).where(F.col("__n") > 4 * RANGE_ROWS))
        if full.isEmpty():
            return ranged
        turn += 1
        draws = F.least(F.lit(PARTS), F.ceil(F.col("__n") / RANGE_ROWS)) * SAMPLES
        weight = (F.col("__size") / F.greatest("__sum", F.lit(1)) + 1 / F.col("__n")) / 2
        chance = F.pmod(F.xxhash64(F.lit(turn), "__row"), F.lit(1 << 30)) / (1 << 30)
        drawn = ranged.join(full, "__range").where(chance < draws * weight).groupBy("__range").agg(F.sort_array(F.collect_list(place)).alias("__cuts"))
        cuts = drawn.select("__range", F.filter("__cuts", lambda c, i: i % SAMPLES == SAMPLES - 1).alias("__cuts"))
        part = F.when(F.col("__cuts").isNull(), 0).otherwise(F.size(F.filter("__cuts", lambda c: c <= place)))
        ranged = saved(ranged.join(cuts, "__range", "left").withColumn("__range", F.col("__range") * (2 * PARTS) + part).drop("__cuts"))


def assign_shards(rows: DataFrame, shards: int = 8, key: str = "doc_id", size: str = "size") -> DataFrame:
    """Add shard (0 to shards - 1) and slot (its place in the shard, without gaps from 0).

    Shards hold consecutive ranges of the key, and their sizes differ by no more than the largest row. Rows that share
    a key are put in order by where they were read, so a key with many rows is spread over as many ranges as it fills.
    Null keys come first, and a null size counts as 0. If all sizes are 0, everything is in shard 0.
    """
    rows = saved(rows.drop("shard", "slot").withColumns({"__row": F.monotonically_increasing_id(), "__size": F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0))}))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("__size"), F.lit(0))).first()
    ranges = min(MOST_RANGES, count // RANGE_ROWS + 4 * shards)
    # A row is drawn with a chance in proportion to its size, by a hash, so that a repeated task draws the same rows.
    chance = F.pmod(F.xxhash64("__row"), F.lit(1 << 30)) / (1 << 30)
    known = rows.where(F.col(f"`{key}`").isNotNull() & (chance * max(1, total) < F.col("__size") * ranges * SAMPLES))
    drawn = sorted(tuple(r) for r in known.select(F.col(f"`{key}`"), "__row").collect())
    cuts = [drawn[i] for i in range(SAMPLES, len(drawn), SAMPLES)]
    place = F.struct(F.col(f"`{key}`").alias("key"), F.col("__row").alias("row"))
    ranged = rows.withColumn("__range", F.when(F.col(f"`{key}`").isNull(), -1).otherwise(_places(cuts, place)).cast("long"))
    ranged = _divide_overfull(ranged, place)

    sizes = ranged.groupBy("__range").agg(F.sum("__size").alias("bytes"), F.count("*").alias("rows")).withColumnRenamed("__range", "at")
    totals = with_totals(in_ranges(sizes, "at"), [], ["at"], {"__bytes": F.col("bytes"), "__rows": F.col("rows")})
    starts = totals.select(F.col("at").alias("__range"), (F.col("__bytes") - F.col("bytes")).alias("__bytes"), (F.col("__rows") - F.col("rows")).alias("__rows"))
    inside = Window.partitionBy("__range").orderBy(f"`{key}`", "__row")
    offset = F.col("__bytes") + F.sum("__size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__size")
    placed = ranged.join(starts, "__range").withColumns({"shard": F.least(F.lit(shards - 1), F.floor(offset * shards / F.lit(max(1, total)))).cast("int"), "__number": F.col("__rows") + F.row_number().over(inside) - 1})
    placed = saved(placed)
    first = placed.groupBy("shard").agg(F.min("__number").alias("__first"))
    out = placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("__number") - F.col("__first"))
    return out.drop("__row", "__size", "__bytes", "__rows", "__number", "__first", "__range")


def text_shards(docs: DataFrame, shards: int = 8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard documents so that shards have nearly the same number of bytes; a text's size is its UTF-8 bytes plus 1.

    Returns the id, size, text_crc32 (0 for a null text), law (`bytes`), shard, slot, and grown_shard, which is null:
    with one more shard, ranges are cut anew.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id}`").alias(id), (F.octet_length(whole) + 1).cast("long").alias("size"), F.crc32(whole).alias("text_crc32"))
    return assign_shards(rows, shards, id).select(id, "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, id: str = "doc_id", text: str = "text") -> None:
    """Write documents to one folder a shard, `shard=0` and so on, below `path`, which must not exist yet."""
    sized = docs.withColumn("__bytes_of_text", F.octet_length(F.coalesce(F.col(f"`{text}`"), F.lit(""))) + 1)
    assign_shards(sized, shards, id, "__bytes_of_text").drop("__bytes_of_text").write.partitionBy("shard").parquet(path)
