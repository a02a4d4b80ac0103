"""Preference pairs for training: the shared start of two conversations once, and what each goes on with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a turn. A text that holds the start of a mark has it broken up, so that it can't pose as a turn.
OPEN, CLOSE = "<|", "<|end|>\n"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.replace(turn["text"], F.lit(OPEN), F.lit("< |")), F.lit(CLOSE))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def _mask(turns: Column, trained: str) -> Column:
    """Character ranges [start, end) of the rendered turns that count in the loss: what the trained role says, with its closing mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("ranges"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(_body(turn))
        more = F.concat(state["ranges"], F.array(F.struct(begin.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.when(turn["role"] == trained, more).otherwise(state["ranges"]).alias("ranges"))

    return F.aggregate(turns, start, step, lambda state: state["ranges"])


def format_preferences(turns: DataFrame, pair: str = "pair_id", trained: str = "assistant") -> DataFrame:
    """Format pairs of a chosen and a rejected conversation.

    `turns` has one row a turn: the pair's id, side (`chosen` or `rejected`), turn, role and text. Returns one row a
    pair: prompt_turns and prompt (the longest run of equal first turns), and for each side its completion (the other
    turns) and completion mask. A completion is empty if its conversation is a start of the other one or missing.
    Repeated rows count once, turns of one number follow by role and text, a null role is `unknown` and a null text
    empty. Rows without a pair id or of another side are left out. A conversation must fit in one row.
    """
    said = turns.select(
        F.col(f"`{pair}`").alias("pair"), "side",
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    ).where("pair is not null and side in ('chosen', 'rejected')")
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("said")))).alias(name)
    both = said.groupBy("pair").agg(side("chosen"), side("rejected"))
    words = lambda name: F.transform(name, lambda t: F.struct(t["role"], t["text"]))
    same = F.transform(F.arrays_zip(words("chosen").alias("a"), words("rejected").alias("b")), lambda z: z["a"].eqNullSafe(z["b"]))
    both = both.withColumn("differs", F.array_position(same, False).cast("int"))
    both = both.withColumn("prompt_turns", F.when(F.col("differs") > 0, F.col("differs") - 1).otherwise(F.size("chosen")))
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name) - F.col("prompt_turns"), F.lit(0)))
    return both.select(
        F.col("pair").alias(pair), "prompt_turns", _rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        *(column for name in ("chosen", "rejected") for column in (_rendered(rest(name)).alias(name), _mask(rest(name), trained).alias(f"{name}_mask"))),
    )
