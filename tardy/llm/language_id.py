"""Language identification by word frequencies, with a backoff to ever shorter character n-grams for unseen words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.storage import saved

#: Longest character n-gram, log frequency of what a language lacks, and distinct words that a task remembers.
LONGEST, MISSING, REMEMBERED = 5, log(1e-7), 1_000_000
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """For each known word and each known n-gram, its log frequency in every language."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of (lang, text) to counts of (lang, kind, item)."""
    for batch in batches:
        by: dict[str, Counter] = {}
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            by.setdefault(lang, Counter()).update(_words(text))
        for lang, counts in by.items():
            grams: Counter = Counter()
            for word, count in counts.items():
                for n in range(1, LONGEST + 1):
                    for gram in _grams(word, n):
                        grams[gram] += count
            for kind, c in enumerate((counts, grams)):
                yield pa.record_batch([pa.array([lang] * len(c)), pa.array([kind] * len(c), pa.int32()), pa.array(list(c)), pa.array(list(c.values()), pa.int64())], ["lang", "kind", "item", "n"])


def train(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 2000, most: int = 50_000) -> LanguageModel:
    """Learn a model from labelled documents.

    The model is fitted on a sample of about `per_language` documents of each language, chosen by a hash of their ids,
    and keeps the `most` frequent words and as many n-grams. Rows without a text or a language teach nothing.
    """
    known = docs.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"), F.col(f"`{id}`").alias("id")).where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg((1_000_000 * per_language / F.count("*")).alias("share"))
    sample = known.join(F.broadcast(sizes), "lang").where(F.expr("pmod(xxhash64(id), 1000000) < share")).select("lang", "text")
    counts = saved(sample.mapInArrow(_count, "lang string, kind int, item string, n long").groupBy("kind", "item", "lang").agg(F.sum("n").alias("n")))
    items = counts.groupBy("kind", "item").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    top = [items.where(F.col("kind") == k).orderBy(F.desc("total"), "item").limit(most).collect() for k in (0, 1)]
    languages = sorted({x for rows in top for r in rows for x in r["by"]})
    tables = []
    for rows in top:
        lengths = {0} if rows is top[0] else range(1, LONGEST + 1)
        total = {(x, n): sum(r["by"].get(x, 0) for r in rows if not n or len(r["item"]) == n) for x in languages for n in lengths}
        tables.append({r["item"]: tuple(max(MISSING, log(c / total[x, len(r["item"]) if n else 0])) if (c := r["by"].get(x)) else MISSING for x in languages) for n in [max(lengths)] for r in rows})
    return LanguageModel(languages, *tables)


def score_word(model: LanguageModel, word: str) -> tuple[float, ...] | None:
    """Log frequency of a word in every language; None if nothing of it is known.

    A word that the model lacks gets the mean of its n-grams, of the greatest length of which it knows any.
    """
    if word in model.words:
        return model.words[word]
    for n in range(min(LONGEST, len(word) + 2), 0, -1):
        found = [g for g in map(model.grams.get, _grams(word, n)) if g]
        if found:
            return tuple(sum(x) / len(found) for x in zip(*found))
    return None


def knows(model: LanguageModel, word: str) -> bool:
    """Whether the model has the word or any n-gram of it; the space around words tells nothing."""
    return word in model.words or any(g in model.grams for n in range(1, LONGEST + 1) for g in _grams(word, n) if g != " ")


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", guess: bool = True) -> DataFrame:
    """Add lang_pred and score (0 to 1, the share of the predicted language in the likelihood of all).

    The whole text counts. A null text and a text without a letter are `und` with score 0. A text of which the model
    knows nothing gets a language all the same, or without `guess` is `und` with score 0, too. Columns named lang_pred and score are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    place = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[str, int] = {}
        table = np.zeros((1, len(model.languages)))
        for batch in batches:
            if len(index) > REMEMBERED:
                index, table = {}, table[:1]
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                names, scores, used, new = [], [], [], []
                for value in rows.column(place).to_pylist():
                    found = _words(value or "")
                    for word in set(found).difference(index):
                        # Place 0 is for signs that count as word characters and aren't letters, and for words that tell nothing.
                        index[word] = len(table) + len(new) if any(map(str.isalpha, word)) and (guess or knows(model, word)) else 0
                        if index[word]:
                            new.append(score_word(model, word) or (0.0,) * len(model.languages))
                    used.append(np.fromiter(map(index.__getitem__, found), np.int64, len(found)))
                if new:
                    table = np.concatenate([table, new])
                for places in used:
                    places = places[places > 0]
                    if not len(places) or not model.languages:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    sums = table[places].sum(0)
                    best = int(sums.argmax())
                    names.append(model.languages[best])
                    scores.append(float(1 / np.exp(np.maximum(sums - sums[best], -700)).sum()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*rows.schema.names, "lang_pred", "score"])

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)
    return kept.mapInArrow(run, f"{types}lang_pred string, score double")
