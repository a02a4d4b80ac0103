"""Quality classifier: a generalised additive model with pairwise interactions over measures of a text.

Each measure, and each chosen pair of measures, has a lookup table over bins. Training visits the tables in turn and
adds the leaves of a shallow tree fitted to what the others leave unexplained; a score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.text import MULTIPLIER, NOT_BLANK, mix, slices, words

MEASURES = (
    "log_words", "mean_word_bytes", "upper", "digits", "sentence_marks", "exclamations", "bars", "signs", "other_ascii",
    "beyond_ascii", "blanks", "line_breaks", "distinct_words", "repeated_neighbours", "distinct_pairs",
)


def _byte_class(b: int) -> int:
    sign = chr(b)
    tests = (sign.isupper(), sign.isdigit(), sign in ".,;:?'\"-", sign == "!", sign == "|", sign in "#$%&*@~^", not sign.isalnum() and b > 32)
    return 7 if b >= 128 else 9 if b == 10 else 8 if b <= 32 else next((k for k, t in enumerate(tests) if t), 10)


CLASSES = bytes(map(_byte_class, range(256)))


def measure(texts: list[bytes]) -> np.ndarray:
    """One row of measures for each text; all are 0 for an empty one. Shares are of bytes, words or word pairs."""
    count = len(texts)
    size = np.fromiter(map(len, texts), np.int64, count)
    classes = np.frombuffer(b"".join(texts).translate(CLASSES), np.uint8)
    shares = np.bincount(np.repeat(np.arange(count) * 11, size) + classes, minlength=11 * count).reshape(count, 11) / np.maximum(size, 1)[:, None]
    found = words(texts, NOT_BLANK)
    number = np.diff(found.first)
    owner = np.repeat(np.arange(count), number)

    def distinct(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
        keys = np.sort((of.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
        first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        return np.bincount((keys[first] >> np.uint64(48)).astype(np.int64), minlength=count)

    inside = owner[1:] == owner[:-1]
    pairs = mix(found.hash[1:] * MULTIPLIER ^ found.hash[:-1])[inside]
    same = (found.hash[1:] == found.hash[:-1]) & inside
    many, most = np.maximum(number, 1), np.maximum(number - 1, 1)
    return np.column_stack([
        np.log1p(number), np.bincount(owner, found.end - found.start, count) / many, shares[:, :10],
        distinct(found.hash, owner) / many, np.bincount(owner[1:][same], minlength=count) / most, distinct(pairs, owner[1:][inside]) / most,
    ])


def with_measures(docs: DataFrame, text: str = "text", output: str = "measures", keep_text: bool = False) -> DataFrame:
    """Replace the text column by an array of measures of the whole text, or add them with `keep_text`.

    A null text counts as empty. All rows and other columns stay; a column named `output` is replaced.
    """
    kept = docs.drop(output).withColumn("__text", F.col(f"`{text}`"))
    if not keep_text:
        kept = kept.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "__text"):
                table = measure(texts)
                made = pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], table.ravel())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], made], names=[*rows.schema.names[:-1], output])

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields[:-1])
    return kept.mapInArrow(run, f"{types}`{output}` array<double>")


class AdditiveModel(NamedTuple):
    """Bin edges and one table for each measure, and (measure, measure, edges, edges, table) for each pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        total = np.full(len(measures), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, measures[:, k], "right")]
        for a, b, left, right, table in self.pairs:
            total += table[np.searchsorted(left, measures[:, a], "right"), np.searchsorted(right, measures[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins))


def _leaves(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Step for each bin from the tree with two cuts, or three leaves, that explains most of the gradient."""
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    i, j = np.triu_indices(len(g))
    gain = g[i] ** 2 / (h[i] + 1) + (g[j] - g[i]) ** 2 / (h[j] - h[i] + 1) + (g[-1] - g[j]) ** 2 / (h[-1] - h[j] + 1)
    best = int(gain.argmax())
    cuts = [0, i[best], j[best], len(gradient)]
    return np.concatenate([np.full(b - a, (g[b] - g[a]) / (h[b] - h[a] + 1)) for a, b in zip(cuts, cuts[1:])])


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best tree that cuts both measures of a pair once."""
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight)]
    parts = [(s, s[:, -1:] - s, s[-1:] - s, s[-1, -1] - s[:, -1:] - s[-1:] + s) for s in sums]
    gain = sum(g**2 / (h + 1) for g, h in zip(*parts))
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    low, right, below, high = (g[i, j] / (h[i, j] + 1) for g, h in zip(*parts))
    steps = np.empty(gradient.shape)
    steps[:i, :j], steps[:i, j:], steps[i:, :j], steps[i:, j:] = low, right, below, high
    return float(gain[i, j]), steps


def fit(measures: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.1, pairs: int = 8) -> AdditiveModel:
    """Fit the tables by cyclic boosting on the logistic loss; first those of single measures, then those of pairs."""
    rows, columns = measures.shape
    if not rows:
        return AdditiveModel(0.0, [np.zeros(0)] * len(MEASURES), [np.zeros(1)] * len(MEASURES), [])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    edges = [_cuts(c, 32) for c in measures.T]
    bins = [np.searchsorted(e, c, "right") for e, c in zip(edges, measures.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(rows, base)

    def rest(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(rounds):
        for k in range(columns):
            step = rate * _leaves(*rest(bins[k], len(tables[k])))
            tables[k] += step
            total += step[bins[k]]
    coarse = [_cuts(c, 8) for c in measures.T]
    places = [np.searchsorted(e, c, "right") for e, c in zip(coarse, measures.T)]
    grid = lambda a, b: (places[a] * (len(coarse[b]) + 1) + places[b], (len(coarse[a]) + 1, len(coarse[b]) + 1))

    def tree(a: int, b: int) -> tuple[float, np.ndarray]:
        at, shape = grid(a, b)
        return _quadrants(*(x.reshape(shape) for x in rest(at, shape[0] * shape[1])))

    chosen = sorted(combinations(range(columns), 2), key=lambda ab: -tree(*ab)[0])[:pairs]
    joint = [np.zeros(grid(a, b)[1]) for a, b in chosen]
    for _ in range(rounds // 4):
        for (a, b), table in zip(chosen, joint):
            step = rate * tree(a, b)[1]
            table += step
            total += step[places[a], places[b]]
    return AdditiveModel(base, edges, tables, [(a, b, coarse[a], coarse[b], t) for (a, b), t in zip(chosen, joint)])


def train(measured: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "quality", most: int = 40_000) -> AdditiveModel:
    """Fit a model on the labelled documents, or on a sample of about `most` of them chosen by a hash of their ids."""
    marked = labels.select(F.col(f"`{id}`").alias("id"), F.col(f"`{label}`").alias("label")).where("label is not null")
    share = int(1_000_000 * min(1, most / max(1, marked.count())))
    sample = marked.where(F.expr(f"pmod(xxhash64(id), 1000000) < {share}"))
    rows = measured.select(F.col(f"`{id}`").alias("id"), "measures").join(sample, "id").orderBy("id", "label").select("measures", "label").toArrow()
    values = np.array(rows["measures"].to_pylist(), float).reshape(-1, len(MEASURES))
    return fit(values, np.array(rows["label"].to_pylist(), float))


def with_scores(measured: DataFrame, model: AdditiveModel, output: str = "score") -> DataFrame:
    """Replace the measures by the model's probability of label 1."""
    kept = measured.drop(output).withColumn("__measures", F.col("measures")).drop("measures")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.score(values))], names=[*batch.schema.names[:-1], output])

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields[:-1])
    return kept.mapInArrow(run, f"{types}`{output}` double")


def score_texts(docs: DataFrame, model: AdditiveModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add the model's probability of label 1 for each whole text, in one pass over the texts.

    A null text counts as empty. All rows and other columns stay; a column named `output` is replaced.
    """
    kept = docs.drop(*({output} - {text}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.score(measure(texts)))], names=[*rows.schema.names, output])

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)
    return kept.mapInArrow(run, f"{types}`{output}` double")
