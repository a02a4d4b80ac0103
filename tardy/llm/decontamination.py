"""Removal of benchmark passages from training texts, with a suffix automaton over the words of all benchmark items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.text import ALPHANUMERIC, slices, words

#: Benchmark words that one automaton may hold; it is sent to every task.
MOST_WORDS = 5_000_000


class Automaton:
    """Generalised suffix automaton of items, each a list of word hashes.

    An item of `window` words or more matches wherever `window` of its words occur in a row, a shorter one only as a whole.
    """

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends, self.whole = {}, {}
        for name, sequence in items:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
                if len(sequence) >= window:
                    ends.setdefault(last, set()).add(name)
            if 0 < len(sequence) < window:
                self.whole.setdefault(last, []).append((len(sequence), name))
        # An item that ends in a state also ends in the states of its shorter suffixes.
        self.names = [ends.get(s, set()) for s in range(len(self.size))]
        order = sorted(range(1, len(self.size)), key=self.size.__getitem__)
        for state in reversed(order):
            if self.size[self.link[state]] >= window:
                self.names[self.link[state]] |= self.names[state]
        # The nearest state on the way to shorter suffixes, itself included, in which a short item ends.
        self.short = [0] * len(self.size)
        for state in order:
            self.short[state] = state if state in self.whole else self.short[self.link[state]]
        self.vocabulary = np.unique(np.array([w for _, s in items for w in s], np.uint64))
        self.least = min([window, *(len(s) for _, s in items if s)])

    def _new(self, size: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after `word` whose longest text is one word longer than that of `state`, split off if needed."""
        after = self.next[state][word]
        if self.size[after] == self.size[state] + 1:
            return after
        copy = self._new(self.size[state] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = copy
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.size[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def scan(self, sequence: list[int]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Ranges of words that matches cover, and the names of the items they belong to."""
        spans, found = [], set()
        state = length = 0
        for i, word in enumerate(sequence, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            length += 1
            if length >= self.window:
                spans.append((i - length, i))
                at = state
                while self.size[self.link[at]] >= self.window:
                    at = self.link[at]
                found |= self.names[at]
            at = self.short[state]
            while at:
                for size, name in self.whole[at]:
                    if size <= length:
                        spans.append((i - size, i))
                        found.add(name)
                at = self.short[self.link[at]]
        return spans, found


def build_automaton(benchmark: DataFrame, item: str, text: str, window: int) -> Automaton:
    """Read the benchmark, which must be small enough to be sent to every task."""
    items = []
    total = 0
    for row in benchmark.select(F.col(f"`{item}`").cast("string"), F.col(f"`{text}`")).toLocalIterator():
        hashes = words([(row[1] or "").encode()], ALPHANUMERIC).hash.tolist()
        total += len(hashes)
        if total > MOST_WORDS:
            raise ValueError(f"the benchmark has over {MOST_WORDS} words; split it and run each part on what the last one kept")
        items.append((row[0], hashes))
    return Automaton(items, window)


def _cut(data: bytes, ranges: list[tuple[int, int]]) -> str:
    kept, at = [], 0
    for a, b in ranges:
        kept.append(data[at:a])
        at = b
    return b"".join([*kept, data[at:]]).decode()


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 13) -> DataFrame:
    """Add to each document what it shares with benchmark items, as a struct column `passages`.

    Words are runs of letters and digits, with A-Z lower-cased and everything beyond ASCII a letter. A document word is
    hit if it lies in `window` words in a row of an item, or in a whole item of fewer words. The struct has
    n_words, n_hit, items (ids of matched items as text, sorted) and clean_text (the text without its hit words and
    what stands between them; null for a null text). An item without words matches nothing; an item
    without an id hits words and isn't listed.
    """
    automaton = build_automaton(benchmark, item, item_text, window)
    kept = docs.drop("passages").withColumn("__text", F.col(f"`{text}`"))
    made = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("clean_text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "__text"):
                found = words(texts, ALPHANUMERIC)
                at = np.searchsorted(automaton.vocabulary, found.hash)
                known = np.zeros(len(at) + 2, np.int8)
                if len(automaton.vocabulary):
                    known[1:-1] = automaton.vocabulary[np.minimum(at, len(automaton.vocabulary) - 1)] == found.hash
                # A word of no item ends every match, so only runs of benchmark words are streamed.
                edges = np.flatnonzero(np.diff(known))
                hit = np.zeros(len(at) + 1, np.int64)
                names: dict[int, set] = {}
                for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                    if b - a < automaton.least:
                        continue
                    doc = int(np.searchsorted(found.first, a, "right")) - 1
                    while a < b:
                        end = min(b, int(found.first[doc + 1]))
                        if end - a >= automaton.least:
                            spans, items = automaton.scan(found.hash[a:end].tolist())
                            for x, y in spans:
                                hit[a + x] += 1
                                hit[a + y] -= 1
                            names.setdefault(doc, set()).update(items)
                        a, doc = end, doc + 1
                hit = np.cumsum(hit)[:-1] > 0
                before = np.concatenate([[0], np.cumsum(hit)])
                n_hit = before[found.first[1:]] - before[found.first[:-1]]
                out = []
                null = rows.column(rows.num_columns - 1).is_null().to_pylist()
                for i, data in enumerate(texts):
                    first, last = found.first[i], found.first[i + 1]
                    clean = None
                    if n_hit[i]:
                        marks = np.flatnonzero(np.diff(np.concatenate([[0], hit[first:last], [0]])))
                        clean = _cut(data, [(int(found.start[first + a] - found.offset[i]), int(found.end[first + b - 1] - found.offset[i])) for a, b in marks.reshape(-1, 2).tolist()])
                    elif not null[i]:
                        clean = data.decode()
                    out.append({"n_words": int(last - first), "n_hit": int(n_hit[i]), "items": sorted(n for n in names.get(i, ()) if n is not None), "clean_text": clean})
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(out, made)], names=[*rows.schema.names[:-1], "passages"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(run, f"{types}{', ' * bool(types)}passages struct<n_words: long, n_hit: long, items: array<string>, clean_text: string>")


def is_contaminated(percent: int = 5) -> F.Column:
    """True for a document with hit words that make up `percent` of its words or more."""
    return F.expr(f"passages.n_hit > 0 and 100 * passages.n_hit >= {percent} * passages.n_words")


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 13, percent: int = 5) -> DataFrame:
    """Drop contaminated documents, and cut benchmark passages out of the others. The columns stay as they are."""
    found = find_passages(docs, benchmark, text=text, window=window).where(~is_contaminated(percent))
    return found.withColumn(text, F.col("passages.clean_text")).drop("passages")


def contamination_report(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id") -> DataFrame:
    """Per document: n_words, n_hit, n_items, items_sha256 (of the comma-joined item ids, sorted as text) and contaminated."""
    found = find_passages(docs.select(F.col(f"`{id}`").alias(id), "text"), benchmark)
    items = F.col("passages.items")
    return found.select(id, "passages.n_words", "passages.n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
