"""Byte-level BPE encoding and decoding of whole tables by replaying merges over all words of a batch at once.

Words are encoded together: an index from the rank of a token pair to all its places in all words is worked off in
rank order, and every merge changes only the entries of its neighbours. Each distinct word is encoded once per task.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.text import SLICE_BYTES, ragged, slices

#: The split pattern of the public 50k vocabularies: contractions, words, numbers and signs with the space before them, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank from a rank file with one base64 token and its rank a line."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


class Merges:
    """Which token pairs join to which token, for a vocabulary given as tokens by rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        rank = {t: i for i, t in enumerate(tokens) if t}
        self.byte = np.array([rank[bytes([b])] for b in range(256)])
        pairs = {}
        for token, i in rank.items():
            for cut in range(1, len(token)):
                a, b = rank.get(token[:cut]), rank.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = i
        self.keys = np.array([*sorted(pairs), 1 << 62])
        self.joined = np.array([*(pairs[k] for k in sorted(pairs)), -1])
        # Tokens that can form an earlier token with a neighbour: their places are merged one at a time in each word.
        self.touchy = {x for k, i in pairs.items() for x in (k >> 32, k & 0xFFFFFFFF) if i < x}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token that each pair joins to, or -1."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.joined[at], -1)


def replay(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all words one after the other, and the number of tokens of each word."""
    data = np.frombuffer(b"".join(words), np.uint8)
    length = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), length)
    size = len(data)
    # One place more at the end stands for "no neighbour".
    token = np.append(merges.byte[data], -1)
    after, before = np.arange(1, size + 2), np.arange(-1, size)
    after[size] = size
    ends = np.cumsum(length)
    after[ends - 1] = size
    before[ends - length] = size
    before[size] = size

    places: dict[int, list[np.ndarray]] = {}

    def note(left: np.ndarray) -> list[int]:
        """Enter the pairs that start at these places into the index; the ranks that are new there."""
        left = left[(left != size) & (after[left] != size)]
        rank = merges.rank(token[left], token[after[left]])
        left, rank = left[rank >= 0], rank[rank >= 0]
        order = np.argsort(rank, kind="stable")
        left, rank = left[order], rank[order]
        cuts = np.flatnonzero(np.diff(rank)) + 1
        new = []
        for r, part in zip(rank[np.concatenate([[0], cuts])].tolist() if len(rank) else [], np.split(left, cuts)):
            if r in places:
                places[r].append(part)
            else:
                places[r] = [part]
                new.append(r)
        return new

    queue = note(np.arange(size))
    heapify(queue)
    while queue:
        rank = heappop(queue)
        found = places.pop(rank)
        at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        at = at[(token[at] >= 0) & (after[at] != size)]
        at = at[merges.rank(token[at], token[after[at]]) == rank]
        if not len(at):
            continue
        if rank in merges.touchy:
            first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
            later, at = at[~first], at[first]
        else:
            # Of places that overlap, as in a run of one sign, every other one is merged.
            start = np.concatenate([[True], after[at[:-1]] != at[1:]])
            number = np.arange(len(at))
            odd = (number - np.maximum.accumulate(np.where(start, number, 0))) % 2 == 1
            later, at = at[:0], at[~odd]
        gone = after[at]
        token[at], token[gone] = rank, -1
        after[at] = after[gone]
        before[after[at]] = at
        before[size] = size
        if len(later):
            places[rank] = [later]
            heappush(queue, rank)
        for r in note(np.unique(np.concatenate([at, before[at]]))):
            heappush(queue, r)
    kept = token[:size] >= 0
    return token[:size][kept], np.bincount(word[kept], minlength=len(words))


class Encoder:
    """Encodes texts and remembers the words it has seen."""

    def __init__(self, merges: Merges, pattern: str):
        self.merges, self.find = merges, regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.start, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.index) > REMEMBERED:
            self.forget()
        index, known = self.index, len(self.index)
        used = []
        for text in texts:
            pieces = self.find(text)
            for piece in set(pieces).difference(index):
                index[piece] = len(index)
            used.append(np.fromiter(map(index.__getitem__, pieces), np.int32, len(pieces)))
        new = [w.encode() for w in list(index)[known:]] if len(index) > known else []
        if new:
            ids, length = replay(new, self.merges)
            self.start = np.append(self.start, len(self.ids) + np.cumsum(length) - length)
            self.length = np.append(self.length, length)
            self.ids = np.append(self.ids, ids.astype(np.uint32))
        return [self.ids[ragged(self.start[u], self.length[u])] for u in used]


def _encode(path: str, pattern: str, out: pa.Schema, finish, size: int = 16_000_000):
    merges = Merges(read_ranks(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(merges, pattern)
        for batch in batches:
            for rows, texts in slices(batch, batch.schema.names[-1], size):
                ids = encoder.encode([t.decode() for t in texts])
                kept = rows.columns[:-1]
                for part in range(0, len(ids), 1000):
                    made = finish(ids[part : part + 1000], merges.tokens)
                    yield pa.RecordBatch.from_arrays([*(c.slice(part, 1000) for c in kept), *made], schema=pa.schema([*(rows.schema.field(k) for k in range(len(kept))), *out]))

    return run


def _ids(ids: list[np.ndarray], tokens: list[bytes]) -> list[pa.Array]:
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))]


def decode_ids(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def _digests(ids: list[np.ndarray], tokens: list[bytes]) -> list[pa.Array]:
    sha = lambda data: hashlib.sha256(data).hexdigest()
    return [pa.array([len(i) for i in ids], pa.int64()), pa.array([sha(i.astype("<u4").tobytes()) for i in ids]), pa.array([sha(decode_ids(i, tokens)) for i in ids])]


def encode(docs: DataFrame, ranks: str, text: str = "text", output: str = "token_ids", pattern: str = SPLIT, keep_text: bool = True) -> DataFrame:
    """Add the token ids of each text under the byte-level BPE whose rank file is `ranks`; no special tokens.

    A null or empty text has an empty list. All rows and other columns stay, the text only with `keep_text`; a column named
    `output` is replaced.
    """
    kept = docs.drop(*({output} - {text})).withColumn("__text", F.col(f"`{text}`"))
    kept = kept if keep_text and text != output else kept.drop(text)
    schema = pa.schema([(output, pa.list_(pa.int32()))])
    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields[:-1])
    return kept.mapInArrow(_encode(ranks, pattern, schema, _ids, SLICE_BYTES), f"{types}`{output}` array<int>")


def decode(encoded: DataFrame, ranks: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that a list of token ids stands for, as binary; a null list gives null."""
    tokens = read_ranks(ranks)
    kept = encoded.drop(output).withColumn("__ids", F.col(f"`{ids}`"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [None if i is None else b"".join(map(tokens.__getitem__, i)) for i in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(made, pa.binary())], names=[*batch.schema.names[:-1], output])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(run, f"{types}, `{output}` binary")


def round_trip_digests(docs: DataFrame, ranks: str, id: str = "doc_id", text: str = "text", pattern: str = SPLIT) -> DataFrame:
    """Encode each text and decode the ids again: the id column, n_tokens, ids_sha256 and decoded_sha256.

    ids_sha256 is taken over the ids as little-endian unsigned 32-bit integers, decoded_sha256 over the decoded
    bytes. A null text counts as empty.
    """
    made = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    kept = docs.select(F.col(f"`{id}`").alias(id), F.col(f"`{text}`").alias("__text"))
    return kept.mapInArrow(_encode(ranks, pattern, made, _digests), f"`{id}` {kept.schema[0].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")
