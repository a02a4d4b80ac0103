"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, someone addressed, negation, speech verb, own will, or any other word. Five small
transducers each follow one thing in a clause, and composing them gives a single machine whose output names what the
clause does: insult someone, threaten someone, or merely deny or report either. A text is scored by the weights of its
clauses, never by single words. The weights start from what the grammar means and are fitted to labelled texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.text import ALPHANUMERIC, Words, hash_ranges, slices, words

OTHER, INSULT, THREAT, TARGET, NEGATION, SPEECH, WILL = range(7)

#: Words of each symbol in English, German, French and Spanish.
WORDS = {
    INSULT: """asshole bastard bitch clown coward cretin disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic pig scum stupid
        trash ugly vermin worthless abschaum arschloch dumm dummkopf ekelhaft idiotin trottel versager widerlich wertlos abruti connard
        crétin dégoûtant imbécile lâche minable ordure salaud stupide asqueroso basura cabrón cobarde escoria estúpido gilipollas idiota
        inútil patético perdedor""",
    THREAT: """beat burn crush destroy hurt kill murder punch shoot stab strangle erschießen erstechen schlagen töten umbringen verprügeln
        vernichten brûler détruire frapper tuer étrangler apuñalar destruir golpear matar quemar""",
    TARGET: """you your yours yourself u he him his she her they them their people du dich dir dein deine euch ihr sie tu te toi ton ta vous
        votre vos ils tú ti tus usted ustedes vosotros ellos""",
    NEGATION: "not no never nobody isn't aren't don't won't nicht kein keine nie niemand pas jamais ni nunca jamás",
    SPEECH: "said says called calls claimed claims wrote quoted reported allegedly sagte nannte schrieb behauptet dit appelle écrit selon dijo llamó escribió según",
    WILL: "will i'll gonna shall must should werde wirst soll vais va dois voy vas debes",
}
#: Words after a negation that it covers.
REACH = 3
#: Letters with which learned insults begin.
STEM = range(4, 10)
#: Weight that each kind of clause starts with. Fitting moves it as far as labelled texts say.
KINDS = {"insult": 3.0, "insult at someone": 4.0, "threat": 1.0, "threat at someone": 4.0, "denied": 0.0, "reported": 0.5}


class Transducer(NamedTuple):
    """A start state and a function from (state, symbol) to the next state."""

    start: int
    move: callable


#: 1 after an insult, 2 if a negation covered it.
_insult = Transducer(0, lambda s, x, denied: s if x != INSULT or s == 1 else 2 if denied else 1)
#: 1 after a threat, 2 if a negation covered it, 3 once someone's will stands before it.
_threat = Transducer(0, lambda s, x, denied: (3 if s == 0 and x == WILL else s) if x != THREAT or s in (1, 4) else 2 if denied else 4 if s == 3 else 1)
_target = Transducer(0, lambda s, x, denied: int(s or x == TARGET))
#: Words that the last negation still covers.
_negation = Transducer(0, lambda s, x, denied: REACH if x == NEGATION else max(0, s - 1))
#: 1 after a speech verb; an insult or threat before it is the writer's own.
_report = Transducer(0, lambda s, x, denied: 2 if s == 0 and x in (INSULT, THREAT) else 1 if s == 0 and x == SPEECH else s)


def _kind(insult: int, threat: int, target: int, report: int) -> str | None:
    """What a clause does, from the states in which it leaves the transducers."""
    threatens = threat == 4 or (threat == 1 and target)
    if report == 1 and (insult or threatens):
        return "reported"
    if threatens:
        return "threat at someone" if target else "threat"
    if insult == 1:
        return "insult at someone" if target else "insult"
    return "denied" if insult or threat == 2 else None


def compose() -> tuple[np.ndarray, np.ndarray]:
    """One machine for all transducers: next state by (state, symbol), and the kind of clause (0: none) by last state."""
    parts = (_insult, _threat, _target, _negation, _report)
    states = {tuple(p.start for p in parts): 0}
    moves = []
    for state in (todo := list(states)):
        row = []
        for symbol in range(7):
            after = tuple(p.move(s, symbol, state[3] > 0) for p, s in zip(parts, state))
            if after not in states:
                states[after] = len(states)
                todo.append(after)
            row.append(states[after])
        moves.append(row)
    names = [None, *KINDS]
    return np.array(moves, np.int32), np.array([names.index(_kind(s[0], s[1], s[2], s[4])) for s in todo])


def _hashes(terms: list[str]) -> np.ndarray:
    data = [t.encode() for t in terms]
    ends = np.cumsum([len(d) for d in data], dtype=np.int64)
    return hash_ranges(b"".join(data) + b"\0" * 8, np.append(0, ends[:-1]).astype(np.int64), ends) if data else np.zeros(0, np.uint64)


class Lexicon:
    """Symbols of lower-cased words: those of the listed words, and insults by how a word begins."""

    def __init__(self, stems: list[str] = ()):
        listed = [(w, symbol) for symbol, text in WORDS.items() for w in text.split()]
        found = _hashes([w for w, _ in listed])
        order = np.argsort(found)
        self.hash, self.symbol = found[order], np.array([s for _, s in listed], np.int8)[order]
        self.stems = {size: _hashes([s for s in stems if len(s.encode()) == size]) for size in sorted({len(s.encode()) for s in stems})}

    def __call__(self, found: Words) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hash, found.hash), len(self.hash) - 1)
        symbol = np.where(self.hash[at] == found.hash, self.symbol[at], OTHER)
        for size, stems in self.stems.items():
            long = np.flatnonzero((found.end - found.start >= size) & (symbol == OTHER))
            start = found.start[long]
            symbol[long[np.isin(hash_ranges(found.data, start, start + size), stems)]] = INSULT
        return symbol


#: 1 for the bytes of a word; an apostrophe belongs to it, as in "isn't".
WORD_BYTES = bytes(int(b or i == 39) for i, b in enumerate(ALPHANUMERIC))
#: 1 for the bytes that end a clause.
CLAUSE_END = bytes(chr(b) in ".!?;\n" for b in range(256))


def _read(texts: list[bytes]) -> Words:
    return words([t.decode().lower().encode() for t in texts], WORD_BYTES)


def clause_counts(texts: list[bytes], lexicon: Lexicon, machine: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Number of clauses of each kind, one row for each text."""
    moves, kinds = machine
    found = _read(texts)
    symbol = lexicon(found)
    ends = np.append(0, np.cumsum(np.frombuffer(found.data.translate(CLAUSE_END), np.int8), dtype=np.int64))
    clause = ends[found.start]
    owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
    # Only clauses with an insult or a threat have an output; all of them take their next word at once.
    telling = np.unique(clause[(symbol == INSULT) | (symbol == THREAT)])
    start, end = np.searchsorted(clause, telling), np.searchsorted(clause, telling, "right")
    state, at, running = np.zeros(len(telling), np.int32), start.copy(), np.arange(len(telling))
    while len(running):
        state[running] = moves[state[running], symbol[at[running]]]
        at[running] += 1
        running = running[at[running] < end[running]]
    kind = kinds[state]
    said = kind > 0
    return np.bincount(owner[start[said]] * len(KINDS) + kind[said] - 1, minlength=len(texts) * len(KINDS)).reshape(len(texts), -1)


class ToxicityModel(NamedTuple):
    """Beginnings of words that are insults besides the listed ones, the bias, and the weight of each kind of clause."""

    stems: list[str]
    bias: float
    weights: np.ndarray

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic; a kind of clause counts less each time it comes again."""
        return 1 / (1 + np.exp(-self.bias - np.log2(1 + counts) @ self.weights))


def _learned_stems(texts: list[bytes], labels: np.ndarray, least: int) -> list[str]:
    """Beginnings (STEM letters) of words that at least `least` toxic texts use and hardly any other text does.

    They must have as many different neighbours where they first stand: copies of one toxic text don't make its words insults.
    """
    begins = lambda word: (word[:n] for n in STEM if n <= len(word))
    near, listed = defaultdict(set), Lexicon()
    for text in texts[labels == 1]:
        found = _read([text])
        line = [found.data[a:b].decode() for a, b in zip(found.start, found.end)]
        first = {}
        for i in np.flatnonzero(listed(found) == OTHER).tolist():
            for stem in begins(line[i]):
                first.setdefault(stem, i)
        for stem, i in first.items():
            near[stem].add((*line[max(0, i - 1) : i], "", *line[i + 1 : i + 2]))
    near = {stem: len(where) for stem, where in near.items() if len(where) >= least}
    usual = Counter()
    for text in texts[labels == 0]:
        found = _read([text])
        line = {found.data[a:b].decode() for a, b in zip(found.start, found.end)}
        usual.update({stem for word in line for stem in begins(word) if stem in near})
    share = max(1, (labels == 0).sum()) / max(1, (labels == 1).sum())
    good = {stem for stem, n in near.items() if n * share > 100 * (usual[stem] + 0.2)}
    return sorted(s for s in good if not any(s[:n] in good for n in STEM if n < len(s)))


def fit(texts: list[bytes], labels: np.ndarray, least: int = 5, doubt: float = 4.0) -> ToxicityModel:
    """Fit the weights by penalised logistic regression; `doubt` is the variance around the weights of KINDS."""
    stems = _learned_stems(np.array([*texts, None], object)[:-1], labels, least)
    lexicon, machine, prior = Lexicon(stems), compose(), np.array([-3.0, *KINDS.values()])
    counts = np.concatenate([clause_counts(texts[i : i + 1000], lexicon, machine) for i in range(0, len(texts), 1000)] or [np.zeros((0, len(KINDS)))])
    table = np.column_stack([np.ones(len(counts)), np.log2(1 + counts)])
    weights = prior.copy()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-table @ weights))
        slope = table.T @ (labels - chance) - (weights - prior) / doubt
        step = np.linalg.solve((table * (chance * (1 - chance))[:, None]).T @ table + np.eye(len(prior)) / doubt, slope)
        weights += np.clip(step, -2, 2)
    return ToxicityModel(stems, float(weights[0]), weights[1:])


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", most: int = 10_000) -> ToxicityModel:
    """Fit a model on the labelled documents, or on a sample of about `most` of them chosen by a hash of their ids.

    Null labels are left out. Without labelled documents, the weights are those of KINDS.
    """
    marked = labels.select(F.col(f"`{id}`").alias("id"), F.col(f"`{label}`").alias("label")).where("label is not null")
    share = int(1_000_000 * min(1, most / max(1, marked.count())))
    sample = marked.where(F.expr(f"pmod(xxhash64(id), 1000000) < {share}"))
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text")).join(sample, "id").orderBy("id", "label", "text").select("text", "label").toArrow()
    return fit(rows["text"].to_pylist(), np.array(rows["label"].to_pylist(), float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score") -> DataFrame:
    """Replace the text column by the probability that the whole text is toxic.

    A null or empty text has no clause and gets the score of a text without any. All rows and other columns stay; a
    column named `output` is replaced.
    """
    kept = docs.drop(*({output} - {text})).withColumn("__text", F.col(f"`{text}`")).drop(text)
    stems, machine = model.stems, compose()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(stems)
        for batch in batches:
            for rows, texts in slices(batch, "__text"):
                score = model.score(clause_counts(texts, lexicon, machine))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(score)], names=[*rows.schema.names[:-1], output])

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields[:-1])
    return kept.mapInArrow(run, f"{types}`{output}` double")
