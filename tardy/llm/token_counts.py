"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists the pieces that end at each place of a word, and a Viterbi pass carries only the best
score and its number of pieces. Ties go as in the tokenizer libraries: of equally good ways to reach a place, the one
whose last piece starts first wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: How much worse than the worst piece an unknown character scores, and distinct words that a task remembers.
UNKNOWN_PENALTY, REMEMBERED = 10.0, 1_000_000


def read_pieces(model: str) -> list[tuple[str, float]]:
    """Pieces of text and their scores from a sentencepiece model file; control, unknown and byte pieces are left out."""
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=model)
    text = (i for i in range(file.get_piece_size()) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i) or file.is_unused(i)))
    return [(file.id_to_piece(i), file.get_score(i)) for i in text]


class WordCounts(dict):
    """Number of pieces of each word, worked out when first asked for."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        if pieces:
            self.automaton.make_automaton()
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        text = SPACE + word
        best: list[float | None] = [0.0] + [None] * len(text)
        count = [0] * (len(text) + 1)
        done = 0

        def close(upto: int) -> None:
            """Places up to here have had all their pieces; a character without a piece of its own may be unknown."""
            nonlocal done
            while done < upto:
                sign = text[done]
                if sign not in self.single:
                    score = best[done] + self.unknown
                    if best[done + 1] is None or score > best[done + 1]:
                        best[done + 1] = score
                        count[done + 1] = count[done] + len(sign.encode())
                done += 1

        for end, (length, score) in self.automaton.iter(text) if len(self.automaton) else ():
            if done < end:
                close(end)
            score += best[end + 1 - length]
            if best[end + 1] is None or score > best[end + 1]:
                best[end + 1] = score
                count[end + 1] = count[end + 1 - length] + 1
        close(len(text))
        self[word] = count[-1]
        return count[-1]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text under a unigram vocabulary of (piece, score).

    As in the libraries' set-up for such vocabularies, a text starts with a space, spaces are written as `▁`, each
    starts a new word, and a character that no piece covers counts as its UTF-8 bytes. A null or empty text has no
    tokens. All rows and other columns stay; a column named `output` is replaced.
    """
    kept = docs.drop(output).withColumn("__text", F.col(f"`{text}`"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(pieces)
        for batch in batches:
            made = []
            for value in batch.column(batch.num_columns - 1):
                if len(counts) > REMEMBERED:
                    counts.clear()
                spaced = (value.as_py() or "").replace(SPACE, " ")
                made.append(sum(map(counts.__getitem__, spaced.removeprefix(" ").split(" "))) if spaced else 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(made, pa.int64())], names=[*batch.schema.names[:-1], output])

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields[:-1])
    return kept.mapInArrow(run, f"{types}`{output}` long")
