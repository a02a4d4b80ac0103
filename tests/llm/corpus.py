"""Small made-up corpora and plain reference computations for the corpus operators."""

from __future__ import annotations

import random
import re


def near_copies(seed: int, bases: int, copies: int, edits: int) -> list[str]:
    """Texts made up for the test: random words, and copies of each text with some words replaced."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 12))) for _ in range(400)]
    out = []
    for _ in range(bases):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 5, 6, 9, 20, 60, 200, 700]))]
        out.append(text)
        for _ in range(rng.randint(0, copies)):
            other = list(text)
            for _ in range(rng.randint(0, edits)):
                other[rng.randrange(len(other))] = rng.choice(vocabulary)
            out.append(other[: rng.choice([len(other), len(other), max(1, len(other) * 9 // 10)])])
    return [rng.choice([" ", "\n", " \t"]).join(t) for t in out]


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(ids: list, linked) -> dict:
    """Smallest id that links reach, by comparing all pairs of positions."""
    root = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if root[i] != root[j] and linked(i, j):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min(ids[i] for i in range(len(ids)) if root[i] == r) for r in set(root)}
    return {ids[i]: least[root[i]] for i in range(len(ids))}
