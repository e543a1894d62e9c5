"""Small documents made up for these tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, runs string"


def made_up_words(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n)]


def made_up_text(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    words = made_up_words(rng, n, letters)
    return "".join(w + rng.choice([" ", " ", " ", "  ", "\n", ", ", "\t", ". "]) for w in words)


def rows(seed: int = 3, n: int = 60) -> list[tuple]:
    """Ordinary texts, then NULL, empty and blank texts, a NULL source, copies and a repeated row.
    The last two columns have names that the operators use inside."""
    rng = random.Random(seed)
    out = [(k, made_up_text(rng, rng.randint(1, 300)), "en", f"s{k % 4}", 1) for k in range(n)]
    out += [(n, None, None, "s0", None), (n + 1, "", "en", "s1", 0), (n + 2, " \n\t ", "en", None, 3)]
    out += [(n + 3, "É " * 40 + "ß x", "fr", None, 1), (n + 4, out[0][1], "en", "s3", 1)]
    out += [(n + 5, out[1][1] + " more", "en", "s2", 1), (n + 6, "word " * 5000, "en", "s0", 1)]
    out += [out[2], out[2]]
    return [(*r, "x", None) for r in out]


def frame(spark, values=None):
    return spark.createDataFrame(rows() if values is None else values, SCHEMA)
