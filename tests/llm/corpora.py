"""Small made-up corpora for the tests of the corpus jobs."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, source string, score int, row string, _key string"

#: Rows that jobs must take: null ids and texts, empty and blank texts, repeated rows, one id with two texts.
ODD_ROWS = [(None, None), (None, "alone with no id"), (1, None), (2, ""), (3, "  \n "), (4, "Same Text"), (4, "Same Text"),
            (5, "same text"), (6, "SAME TEXT"), (7, "one id"), (7, "two texts"), (8, "Été à Noël, 中文 😀"), (9, "'s 's' it's 'LL  \t x")]


def documents(spark, rows):
    """Documents with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, f"site{n % 3}", n, "r", "k") for n, (i, t) in enumerate(rows)], SCHEMA)


def prose(seed: int, words: int) -> list[str]:
    """Random made-up words."""
    generator = random.Random(seed)
    return ["".join(generator.choices("aeioustrnlmdéß", k=generator.randint(2, 8))) for _ in range(words)]
