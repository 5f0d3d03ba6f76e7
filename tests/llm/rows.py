"""Small made-up documents for the tests of the text operators."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Nulls, empty and very long texts, repeated rows and ids, odd spaces.
ODD = [
    (1, None), (2, ""), (3, " \n\t"), (4, "a"), (5, "a"), (5, "a"), (6, "ab " * 20_000), (None, "no id here"),
    (7, "Ünï  çödé 　 x\x0bA.B"), (8, "12345 +$%"), (9, "a"),
]


def frame(spark, rows):
    """Documents with further columns, whose names the operators use themselves."""
    full = [(i, t, "en" if t else None, None if i == 4 else f"s{(i or 0) % 2}", None, "k", 1) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(seed, words, vocabulary=400):
    """Random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})
