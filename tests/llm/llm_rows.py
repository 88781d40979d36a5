"""Small made-up tables for the tests of this folder."""

import random

SCHEMA = "doc_id long, text string, score string, start int, secrets int, window string, word int"


def words(seed, n, size=400):
    """Made-up words, drawn from ``size`` different ones."""
    draw = random.Random(seed)
    return " ".join("".join(chr(97 + (draw.randrange(size) * k + k) % 26) for k in (1, 3, 7, 11)) for _ in range(n))


def rows(spark, texts):
    """A table of ``(doc_id, text)`` pairs with further columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, None, "w", 2) for i, t in texts], SCHEMA)
