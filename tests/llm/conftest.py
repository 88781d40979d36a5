import os

import pytest
from llm_rows import words


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty and blank texts, ties, repeated rows, a row without id, other scripts and one very long text."""
    long = words(1, 30_000)
    return [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "One"), (6, "é 字 😀 \x00 x"), (7, words(2, 200)), (7, words(2, 200)),
            (8, words(2, 200)), (None, words(3, 50)), (9, long), (10, words(2, 198) + " other end"), (-4, "a b c d e f")]


@pytest.fixture(scope="session")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
