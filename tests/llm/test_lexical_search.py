import math
import re
from collections import Counter

import pytest
from llm_rows import rows, words

from adega.llm import lexical_search
from adega.llm.lexical_search import search_documents


def ranked(texts, items, size):
    """The best documents of each item by scoring every document."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = [(i, Counter(terms(t))) for i, t in texts]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    having, length = Counter(t for _, c, _ in docs for t in c), sum(n for *_, n in docs)
    out = []
    for item, text in items:
        scores = []
        for i, counts, n in docs:
            m = 50 + 50 * n * len(docs) // length
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * having[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in set(terms(text)) if t in counts)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:size], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [4 << 20, 200])
def test_best_documents(spark, odd_texts, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    copies = words(5, 30)
    texts = odd_texts + [(100 + k, words(k, 5 + 3 * (k % 50), 300)) for k in range(400)] + [(1000 + k, copies) for k in range(120)]
    texts += [(2000 + k, " ".join(words(1, 40).split()[:k])) for k in range(40)]
    items = [(1, words(1, 20)), (2, words(2, 9).upper() + ", one-É 字"), (3, None), (4, "..."), (5, "nowhere1"), (6, copies), (6, copies), (7, words(1, 20)), (None, words(3, 2))]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in items], "item_id long, text string, query int, rank int")
    got = search_documents(rows(spark, texts), table, 50)
    assert sorted(map(tuple, got.collect()), key=str) == ranked(texts, items, 50)


def test_no_documents_or_items(spark, odd_texts):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search_documents(rows(spark, []), items).count() == 0
    assert search_documents(rows(spark, odd_texts), items.limit(0)).count() == 0
