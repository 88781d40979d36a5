import re
from collections import Counter

import numpy as np
import pytest
from llm_rows import rows, words

from adega.llm import decontamination
from adega.llm.repeated_passages import remove_repeated_passages


def without_repeats(texts, length):
    """What is left of each text by counting every string."""
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[k:k + length] for _, b in data for k in range(len(b) - length + 1))
    out = []
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = True
        out.append((i, len(b), int(gone.sum()), bytes(np.frombuffer(b, np.uint8)[~gone])))
    return sorted(out, key=repr)


@pytest.mark.parametrize("merge_bytes", [1 << 21, 100])
def test_repeated_strings_go(spark, odd_texts, merge_bytes):
    shared = words(11, 12)
    texts = [r for r in odd_texts if r[0] != 9]
    texts += [(20 + k, f"{words(30 + k, 9)} {shared[k:len(shared) - k]} {words(50 + k, 7)}") for k in range(8)]
    texts += [(40, "ab" * 60), (41, words(12, 15) + " é " + words(12, 15))]
    got = remove_repeated_passages(rows(spark, texts), length=40, gram=20, block=10, merge_bytes=merge_bytes).collect()
    found = [(r["doc_id"], r["n_bytes"], sum(s["stop"] - s["start"] for s in r["removed"]), bytes(r["kept"])) for r in got]
    assert sorted(found, key=repr) == without_repeats(texts, 40)
    assert remove_repeated_passages(rows(spark, [])).count() == 0


def passages(text, items, size=10):
    def split(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    found, hit, ids = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        for window in {tuple(item[k:k + size]) for k in range(max(1, len(item) - size + 1))} - {()}:
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= {str(item_id)} if item_id is not None else set()
    return len(found), len(hit), sorted(ids)


@pytest.mark.parametrize("block_bytes", [4 << 20, 300])
def test_benchmark_passages(spark, odd_texts, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [(1, words(60, 30)), (2, words(61, 12)), (3, "Two words"), (4, None), (5, "..."), (6, words(60, 30)), (None, words(62, 11))]
    texts = [r for r in odd_texts if r[0] != 9] + [
        (20, words(63, 20) + " " + words(60, 30)[30:120].replace(" ", ", ") + " end"), (21, words(61, 12).upper()), (22, "say TWO-words, two words"),
        (23, words(62, 11)), (24, words(60, 9))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark_passages(rows(spark, texts), benchmark).collect()
    found = sorted([(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got], key=repr)
    assert found == sorted([(i, *passages(t, items)) for i, t in texts], key=repr)
    assert decontamination.find_benchmark_passages(rows(spark, []), benchmark).count() == 0
    assert {r["n_hit"] for r in decontamination.find_benchmark_passages(rows(spark, texts), benchmark.limit(0)).collect()} == {0}
