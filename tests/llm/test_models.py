import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm_rows import rows, words

from adega.llm import katz_model
from adega.llm.quality import FEATURES, fit, score_quality, text_features


def scores_by_definition(texts):
    """Every text's length, known tokens, base score and score, from plain counts."""
    split = {k: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for k, (_, t) in enumerate(texts)}
    learned = [k for k, (i, _) in enumerate(texts) if i is None or zlib.crc32(str(i).encode()) % 7 != 2]
    single = Counter(w for k in learned for w in split[k])
    pairs = Counter(p for k in learned for p in zip([None, *split[k]], split[k], strict=False))
    total = sum(single.values())
    lowest = total + len(single) + 1
    levels = Counter(pairs.values())
    kept = katz_model.discounts(np.array([levels[r] for r in range(1, 7)], float))

    def mass(count):
        return kept[count - 1] * count if count <= 5 else count - katz_model.REST

    followers = defaultdict(list)
    for (a, b), count in pairs.items():
        followers[a].append((b, count))
    free = {a: (1 - sum(mass(n) for _, n in f) / single[a]) / (1 - sum((single[b] + 1) / lowest for b, _ in f))
            for a, f in followers.items()}
    for a, f in list(followers.items())[:20]:  # the chances of all followers sum to one
        seen = {b for b, _ in f}
        unseen = sum(single[b] + 1 for b in single if b not in seen) + 1
        assert sum(mass(n) for _, n in f) / single[a] + free[a] * unseen / lowest == pytest.approx(1)

    for k, own in split.items():
        chances = [mass(pairs[p]) / single[p[0]] if pairs[p] else free.get(p[0], 1) * (single[p[1]] + 1) / lowest
                   for p in zip([None, *own], own, strict=False)]
        yield (len(own), sum(w in single for w in own), total, sum(math.log10((single[w] + 1) / lowest) for w in own),
               sum(map(math.log10, chances)))


@pytest.mark.parametrize("entries", [2_000_000, 60])
def test_text_scores_follow_the_definition(spark, odd_texts, monkeypatch, entries):
    monkeypatch.setattr(katz_model, "PARTITION_ENTRIES", entries)
    texts = [r for r in odd_texts if r[0] != 9] + [(100 + k, words(k % 17, 60, 12)) for k in range(60)]
    got = katz_model.score_texts(rows(spark, texts)).collect()
    found = sorted((r["doc_id"] or 0, *r[2:]) for r in got)
    want = sorted((i or 0, *s) for (i, _), s in zip(texts, scores_by_definition(texts), strict=True))
    assert [f[:4] for f in found] == [w[:4] for w in want]
    np.testing.assert_allclose([f[4:] for f in found], [w[4:] for w in want], rtol=1e-9)
    assert {r["doc_id"] for r in got if r["held_out"]} == {i for i, _ in texts if i is not None and zlib.crc32(str(i).encode()) % 7 == 2}


def test_no_documents_have_no_scores(spark):
    assert katz_model.score_texts(rows(spark, [])).count() == 0


def test_a_pair_of_numbers_is_learned_together():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert (0, 1) in model.pairs


def test_quality_of_held_out_texts(spark, odd_texts):
    clean = [(k, words(k, 60) + ".") for k in range(300)]
    noisy = [(300 + k, words(k, 60).replace(" ", "### ").upper()) for k in range(300)]
    labels = spark.createDataFrame([(i, int(i < 300), "x") for i, _ in clean + noisy] + [(None, 1, "x"), (5, None, "x"), (6, 7, "x")],
                                   "doc_id long, quality int, score string")
    odd = [(None if i is None else 1000 + i, t) for i, t in odd_texts]
    got = score_quality(rows(spark, clean + noisy + odd), labels).collect()
    assert len(got) == 600 + len(odd) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 600]
    assert len(held) > 100 and all(r["predicted"] == (r["doc_id"] < 300) for r in held)
    assert {r["score"] for r in score_quality(rows(spark, odd), labels.limit(0)).collect()} == {0.5}
    assert score_quality(rows(spark, []), labels).count() == 0


def test_features_of_an_empty_text_are_zero():
    import pyarrow as pa

    assert text_features(pa.array([None, "", "Two words"])).tolist()[:2] == [[0.0] * len(FEATURES)] * 2
