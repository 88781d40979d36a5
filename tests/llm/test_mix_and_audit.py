import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from llm_rows import words
from pyspark.sql import functions as F

from adega.llm.filter_audit import audit_filters
from adega.llm.source_mix import _shuffled, mix_sources, source_targets, words_taken

SCHEMA = "doc_id long, text string, source string, target string, part int, stream int, bucket int, kind string"


def sourced(spark, texts):
    """``(doc_id, text, source)`` rows with further columns whose names operators might use themselves."""
    return spark.createDataFrame([(*t, "x", 1, 2, 3, "k") for t in texts], SCHEMA)


def shares(sizes, weights, most=3):
    """Targets by handing on what is above the limit until nothing is."""
    full, left = {}, dict(weights)
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        targets = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = {s: most * sizes[s] for s, t in targets.items() if t > most * sizes[s]}
        if not over:
            return full | targets
        full |= over
        left = {s: w for s, w in left.items() if s not in over}


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 3, "c": 50, "d": 0, None: 20}, {"a": 7}, {"a": 0, "b": 0}, {"a": 10**6, "b": 10, "c": 10}])
def test_targets_share_all_words_up_to_the_limit(spark, sizes):
    weights = {s: k % 3 + 1 for k, s in enumerate(sizes)}
    table = spark.createDataFrame([(s, n, float(weights[s])) for s, n in sizes.items()], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert got == pytest.approx(shares(sizes, weights))


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_shuffle_permutes(spark, n):
    places = [r["p"] for r in spark.range(n).select("id", _shuffled(F.col("id"), F.lit(n), F.lit("seed")).alias("p")).sort("id").collect()]
    assert sorted(places) == list(range(n)) and (n < 10 or places != sorted(places))


def test_mix_meets_targets_and_repeats_no_document_too_often(spark, odd_texts):
    texts = [(i, t, "odd") for i, t in odd_texts] + [(100 + k, words(k, 150), "big") for k in range(300)]
    texts += [(1000 + k, words(k, 60), None) for k in range(40)] + [(2000, "", "empty"), (2001, None, "empty")]
    texts += [(3000 + k, words(k, 70), "unwanted") for k in range(5)]
    weights = spark.createDataFrame([("odd", 1), ("big", 1), (None, 3), ("empty", 2), ("nobody", 9)], "source string, weight int")
    docs = sourced(spark, texts)
    mix = mix_sources(docs, weights, block_words=16, shard_slots=100)
    taken = words_taken(mix).collect()

    assert Counter((r["doc_id"], r["size"]) for r in taken) == Counter((i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, _ in texts)
    by_source = defaultdict(list)
    for r in taken:
        by_source[r["stream"]].append(r)
        assert r["taken"] <= 3 * r["size"]
    for rows in by_source.values():
        assert sum(r["size"] for r in rows) == rows[0]["source_size"]
        assert sum(r["taken"] for r in rows) == pytest.approx(rows[0]["target"], abs=40)
    assert sum(rows[0]["target"] for rows in by_source.values()) == pytest.approx(sum(r["size"] for r in taken) - 5 * 70)

    # Every slot of a shard is filled by the words of one block, without gaps.
    slots = defaultdict(list)
    for r in mix.pieces.collect():
        slots[r["shard"], r["slot"]].append((r["offset"], r["length"], r["stream"]))
    for pieces in slots.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p[1] for p in pieces) <= 16 and len({p[2] for p in pieces}) == 1
    shards = Counter(shard for shard, _ in slots)
    assert all((s, k) in slots for s, n in shards.items() for k in range(n))

    again = words_taken(mix_sources(docs.repartition(7), weights, block_words=16, shard_slots=100)).collect()
    assert Counter(map(str, again)) == Counter(map(str, taken))
    assert words_taken(mix_sources(docs.limit(0), weights)).count() == 0


def audit(docs, labels):
    """All steps of all orders by going through the documents one by one."""
    first = {}
    for i, t, _ in docs:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    rows = defaultdict(list)
    for i, t, part in docs:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
                 "D": bool(re.search("[#$%&*|]", t)), "E": i is not None and i > first[t]}
        marks = [any(j == i and i is not None and label[k] == 1 for j, *label in labels) for k in (0, 1)]
        rows[part or ""].append(({f for f, bad in fails.items() if bad}, *marks))
    out, total = [], Counter()
    for part, found in rows.items():
        for order in permutations("ABCDE"):
            for step, f in enumerate(order):
                gone = [r for r in found if f in r[0] and not r[0] & set(order[:step])]
                total[part, f] += len(gone)
                out.append((part, "".join(order), step + 1, f, sum(not r[0] & set(order[:step + 1]) for r in found), len(gone),
                            sum(f in r[0] for r in found) - len(gone), sum(r[0] == {f} for r in found), sum(r[1] for r in gone), sum(r[2] for r in gone)))
    return sorted((*r[:3], *r[4:], total[r[0], r[3]]) for r in out)


def test_filter_audit(spark, odd_texts):
    docs = [(i, t, "odd") for i, t in odd_texts]
    docs += [(100 + k, words(k % 7, 40 + 5 * (k % 4), 20 if k % 3 else 400) + " #" * (k % 5 == 0) + " LOUD WORDS" * (k % 2), None if k % 6 else "") for k in range(60)]
    docs += [(5, words(2, 200), "b"), (7, words(7, 80), "b"), (None, words(2, 200), "b")]
    labels = [(k, k % 2, int(k % 3 == 0)) for k in range(90, 150)] + [(7, 1, None), (7, 1, 1), (None, 1, 1), (8, None, 1)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(sourced(spark, docs), table)
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert got.columns == columns
    assert sorted(map(tuple, got.collect())) == audit(docs, labels)
    assert audit_filters(sourced(spark, []), table).count() == 0
