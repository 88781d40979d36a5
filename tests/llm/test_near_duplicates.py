import re

import pytest
from llm_rows import rows, words
from pyspark.sql import functions as F

from adega.llm import near_duplicates as near
from adega.operators.components import connected_components


def expected(texts, percent):
    """Components by comparing every pair of documents."""
    sets = {}
    for doc_id, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def edited(text, places):
    parts = text.split(" ")
    for at in places:
        parts[at] = f"new{at}"
    return " ".join(parts)


@pytest.mark.parametrize("block", [2, 512])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    base, other = words(5, 150), words(6, 90)
    texts = [(100 - k, edited(base, range(0, 150, 150 // k))) for k in range(1, 9)]
    texts += [(k, edited(base, [k, k + 40])) for k in range(20, 32)] + [(200 + k, edited(other, [k])) for k in range(4)]
    texts += [(300, None), (301, " "), (302, "short one"), (303, "Short ONE"), (304, "short"), (305, other), (306, other)]
    got = {r["doc_id"]: tuple(r[1:]) for r in near.near_duplicates(rows(spark, texts), 85).collect()}
    assert got == expected(texts, 85)


def test_pages_of_one_template_are_not_all_compared(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 8)
    frame = words(70, 160)
    texts = [(k, f"{frame} {words(100 + k, 40)}") for k in range(60)] + [(60, f"{frame} {words(103, 40)} more")]
    got = {r["doc_id"]: tuple(r[1:]) for r in near.near_duplicates(rows(spark, texts), 85).collect()}
    assert got == expected(texts, 85) and got[60][1] == 3 and got[4][1] == 4
    described = rows(spark, texts).mapInArrow(near._write_sets, "rep long, shingles binary")
    groups = near._split_by_rarest(described.withColumn("label", F.col("rep")), 85).collect()
    assert {r["rep"] for r in groups} == {3, 60} and len(groups) == 2


def test_odd_rows_get_a_row_each(spark, odd_texts):
    got = near.near_duplicates(rows(spark, odd_texts), 80).collect()
    assert len(got) == len(odd_texts)
    found = {r["doc_id"]: r for r in got}
    assert found[None]["component_id"] is None and found[None]["kept"]
    assert found[8]["component_id"] == found[10]["component_id"] == 7 and found[5]["component_id"] == 4
    assert [found[i]["n_shingles"] for i in (1, 2, 3)] == [0, 0, 0] and found[3]["kept"]
    assert near.near_duplicates(rows(spark, [])).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (None, 3), (61, 60)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {60: 60, 61: 60}
