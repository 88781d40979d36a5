"""Every corpus job over one small folder, column by column against plain Python."""
import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm_rows import words
from test_lexical_search import ranked
from test_mix_and_audit import audit
from test_models import scores_by_definition
from test_passages import passages, without_repeats
from tokenizers import Tokenizer

from adega.llm import jobs

# The credentials in these texts are made up for the test.
PASSAGE = words(900, 40)
LONG = words(901, 12_000)
TEXTS = {k: words(k, 30 + 7 * k, 300) + "." for k in range(40)} | {
    50: None, 51: "", 52: " \t", 53: "é 字 <|endoftext|>  x", 54: words(3, 51, 300) + ".", 55: words(3, 50, 300) + " other.", 56: words(7, 80) + " " + PASSAGE,
    57: "password: hunter22, log in with hunter22 and AKIA" + "A1" * 10 + " or " + "0a" * 15, 58: LONG, 59: words(5, 9) + " " + LONG[4000:9000], 60: "One", 61: "one"}
PAGES = {1: "same", 5: "same", 3: "same", 4: None, 6: "", 7: LONG, 8: "é"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("corpus"))
    tables = {"documents": ([(i, t, ["b", "a", None][i % 3]) for i, t in TEXTS.items()], "doc_id long, text string, source string"),
              "benchmark": ([(1, PASSAGE), (2, words(4, 12, 300)), (3, None)], "item_id long, text string"),
              "labels": ([(i, i % 2, int(i % 5 == 0)) for i in range(40)], "doc_id long, quality int, toxic int"),
              "pages": ([(i, f"http://a/{i}", h) for i, h in PAGES.items()], "page_id long, url string, html string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{target}/{name}.parquet")
    return target


def _ids(text):
    return np.array([*_ids.tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def _rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_token_ids(spark, folder, tokenizer):
    _ids.tokenizer = Tokenizer.from_str(tokenizer)
    want, start = {}, 0
    for i, text in sorted(TEXTS.items()):
        ids = _ids(text)
        want[i] = (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {i: tuple(r) for i, r in _rows(jobs.token_file_documents(spark, folder)).items()} == want

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, (_, _, n, _) in want.items():
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == n and r["ids_crc32"] == zlib.crc32(_ids(TEXTS[i])[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == n
    for own in sequences.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 1024
    assert sum(len(_ids(t)) for t in TEXTS.values()) > 0.9 * 1024 * (len(sequences) - 1)


def test_documents_without_repeats(spark, folder):
    got = _rows(jobs.documents_without_repeats(spark, folder))
    for i, n, removed, kept in without_repeats(list(TEXTS.items()), 400):
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["kept_sha256"]) == (n, removed, hashlib.sha256(kept).hexdigest())
    assert got[58]["n_spans"] == got[59]["n_spans"] == 1 and got[58]["n_removed"] > 4900


def test_text_probabilities(spark, folder):
    got = _rows(jobs.text_probabilities(spark, folder))
    for i, want in zip(TEXTS, scores_by_definition(list(TEXTS.items())), strict=True):
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == want[:3] and r["held_out"] == (zlib.crc32(str(i).encode()) % 7 == 2)
        assert (r["base_score"], r["score"]) == pytest.approx(want[3:])


def test_archived_pages(spark, folder):
    for i, r in _rows(jobs.archived_pages(spark, folder), "page_id").items():
        payload = (PAGES[i] or "").encode()
        first = max(k for k, h in PAGES.items() if (h or "").encode() == payload)
        assert tuple(r) == (i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                            "response" if first == i else "revisit", None if first == i else first)


def test_document_fingerprints(spark, folder):
    got = _rows(jobs.document_fingerprints(spark, folder))
    order = sorted(TEXTS, reverse=True)

    def likeness(a, b):
        a, b = ({int(x) >> 24 for x in f.split()} for f in (a, b))
        return len(a & b) / len(a | b) if a | b else 1

    for i, after in zip(order, order[1:] + order[:1], strict=True):
        text, r = TEXTS[i] or "", got[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + (TEXTS[after] or "")[:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r["near_edited"] == pytest.approx(likeness(r["fingerprint"], r["edited_fingerprint"]))
        assert r["near_next"] == pytest.approx(likeness(r["fingerprint"], got[after]["fingerprint"]))


def test_benchmark_passages_and_search(spark, folder):
    items = [(1, PASSAGE), (2, words(4, 12, 300)), (3, None)]
    got = _rows(jobs.benchmark_passages(spark, folder))
    for i, text in TEXTS.items():
        if i == 58:
            continue
        n, hit, ids = passages(text, items)
        assert tuple(got[i]) == (i, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0)
    assert got[56]["n_hit"] >= 40 and got[4]["contaminated"]
    assert sorted(map(tuple, jobs.benchmark_search(spark, folder).collect()), key=str) == ranked(list(TEXTS.items()), items, 50)


def test_document_secrets(spark, folder):
    patterns = {"assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6),
                "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20), "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)}
    got = _rows(jobs.document_secrets(spark, folder))
    for i, text in TEXTS.items():
        found = [(m.start(), at, f"{kind}:{m.start()}:{m.end()}") for at, (kind, (p, good)) in enumerate(patterns.items()) for m in p.finditer(text or "") if good(m)]
        base = [s for *_, s in sorted(found)]
        counts = Counter(s.split(":")[0] for s in base)
        assert tuple(got[i])[:4] == (i, counts["assign"], counts["access"], counts["hex"])
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest() and set(base) <= set(got[i]["spans"].split(",")) | {""}
    assert got[57]["n_assign"] == 1 and "copy:" in got[57]["spans"]


def test_near_duplicate_documents(spark, folder):
    sets = {}
    for i, text in TEXTS.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} - {()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = jobs.near_duplicate_documents(spark, folder).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert group[54] == 3


def test_quality_mix_and_audit(spark, folder):
    scores = _rows(jobs.quality_scores(spark, folder))
    assert set(scores) == set(TEXTS) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in scores.values())
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in scores.items())

    mixed = _rows(jobs.mixed_documents(spark, folder))
    sizes, taken = Counter(), Counter()
    for i, text in TEXTS.items():
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert mixed[i]["size"] == n and mixed[i]["taken"] <= 3 * n
        sizes[i % 3] += n
        taken[i % 3] += mixed[i]["taken"]
    for i, r in mixed.items():
        assert r["source_size"] == sizes[i % 3] and taken[i % 3] == pytest.approx(r["target"], rel=0.02)

    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(40)]
    want = audit([(i, t, ["b", "a", None][i % 3]) for i, t in TEXTS.items()], labels)
    assert sorted(map(tuple, jobs.filter_interactions(spark, folder).collect())) == want
