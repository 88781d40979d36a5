"""Reports about customers, products and feeds against plain Python over the same rows."""
import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from adega import jobs
from adega.operators.quality import profile_columns
from adega.tables import RawTables


def _accepted(spark, folder):
    return [r for r in jobs.load_sales(spark, folder).collect() if not r["reasons"]]


def test_cohorts(spark, sf0001):
    sales = _accepted(spark, sf0001)
    first = {}
    for s in sales:
        month = s["datahora"].year * 12 + s["datahora"].month
        first[s["utilizador_id"]] = min(month, first.get(s["utilizador_id"], month))
    buyers, value = defaultdict(set), Counter()
    for s in sales:
        key = (first[s["utilizador_id"]], s["datahora"].year * 12 + s["datahora"].month - first[s["utilizador_id"]])
        buyers[key].add(s["utilizador_id"])
        value[key] += s["quantidade"] * s["valor_unitario"]
    got = {(r["coorte"].year * 12 + r["coorte"].month, r["meses"]): r for r in jobs.cohort_retention(spark, sf0001).collect()}
    assert set(got) == set(buyers)
    for key, r in got.items():
        assert r["clientes"] == len(buyers[key]) and r["valor"] == pytest.approx(value[key])
        assert r["retencao"] == pytest.approx(len(buyers[key]) / len(buyers[key[0], 0]))


def test_products_bought_together(spark, sf0001):
    baskets = defaultdict(set)
    for s in _accepted(spark, sf0001):
        baskets[s["utilizador_id"]].add(s["produto_id"])
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    got = jobs.product_affinity(spark, sf0001).collect()
    assert {(r[0], r[1]): tuple(r)[2:5] for r in got} == {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert all(r["lift"] == pytest.approx(r[2] * len(baskets) / (r[3] * r[4])) for r in got)


def test_last_purchase_before_feedback(spark, sf001):
    sales = defaultdict(list)
    for s in _accepted(spark, sf001):
        sales[s["utilizador_id"]].append(s)
    users = {r[0]: r[1] for r in jobs.feedback_user_resolution(spark, sf001).collect() if r[1] != 1}
    asked = {r["object_id"]: r for r in jobs.load_feedback(spark, sf001).collect()}
    want = {}
    for key, user in users.items():
        before = sorted((s for s in sales[user] if s["datahora"] <= asked[key]["datahora"]), key=lambda s: s["bronze_id"])
        last = max(before, key=lambda s: s["datahora"], default=None)
        want[key] = (user, last and last["bronze_id"], last and (asked[key]["datahora"].date() - last["datahora"].date()).days)
    got = {r["object_id"]: (r["utilizador_id"], r["bronze_id"], r["dias"]) for r in jobs.feedback_last_purchase(spark, sf001).collect()}
    assert got == want and sum(v[1] is not None for v in want.values()) > 5


def test_profile_of_columns(spark):
    df = spark.createDataFrame([("a", 1, [1]), ("NA", 1, [1]), (" \n", None, None), (None, 2, [2])], "t string, n int, l array<int>")
    got = {r["coluna"]: tuple(r)[2:] for r in profile_columns({"x": df}).collect()}
    assert got == {"t": (4, 1, 1, 1, 3.0, 2), "n": (4, 1, None, None, 2.0, None), "l": (4, 1, None, None, 2.0, None)}


def test_feed_texts(spark):
    from adega.plans import feeds_text

    cols = "_id string, collection string, fonte_url string, idioma string, titulo string, link string, sumario string, datahora string"
    when = "2024-03-05 10:00:00"
    rows = [("1", "c", "u", "pt-BR", "Os Vinhos, bons!", "l", "N/A", when), ("2", "c", "u", "pt-BR", "Os Vinhos, bons!", "l", "N/A", "2024-03-06 10:00:00"),
            ("3", "c", "u", "EN", "The <b>wines</b>", "m", "wines", when), ("4", "c", "u", "de", "The wines", "n", "x", "bad"), ("5", "c", "u", "fr", "N/A", "o", "", when)]
    feeds = spark.createDataFrame(rows, cols)
    forms = spark.createDataFrame([(1, "pt", "vinhos", "vinho", None, False), (2, "pt", "os", None, None, True), (3, "en", "the", None, None, True),
                                   (4, "en", "wines", None, "wine", None)], "forma_id long, idioma string, palavra string, lema string, raiz string, vazia boolean")
    got = {(str(r[0]), r[1], r[2]): (r[3], r[4]) for r in feeds_text.feed_keywords(feeds, forms).collect()}
    month = "2024-03-01"
    assert got == {(month, "pt", "vinho"): (1, 1), (month, "pt", "bons"): (1, 1), (month, "en", "wine"): (2, 1),
                   ("None", "auto", "the"): (1, 1), ("None", "auto", "wines"): (1, 1), ("None", "auto", "x"): (1, 1)}
    memory = spark.createDataFrame([(3, "en", "pt", "the wines", "b"), (2, "en", "pt", "the wines", "os vinhos"), (1, "en", "pt", "the wines", " "),
                                    (4, "auto", "pt", "the wines", "vinhos")],
                                   "traducao_id long, idioma_origem string, idioma_destino string, texto string, traduzido string")
    lines = {tuple(r) for r in feeds_text.translated_headlines(feeds, memory).collect()}
    assert lines == {("en", "the wines", 1, "os vinhos"), ("auto", "the wines", 1, "vinhos")}


def test_jobs_read_the_given_tables(spark, sf0001):
    raw = RawTables(spark, sf0001)
    assert jobs.duplicate_customers(spark, sf0001).count() == raw.utilizador.count()
    assert jobs.profile_bronze(spark, sf0001).count() == sum(len(raw.table(t).columns) for t in ("venda_bronze", "comentario_bronze", "feed_bronze", "feedback_post"))
    assert jobs.feed_keywords(spark, sf0001).count() > 0
    assert jobs.translation_backlog(spark, sf0001).where("traduzido is not null").count() > 0
    assert jobs.translate_if_needed(spark, sf0001).where("traduzido").count() > 0
    assert jobs.lemmatize(spark, sf0001).count() > 0
