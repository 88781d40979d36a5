"""Customer features, facts and reports against plain Python over the rows they start from."""
import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from adega import jobs
from adega.functions.text import clean_basic_text
from adega.streaming import jobs as streams
from adega.session import fresh_folder
from adega.tables import RawTables

RUN = dt.datetime(2026, 1, 1)


def _month(t):
    return dt.date(t.year, t.month, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark, data_dir):
    """The rows of one folder that all later tables are made from."""
    folder = f"{data_dir}/{request.param}"
    raw = RawTables(spark, folder)
    comments = jobs.load_comments(spark, folder)
    return {"folder": folder, "users": raw.utilizador.collect(), "products": {r["produto_id"]: r for r in raw.produto.collect()},
            "methods": {r["metodo_pagamento_id"]: r["metodo_pagamento"] for r in raw.metodo_pagamento.collect()},
            "sales": [r for r in jobs.load_sales(spark, folder).collect() if not r["reasons"]],
            "comments": [r for r in comments.withColumn("limpo", clean_basic_text("texto")).collect() if not r["reasons"]],
            "log": jobs.sentiment_log(spark, folder).collect()}


def test_user_features(spark, data):
    bought, said, logged = defaultdict(list), Counter(r["utilizador_id"] for r in data["comments"]), defaultdict(list)
    for s in data["sales"]:
        bought[s["utilizador_id"]].append(s)
    for r in data["log"]:
        logged[r["utilizador_id"]].append(r["score"])
    want = {}
    for u in data["users"]:
        own, born = bought[u["utilizador_id"]], u["data_nascimento"]
        if own:
            value, scores = sum(s["quantidade"] * s["valor_unitario"] for s in own), logged[u["utilizador_id"]]
            age = born and 2026 - born.year - ((1, 1) < (born.month, born.day))
            regions = {data["products"][s["produto_id"]]["regiao"] for s in own} - {None}
            want[u["utilizador_id"], age] = (
                len(own), sum(s["quantidade"] for s in own), value, value / len(own), (RUN.date() - max(s["datahora"] for s in own).date()).days, len({s["produto_id"] for s in own}), len({s["loja_id"] for s in own}),
                len(regions), sum(scores) / len(scores) if scores else 0, len(scores), said[u["utilizador_id"]])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.user_features(spark, data["folder"]).collect()}
    assert set(got) == set(want) and want and all(got[k] == pytest.approx(v) for k, v in want.items())


def test_segments(spark, data):
    segments = {r["utilizador_id"]: r for r in jobs.segmentation_job(spark, data["folder"]).collect()}
    assert set(segments) == {s["utilizador_id"] for s in data["sales"]} and {r["atualizado_em"] for r in segments.values()} == {RUN}
    assert {r["cluster"] for r in segments.values()} == set(range(4))

    first = {}
    for u in data["users"]:
        if u["data_nascimento"] and u["genero"]:
            key = u["nome"], u["data_nascimento"].date()
            first[key] = min(first.get(key, u["utilizador_id"]), u["utilizador_id"])
    members = {(r["nome"], r["data_nascimento"]): r for r in jobs.dim_segment(spark, data["folder"]).collect()}
    assert set(members) == {k for k, u in first.items() if u in segments}

    report = {r["cluster"]: r for r in jobs.segment_report(spark, data["folder"]).collect()}
    value = sum(s["quantidade"] * s["valor_unitario"] for s in data["sales"])
    assert set(report) == set(range(4)) and sum(r["clientes"] for r in report.values()) == len(segments)
    assert sum(r["valor"] for r in report.values()) == pytest.approx(value) and sum(r["quota"] for r in report.values()) == pytest.approx(1)
    assert sum(r["compras"] for r in report.values()) == len(data["sales"])


def test_facts(spark, data):
    names = {u["utilizador_id"]: (u["nome"], u["data_nascimento"] and u["data_nascimento"].date()) for u in data["users"]}
    members = {(r["nome"], r["data_nascimento"]) for r in jobs.dim_user(spark, data["folder"]).collect()}
    facts = {r["bronze_id"]: r for r in jobs.fact_sales(spark, data["folder"]).collect()}
    want = {s["bronze_id"]: s for s in data["sales"]
            if 2022 <= s["datahora"].year <= 2026 and names[s["utilizador_id"]] in members and data["products"][s["produto_id"]]["regiao"]
            and data["methods"][s["metodo_pagamento_id"]]}
    assert set(facts) == set(want)
    for key, s in want.items():
        assert facts[key]["venda_date_key"] == int(f"{s['datahora']:%Y%m%d}")
        assert facts[key]["valor_iva"] == pytest.approx(0.23 * s["quantidade"] * s["valor_unitario"])
    keys = defaultdict(set)
    for key, s in want.items():
        keys[names[s["utilizador_id"]]].add(facts[key]["utilizador_key"])
    assert all(len(v) == 1 for v in keys.values()) and len(set.union(*keys.values())) == len(keys)

    days = defaultdict(list)
    for key, s in want.items():
        days[tuple(facts[key][c] for c in ("venda_date_key", "utilizador_key", "produto_key", "regiao_key", "metodo_pagamento_key"))].append(facts[key]["valor_venda"])
    grain = {tuple(r)[:5]: r for r in jobs.daily_grain_facts(spark, data["folder"]).collect()}
    assert {k: r["n_vendas"] for k, r in grain.items()} == {k: len(v) for k, v in days.items()}
    assert all(float(grain[k]["valor_venda"]) == pytest.approx(sum(v), abs=0.01 * len(v)) for k, v in days.items())

    mood = {(r["origin"], r["origin_id"]): r for r in jobs.fact_sentiment(spark, data["folder"]).collect()}
    logged = {(r["origin"], r["origin_id"]): r for r in data["log"] if 2022 <= r["datahora"].year <= 2026 and names[r["utilizador_id"]] in members}
    assert set(mood) == set(logged) and all(mood[k]["score"] == pytest.approx(r["score"]) for k, r in logged.items())
    assert len({mood[k]["tipo_sentimento_key"] for k in mood}) == len({r["sentimento"] for r in logged.values()})
    total = [r for r in jobs.sentiment_rollup(spark, data["folder"]).collect() if r["nivel"] == 3]
    assert [r["n"] for r in total] == [len(logged)] and total[0]["soma_score"] == pytest.approx(sum(r["score"] for r in logged.values()))


def test_log_order_and_parts(spark, data):
    order = ["feeds", "comentarios", "feedback", "vendas"]
    rows = sorted(data["log"], key=lambda r: r["sentimento_id"])
    assert [(order.index(r["origin"]), r["origin_id"]) for r in rows] == sorted((order.index(r["origin"]), r["origin_id"]) for r in rows)
    parts = [*jobs.score_text_sources(spark, data["folder"]).collect(), *jobs.score_sales(spark, data["folder"]).collect()]
    assert sorted(tuple(r)[:7] for r in parts) == sorted(tuple(r)[1:8] for r in rows)
    assert Counter(r["origin"] for r in rows)["vendas"] == len(data["sales"])


def test_product_report(spark, data):
    labels = {(r["origin"], r["origin_id"]): r["sentimento"] for r in data["log"]}
    want = defaultdict(lambda: [0, 0, set(), 0, 0, 0, 0, 0])
    clean = {r["bronze_id"]: r["limpo"] for r in spark.createDataFrame([(s["bronze_id"], s["comentario"]) for s in data["sales"]], "bronze_id string, t string")
             .select("bronze_id", clean_basic_text("t").alias("limpo")).collect()}
    texts = [("comentarios", r, r["limpo"]) for r in data["comments"]] + [("vendas", r, clean[r["bronze_id"]]) for r in data["sales"]]
    for s in data["sales"]:
        row = want[s["produto_id"], _month(s["datahora"])]
        row[0] += s["quantidade"] * s["valor_unitario"]
        row[1] += s["quantidade"]
        row[2].add(s["utilizador_id"])
    for origin, r, text in texts:
        if text and r["produto_id"] in data["products"]:
            row = want[r["produto_id"], _month(r["datahora"])]
            row[3] += 1
            row[4] += labels[origin, r["bronze_id"]] == "POSITIVO"
            row[5] += labels[origin, r["bronze_id"]] == "NEGATIVO"
    given = {r["object_id"]: r["datahora"] for r in jobs.load_feedback(spark, data["folder"]).collect()}
    for r in jobs.feedback_last_purchase(spark, data["folder"]).collect():
        if r["produto_id"]:
            row = want[r["produto_id"], _month(given[r["object_id"]])]
            row[6] += 1
            row[7] += r["classificacao"]
    got = {(r["produto_id"], r["mes"]): r for r in jobs.product_report(spark, data["folder"]).collect()}
    assert set(got) == set(want)
    for key, (value, bottles, buyers, *rest, points) in want.items():
        r = got[key]
        assert r["valor"] == pytest.approx(value) and tuple(r)[3:9] == (bottles, len(buyers), *rest)
        assert r["classificacao_media"] == (pytest.approx(points / rest[-1]) if rest[-1] else None)


def test_recommendations(spark, data):
    baskets = defaultdict(set)
    for s in data["sales"]:
        baskets[s["utilizador_id"]].add(s["produto_id"])
    buyers = Counter(p for b in baskets.values() for p in b)
    both = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    like = defaultdict(dict)
    for (a, b), n in both.items():
        like[a][b] = like[b][a] = n / math.sqrt(buyers[a] * buyers[b])
    want = {}
    for user, own in baskets.items():
        points = Counter()
        for p in own:
            points.update({q: x for q, x in like[p].items() if q not in own})
        best = sorted((-round(x, 9), q) for q, x in points.items())[:10]
        want |= {(user, k): (q, pytest.approx(-x, abs=2e-9)) for k, (x, q) in enumerate(best, 1)}
    got = {(r["utilizador_id"], r["posicao"]): (r["produto_id"], r["pontos"]) for r in jobs.product_recommendations(spark, data["folder"]).collect()}
    assert set(got) == set(want)
    assert all(got[k][1] == want[k][1] for k in want) and sum(got[k][0] != want[k][0] for k in want) <= 0.01 * len(want)


def test_forecast_beats_the_last_month(spark, sf001):
    sales = [r for r in jobs.load_sales(spark, sf001).collect() if not r["reasons"]]
    sold = Counter()
    for s in sales:
        sold[s["produto_id"], _month(s["datahora"])] += s["quantidade"]
    got = jobs.demand_forecast(spark, sf001).collect()
    assert len(got) == 6 * RawTables(spark, sf001).produto.count() and all(r["previsto"] >= 0 for r in got)
    off = sum((r["previsto"] - sold[r["produto_id"], r["mes"]]) ** 2 for r in got)
    repeated = sum((sold[r["produto_id"], dt.date(2025, 6, 1)] - sold[r["produto_id"], r["mes"]]) ** 2 for r in got)
    assert math.sqrt(off / repeated) < 0.85


def test_daily_sales_stream_counts_each_line_once(spark, sf0001):
    raw = RawTables(spark, sf0001)
    masters = {n: raw.table(n) for n in ("utilizador", "loja", "produto", "metodo_pagamento")}
    root = fresh_folder(spark, "daily-sales")
    for part, lines in enumerate(raw.venda_bronze.randomSplit([0.5, 0.5], 3)):
        lines.repartition(2).write.mode("append").parquet(f"{root}/source")
        for _ in range(2):  # the second run finds nothing new
            streams.daily_sales(spark, f"{root}/source", lines.schema, masters, f"{root}/out", f"{root}/checkpoint", max_files=2 - part)
    want = defaultdict(lambda: [0, 0, 0])
    for s in jobs.load_sales(spark, sf0001).collect():
        if not s["reasons"]:
            row = want[s["datahora"].date(), s["loja_id"]]
            row[0] += 1
            row[1] += s["quantidade"]
            row[2] += s["quantidade"] * s["valor_unitario"]
    got = {(r["dia"], r["loja_id"]): list(r)[2:] for r in streams.current_daily_sales(spark, f"{root}/out").collect()}
    assert set(got) == set(want) and all(got[k] == pytest.approx(v) for k, v in want.items())
