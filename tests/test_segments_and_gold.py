import datetime as dt

from pyspark.sql import functions as F

from adega import jobs
from adega.plans import gold
from adega.plans.chain import Chain
from adega.session import fresh_folder
from adega.tables import RawTables
from adega.warehouse import Warehouse


def _check_invariants(points, clusters, cols, k=4):
    assign = {r["utilizador_id"]: r["cluster"] for r in clusters}
    assert set(assign) == set(points) and set(assign.values()) == set(range(k))
    centres = {}
    for c in range(k):
        members = [points[u] for u, a in assign.items() if a == c]
        centres[c] = [sum(m[i] for m in members) / len(members) for i in range(len(cols))]
    firsts = sorted(range(k), key=lambda c: min(u for u, a in assign.items() if a == c))
    assert firsts == list(range(k))
    for u, p in points.items():
        d = [sum((p[i] - centres[c][i]) ** 2 for i in range(len(cols))) for c in range(k)]
        assert d[assign[u]] <= min(d) + 1e-9


def test_calendar_row(spark):
    day = [r for r in gold.calendar(spark, dt.date(2025, 11, 20), dt.date(2025, 11, 25)).collect()
           if r["date_key"] == 20251123][0]
    assert (day["dia_da_semana"], day["nome_do_mes"], day["semestre"], day["half_year"], day["flag_fim_de_semana"],
            day["flag_dia_de_semana"], day["flag_feriado"]) == (7, "November", 4, 2, True, False, False)
    assert gold.calendar(spark, dt.date(2010, 1, 1), dt.date(2099, 12, 31)).count() == 32872


def test_gold_rerun_adds_nothing_and_totals_match(spark, sf001):
    c = Chain(spark, RawTables(spark, sf001))
    wh = Warehouse(spark, fresh_folder(spark, "gold-test"))
    first = jobs.load_dimensions(c, wh)
    jobs.run_fact_sales(c, wh)
    again = jobs.load_dimensions(c, wh)
    added, _ = jobs.run_fact_sales(c, wh)
    assert all(v == 0 for v in again.values()) and added == 0 and first["dim_date"] == 1826
    facts = wh.read("ft_vendas")
    assert facts.count() == facts.select("bronze_id").distinct().count()
    sales = c.sales_with_value()
    fact_ids = facts.select("bronze_id")
    expected = sales.join(fact_ids, "bronze_id").agg(F.sum("valor")).first()[0]
    assert abs(facts.agg(F.sum("valor_venda")).first()[0] - expected) < 1e-6
    rejected = wh.read("ft_vendas_rejeitada").count()
    assert facts.count() + rejected == sales.count()
    prod = wh.read("dim_produto")
    assert prod.count() == prod.select("nome").distinct().count()
    # a product name held by several ids takes the attributes of the lowest id
    raw = c.raw.produto
    lowest = raw.groupBy("produto").agg(F.min("produto_id").alias("produto_id")).join(raw, ["produto", "produto_id"])
    mism = (prod.join(lowest, prod["nome"] == lowest["produto"])
            .where(~prod["safra"].eqNullSafe(lowest["safra"]) | ~prod["regiao"].eqNullSafe(lowest["regiao"])).count())
    assert mism == 0


def test_rollup_subtotals_reconcile(spark, sf0001):
    r = jobs.sales_rollup(spark, sf0001).collect()
    total = [x for x in r if x["nivel"] == 3][0]
    years = [x for x in r if x["nivel"] == 2]
    assert abs(sum(x["valor_venda"] for x in years) - total["valor_venda"]) < 1e-6
    assert sum(x["n_vendas"] for x in years) == total["n_vendas"]
    for y in years:
        months = [x for x in r if x["nivel"] == 0 and x["ano"] == y["ano"]]
        assert sum(x["n_vendas"] for x in months) == y["n_vendas"]


def _small_users(spark):
    """Two accounts of one made-up person and one of another."""
    born = dt.datetime(1990, 5, 1)
    return spark.createDataFrame([(2, "Ana", born, "F", "R"), (3, "Ana", born, "F", "R"), (4, "Rui", born, "M", "R")],
                                 "utilizador_id bigint, nome string, data_nascimento timestamp_ntz, genero string, regiao string")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_users_find_their_members_without_a_broadcast(spark):
    wh, users = Warehouse(spark, fresh_folder(spark, "key-map")), _small_users(spark)
    gold.load_dimension(wh, "dim_utilizador", gold.user_members(users))
    found = gold.user_key_map(wh, users)
    assert "Broadcast" not in _plan(found)
    assert sorted(tuple(r) for r in found.collect()) == [(2, 1), (3, 1), (4, 2)]


def test_members_find_their_segments_without_a_broadcast(spark):
    wh, users = Warehouse(spark, fresh_folder(spark, "member-segments")), _small_users(spark)
    gold.load_dimension(wh, "dim_utilizador", gold.user_members(users))
    segs = spark.createDataFrame([(2, 0), (3, 1), (4, 2)], "utilizador_id bigint, cluster int").withColumn("atualizado_em", F.current_timestamp())
    found = gold.member_segments(wh, users, segs)
    assert "Broadcast" not in _plan(found)
    assert sorted((r["utilizador_key"], r["nome"], r["cluster"]) for r in found.collect()) == [(1, "Ana", 0), (2, "Rui", 2)]
