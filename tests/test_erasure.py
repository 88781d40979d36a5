"""Erasing inactive customers from a small warehouse.  The people are made up for the test."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from adega import erasure
from adega.plans import gold
from adega.session import fresh_folder
from adega.warehouse import Warehouse

CUT = dt.date(2025, 1, 1)
OLD, NEW = dt.datetime(2024, 12, 31, 23), dt.datetime(2025, 1, 1)


@pytest.fixture
def warehouse(spark):
    wh = Warehouse(spark, fresh_folder(spark, "erasure"))
    born = dt.datetime(1990, 5, 1)
    users = [(1, "Desconhecido", "", born), (2, "Ana", "ana@x.pt", born), (3, "Rui", "rui@x.pt", born), (4, "rui ", "r@x.pt", born), (5, "Eva", None, born),
             (6, "Ivo", " IVO@x.pt", born), (7, "Zoe", "zoe@x.pt", born)]
    wh.replace(spark.createDataFrame([(*u, "F", "R") for u in users], wh.read("utilizador").schema), "utilizador")
    # Rui buys late with a second account, Ivo only wrote late, Eva and Zoe did nothing, Ana stopped in time.
    sales = [("s1", 2, OLD), ("s2", 3, OLD), ("s3", 4, NEW), ("s4", 1, OLD), ("s5", 2, OLD)]
    wh.append(spark.createDataFrame([(k, i, u, t, 1, 1, 2, 5.0, 1, "", False) for k, (i, u, t) in enumerate(sales)], wh.read("venda").schema), "venda")
    wh.append(spark.createDataFrame([(1, "c1", 2, 1, 1, OLD, "bom", OLD, False), (2, "c2", 77, 1, 1, NEW, "mau", OLD, False)],
                                    wh.read("file_csv_comentarios").schema), "file_csv_comentarios")
    posts = [("p1", "ivo@x.pt", NEW), ("p2", "ANA@x.pt", OLD), ("p3", "nobody@x.pt", OLD)]
    wh.append(spark.createDataFrame([(k, i, e, "x", 5, t, "web", False) for k, (i, e, t) in enumerate(posts)], wh.read("website_feedback").schema), "website_feedback")
    wh.append(spark.createDataFrame([("b1", "f", "2.0", "s"), ("b2", "f", "3", "s"), ("b3", "f", "x", "s")], "_id string, ficheiro string, utilizador_id string, comentario string"),
              "bronze_vendas")
    return wh


def _check(wh):
    assert [r["utilizador_id"] for r in wh.read("utilizador").sort("utilizador_id").collect()] == [1, 3, 4, 6]
    assert [r["utilizador_id"] for r in wh.read("venda").sort("bronze_id").collect()] == [1, 3, 4, 1, 1]
    assert [r["utilizador_id"] for r in wh.read("file_csv_comentarios").sort("bronze_id").collect()] == [1, 77]
    assert [r["email"] for r in wh.read("website_feedback").sort("object_id").collect()] == ["ivo@x.pt", "", "nobody@x.pt"]
    assert [r["utilizador_id"] for r in wh.read("bronze_vendas").sort("_id").collect()] == ["1", "3", "x"]


def test_inactive_people_leave_every_table(warehouse):
    got = erasure.erase_inactive(warehouse, CUT)
    assert got == {"venda": 2, "file_csv_comentarios": 1, "bronze_vendas": 1, "website_feedback": 1, "utilizador": 3}
    _check(warehouse)
    assert set(erasure.erase_inactive(warehouse, CUT).values()) == {0}
    _check(warehouse)
    assert erasure.erase_inactive(warehouse, dt.date(2025, 1, 2))["utilizador"] == 3


def test_accounts_meet_their_people_without_a_broadcast(warehouse):
    gone = erasure.inactive_accounts(*(warehouse.read(t) for t in ("utilizador", "venda", "file_csv_comentarios", "website_feedback")), CUT)
    joins = [x for x in gone._jdf.queryExecution().executedPlan().toString().splitlines() if "BroadcastHashJoin" in x]
    assert not [x for x in joins if "Inner" in x]
    assert sorted(r["utilizador_id"] for r in gone.collect()) == [2, 5, 7]


def test_facts_go_to_the_unknown_member(spark, warehouse):
    wh = warehouse
    wh.append(gold.user_members(wh.read("utilizador")).select(F.monotonically_increasing_id().alias("utilizador_key"), "nome", "regiao", "data_nascimento", "sexo"), "dim_utilizador")
    key = {r["nome"]: r["utilizador_key"] for r in wh.read("dim_utilizador").collect()}
    facts = [("s1", key["Ana"], 2024), ("s3", key["rui "], 2025)]
    schema = wh.read("ft_vendas").schema
    wh.append(spark.createDataFrame([(i, 1, k, 1, 1, 1, 1.0, 0.0, 0.1, y) for i, k, y in facts], schema), "ft_vendas", ["ano"])
    got = erasure.erase_inactive(wh, CUT)
    assert got["ft_vendas"] == 1 and got["dim_utilizador"] == 3
    wh.append(spark.createDataFrame([("s9", 1, 5, 1, 1, 1, 1.0, 0.0, 0.1, 2025)], schema), "ft_vendas", ["ano"])
    assert {r["bronze_id"]: r["utilizador_key"] for r in wh.read("ft_vendas").collect()} == {"s1": key["Desconhecido"], "s3": key["rui "], "s9": 5}
    assert {r["nome"] for r in wh.read("dim_utilizador").collect()} == {"Desconhecido", "Rui", "rui ", "Ivo"}


def test_a_stopped_erasure_is_finished(warehouse, monkeypatch):
    replace = Warehouse.replace

    def stop(self, df, name, *args):
        if name == "website_feedback":
            raise OSError("stopped")
        return replace(self, df, name, *args)

    monkeypatch.setattr(Warehouse, "replace", stop)
    with pytest.raises(OSError, match="stopped"):
        erasure.erase_inactive(warehouse, CUT)
    monkeypatch.setattr(Warehouse, "replace", replace)
    assert erasure.erase_inactive(warehouse, CUT)["website_feedback"] == 1
    _check(warehouse)
