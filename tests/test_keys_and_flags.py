import datetime as dt

from pyspark.sql import functions as F

from adega.operators import keys
from adega.session import fresh_folder
from adega.warehouse import Warehouse


def test_serial_keys_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("name"))
    keyed = keys.assign_serial_keys(df.repartition(7), "key", ["name"], start_after=100).collect()
    by_name = sorted(keyed, key=lambda r: r["name"])
    assert [r["key"] for r in by_name] == list(range(101, 5101))


def test_first_per_key_takes_lowest_order(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z"), ("a", 1, "y")], "k string, id int, v string")
    got = sorted(keys.first_per_key(df, ["k"], ["id"]).collect())
    assert [tuple(r) for r in got] == [("a", 1, "y"), ("b", 2, "z")]


def test_insert_if_absent_is_idempotent(spark):
    existing = spark.createDataFrame([("a", None)], "k string, j string")
    new = spark.createDataFrame([("a", None), ("b", "1"), ("a", "1")], "k string, j string")
    got = sorted(tuple(r) for r in keys.insert_if_absent(new, existing, ["k", "j"]).collect())
    assert got == [("a", "1"), ("b", "1")]


def test_copies_of_a_looked_up_table_are_not_broadcast(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("d", None)], "id string, k bigint")
    table = spark.createDataFrame([(1, "x"), (3, "y")], "k bigint, v string")
    for how, expected in (("left", [("a", "x"), ("b", "x"), ("c", None), ("d", None)]), ("inner", [("a", "x"), ("b", "x")])):
        found = keys.spread_lookup(rows, table, "k", "id", how).select("id", "v")
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(tuple(r) for r in found.collect()) == expected


def test_snapshot_replace_is_all_or_nothing(spark):
    wh = Warehouse(spark, fresh_folder(spark, "wh-test"))
    wh.replace(spark.createDataFrame([(1, None, 0)], "utilizador_id bigint, cluster int, x int")
               .select("utilizador_id", "cluster", F.lit(None).cast("timestamp_ntz").alias("atualizado_em")),
               "utilizador_segmento")
    wh.replace(spark.createDataFrame([(2, 1)], "utilizador_id bigint, cluster int")
               .withColumn("atualizado_em", F.lit(None).cast("timestamp_ntz")), "utilizador_segmento")
    assert [r["utilizador_id"] for r in wh.read("utilizador_segmento").collect()] == [2]
    assert wh.read("venda").count() == 0
