"""Documents with changing keys, columns added to a table later, and words looked up in a dictionary."""
import datetime as dt
import json

from pyspark.sql import functions as F

from adega import jobs
from adega.operators import keys
from adega.plans import language, silver
from adega.session import fresh_folder
from adega.sources.documents import collection_table, read_documents, scan_documents
from adega.tables import RawTables
from adega.warehouse import Warehouse


def test_every_key_of_a_collection_is_found(spark, tmp_path):
    many = [{"_id": f"{i:05d}", "a": "x"} for i in range(3000)]
    odd = ['{"_id": "o1", "a": "", "b": "null", "c": null, "d": true, "e": [1, 2, "ç"], "f": {"g": 1}, "h": 7, "i": " \\n\\"é"}',
           '{"_id": {"$oid": "65f0"}, "a": "1", "a": "2"}', "", "not a document", '{"_id": "empty"}']
    (tmp_path / "one").mkdir()
    (tmp_path / "one" / "part.json").write_text("\n".join([*map(json.dumps, many), *odd, '{"_id": "rare", "only here": "1"}']), encoding="utf-8")
    (tmp_path / "two").mkdir()
    (tmp_path / "two" / "part.json").write_text('{"_id": "z"}\n')
    scanned = scan_documents(read_documents(spark, {n: str(tmp_path / n) for n in ("one", "two")}))
    got = {(r["collection"], r["documento_id"]): r["campos"] for r in scanned.collect()}
    names = ["a", "b", "c", "d", "e", "f", "h", "i", "only here"]
    assert len(got) == 3006
    assert all(set(v) == set(names) for (c, _), v in got.items() if c == "one")
    assert got["one", "o1"] == dict(zip(names, ["", "null", None, "true", '[1,2,"ç"]', '{"g":1}', "7", ' \n"é', None]))
    assert got["one", "65f0"]["a"] == "1" and set(got["one", None].values()) == set(got["one", "empty"].values()) == {None}
    assert got["two", "z"] == {}
    table = collection_table(scanned, "one")
    assert table.columns == ["documento_id", *names] and table.where("`only here` = '1'").first()["documento_id"] == "rare"


def test_documents_of_a_table_hold_its_values(spark, odd_dir, tmp_path):
    rows = RawTables(spark, odd_dir).feed_bronze.select("_id", "titulo", "sumario", "data_publicacao", "extracted")
    rows.select(F.to_json(F.struct("*")).alias("value")).write.text(str(tmp_path / "feeds"))
    scanned = scan_documents(read_documents(spark, {"feeds": str(tmp_path / "feeds")}))
    want = [(r["_id"], r["titulo"], r["sumario"], r["data_publicacao"] and json.dumps(r["data_publicacao"], separators=(",", ":")),
             r["extracted"] if r["extracted"] is None else str(r["extracted"]).lower()) for r in rows.collect()]
    got = [(r["documento_id"], *(r["campos"][c] for c in rows.columns[1:])) for r in scanned.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_absent_columns_get_defaults_and_nulls_stay(spark):
    wh = Warehouse(spark, fresh_folder(spark, "defaults"))
    then, run = dt.datetime(2025, 5, 1), dt.datetime(2026, 1, 1)
    wh.append(spark.createDataFrame([("old",)], "object_id string"), "website_feedback")
    wh.append(spark.createDataFrame([("new", None, None, None), ("full", then, "form", True)],
                                    "object_id string, datahora timestamp_ntz, source string, extracted boolean"), "website_feedback")
    got = {r["object_id"]: (r["datahora"], r["source"], r["extracted"]) for r in jobs.stored_feedback(wh, run).collect()}
    assert got == {"old": (run, "website feedback", False), "new": (None, None, None), "full": (then, "form", True)}
    assert wh.read("website_feedback").where("source = 'website feedback' and datahora is null").count() == 1


def test_stop_words_of_the_texts_language(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    lists = {lang: {r["palavra"] for r in raw.forma_palavra.where("vazia").collect() if r["idioma"] == lang} for lang in ("en", "pt")}
    want = [(r["amostra_id"], [w for w in (r["texto"] or "").lower().split() if w not in lists["en" if r["idioma"] == "en" else "pt"]])
            for r in raw.amostra_rotulada.collect()]
    got = [(r["amostra_id"], r["palavras"]) for r in jobs.remove_stopwords(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(len(w) for _, w in want)
    again = spark.createDataFrame([(w, "pt") for _, w in got], "w array<string>, l string").where("l = 'pt'")
    kept = language.remove_stopwords(again, "w", "l", language.stop_lists(raw.forma_palavra).where("lang = 'none'"))
    assert kept.count() == len(got)


def test_sales_of_one_buyer_are_spread(spark, sf001):
    raw = RawTables(spark, sf001)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        hot = spark.range(10_000).select(F.lit(2).cast("long").alias("utilizador_id"), F.col("id").cast("string").alias("bronze_id"))
        found = keys.spread_lookup(hot, raw.utilizador.select("utilizador_id", "nome"), "utilizador_id", "bronze_id")
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == 10_000 and max(per_task) < 10_000
        masters = {"utilizador": raw.utilizador}
        typed = silver.type_sales(raw.venda_bronze, masters)
        largest = typed.where("utilizador_id = 2").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < typed.where("utilizador_id = 2").count()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_numbers_follow_the_keys_and_skip_known_ones(spark):
    rows = spark.range(500).select((F.col("id") % 7).alias("a"), F.col("id").cast("string").alias("b"), F.repeat(F.lit("x"), F.lit(50)).alias("text"))
    known = rows.where("a = 3").select("a", "b")
    got = keys.number_by_keys(rows.repartition(5), "n", ["a", "b"], 10, known).collect()
    want = sorted((r["a"], r["b"]) for r in rows.where("a <> 3").collect())
    assert [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["n"])] == want
    assert sorted(r["n"] for r in got) == list(range(11, 11 + len(want)))


def test_finished_ids_are_added_and_compacted(spark, monkeypatch):
    from adega import warehouse
    from adega.plans import cleaning

    monkeypatch.setattr(warehouse, "COMPACT_FILES", 6)
    wh = Warehouse(spark, fresh_folder(spark, "finished"))
    for run in range(8):
        ids = spark.createDataFrame([(f"{k}",) for k in range(run * 3, run * 3 + 4)], "r_id string")
        cleaning.mark_done(wh, "venda", ids, dt.datetime(2026, 1, 1 + run))
    done = {r["r_id"]: r["feito_em"].day for r in wh.read("venda_estado").collect()}
    assert len(done) == wh.read("venda_estado").count() == 25 and done["3"] == 1 and done["4"] == 2
    assert len(wh.read("venda_estado").inputFiles()) < 8


def test_what_models_send_to_tasks_has_one_size(spark):
    from adega.plans import token_model

    texts = [(f"w{k} w{k + 1} good", "a") for k in range(3000)] + [(f"v{k} v{k + 1} bad", "b") for k in range(3000)]
    weights = token_model.train_weights(spark.createDataFrame(texts, "t string, c string"), "t", "c", ["a", "b"])
    assert weights.count() > 5000
    tokens = spark.createDataFrame([(["good", "w7"],), (["bad"],), ([],), (None,)], "x array<string>")
    got = [r[0] for r in tokens.select(token_model.text_logits(F.col("x"), weights, ["a", "b"])).collect()]
    assert got[0][0] > got[0][1] and got[1][0] < got[1][1] and got[2] is None and got[3] is None
