import datetime as dt
import json
import os

from pyspark.sql import functions as F

from adega.plans import cleaning, language, sentiment, silver
from adega.session import fresh_folder
from adega.streaming import jobs as streams


def _write(path, content):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(content)


def test_scoring_stream_spreads_the_rows_of_one_file(spark):
    # Made-up submissions.
    posts = [(f"p{i}", dt.datetime(2024, 1, 1), json.dumps({"email": f"a{i}@example.com", "comentarios": "muito bom", "classificacao": 9})) for i in range(60)]
    schema = "post_id string, recebido_em timestamp_ntz, corpo string"
    root = fresh_folder(spark, "score-test")
    spark.createDataFrame(posts, schema).coalesce(1).write.parquet(f"{root}/src")
    users = spark.createDataFrame([(7, "a3@example.com")], "utilizador_id bigint, email string")
    weights = spark.createDataFrame([("bom", -1.0, 0.0, 1.0, 5)], "token string, negative double, neutral double, positive double, ocorrencias bigint")
    resources = cleaning.TextResources(language.LanguageDetector(weights, []))
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        streams.clean_and_score(spark, f"{root}/src", spark.read.parquet(f"{root}/src").schema, users, resources,
                                sentiment.TokenScorer(weights), f"{root}/clean", f"{root}/log", f"{root}/ckpt")
    finally:
        spark.conf.set(name, old)
    assert spark.read.parquet(f"{root}/clean").select("_metadata.file_path").distinct().count() > 1
    log = spark.read.parquet(f"{root}/log").collect()
    assert len(log) == 60 and {r["sentimento"] for r in log} == {"POSITIVO"}
    assert [r["origin_id"] for r in log if r["utilizador_id"] == 7] == ["p3"]


def test_sales_stream_equals_batch_after_restart(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/venda_bronze.parquet")
    masters = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("utilizador", "loja", "produto", "metodo_pagamento")}
    root = fresh_folder(spark, "stream-test")
    src, out, rej, ckpt = f"{root}/src", f"{root}/out", f"{root}/rej", f"{root}/ckpt"
    halves = [raw.where(F.col("ingerido_em") < "2024-07-01"), raw.where(F.col("ingerido_em") >= "2024-07-01")]
    for i, half in enumerate(halves):
        half.repartition(3).write.parquet(f"{src}/part{i}")
    schema = raw.schema
    streams.sales_to_silver(spark, f"{src}/part0", schema, masters, out, rej, ckpt, max_files=1)
    # a restart from the same checkpoint with nothing new adds nothing
    streams.sales_to_silver(spark, f"{src}/part0", schema, masters, out, rej, ckpt, max_files=1)
    got = spark.read.parquet(out).unionByName(spark.read.parquet(rej)).select(*silver.SALES_COLUMNS)
    want = silver.type_sales(halves[0], masters)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
