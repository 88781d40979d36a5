import math

from pyspark.sql import functions as F

from adega import jobs
from adega.plans import language, sentiment, token_model
from adega.tables import RawTables


def test_label_from_logits(spark):
    rows = [([0.0, 0.0, 0.0], "x"), ([0.0, 0.0, math.log(2)], "x"), ([5.0, 1.0, 1.0], " "), ([1.0, 1.0, 0.0], None)]
    df = spark.createDataFrame(rows, "logits array<double>, t string")
    label, score = sentiment.label_from_logits(F.col("logits"), F.col("t"))
    got = [(r[0], round(r[1], 6)) for r in df.select(label, score).collect()]
    assert got == [("NEGATIVO", round(1 / 3, 6)), ("POSITIVO", 0.5), ("NEUTRO", 0.0), ("NEUTRO", 0.0)]


def _held_out_accuracy(spark, folder):
    sample = RawTables(spark, folder).amostra_rotulada.where("sentimento IS NOT NULL")
    weights = sentiment.train_sentiment_weights(sample)
    _, test = token_model.split_sample(sample, sentiment.SPLIT_SEED, 0.8, "amostra_id")
    scored = sentiment.TokenScorer(weights).score(test.withColumnRenamed("sentimento", "want"), "texto").select(
        F.col("sentimento").alias("pred"), F.col("want").alias("sentimento"))
    acc = scored.select(F.avg((F.col("pred") == F.col("sentimento")).cast("double"))).first()[0]
    majority = test.groupBy("sentimento").count().agg(F.max("count")).first()[0] / test.count()
    return acc, majority


def test_sentiment_model_held_out(spark, sf001):
    acc, majority = _held_out_accuracy(spark, sf001)
    assert acc >= 0.70 and acc > majority


def test_sentiment_model_is_reproducible(spark, sf001):
    a = jobs.sentiment_model_train(spark, sf001).orderBy("token").collect()
    b = jobs.sentiment_model_train(spark, sf001).orderBy("token").collect()
    assert a == b and len(a) > 0


def test_language_detection_held_out(spark, sf001):
    raw = RawTables(spark, sf001)
    pred = jobs.detect_language(spark, sf001)
    _, test = token_model.split_sample(raw.amostra_rotulada, sentiment.SPLIT_SEED, 0.8, "amostra_id")
    joined = test.join(pred, "amostra_id")
    acc = joined.select(F.avg((F.col("idioma_previsto") == F.col("idioma")).cast("double"))).first()[0]
    assert acc >= 0.95
    assert pred.count() == raw.amostra_rotulada.count()


def test_detection_short_text_and_case(spark, sf001):
    detector = language.LanguageDetector.fit(RawTables(spark, sf001).amostra_rotulada)
    df = spark.createDataFrame([("1", "ok"), ("2", "  "), ("3", "O VINHO ESTAVA ÓTIMO"), ("4", "o vinho estava ótimo"),
                                ("5", "qqqq zzzz")], "k string, t string")
    got = {r["k"]: r["l"] for r in detector.detect(df, ["t"], ["l"]).collect()}
    assert got["1"] == "auto" and got["2"] == "auto" and got["5"] == "auto"
    assert got["3"] == got["4"] == "pt"


def test_normalize_lang_code(spark):
    df = spark.createDataFrame([("PT-BR",), ("zh",), ("fr-CA",), ("german",), ("xx",), ("",), (None,), ("FR",)], "t string")
    code = language.normalize_lang_code("t", language.languages_table(spark))
    assert [r[0] for r in df.select(code).collect()] == ["pt", "zh-CN", "fr", "de", "auto", "auto", "auto", "fr"]


def test_translation_table_fallbacks(spark):
    df = spark.createDataFrame([("hello", "en"), ("olá", "pt"), ("bonjour", "fr"), ("", "en"), ("nada", "es")],
                               "t string, l string")
    table = spark.createDataFrame([("en", "pt", "hello", "olá"), ("auto", "pt", "bonjour", "bom dia")],
                                  "src_lang string, target_lang string, text string, translated string")
    got = [(r["t"], r["_untranslated"]) for r in language.translate(df, "t", "l", table).orderBy("l", "t").collect()]
    assert sorted(got) == sorted([("olá", False), ("olá", False), ("bom dia", False), ("", False), ("nada", True)])


def test_translations_are_not_broadcast(spark):
    df = spark.createDataFrame([(1, "hola", "es"), (2, "hola", "es"), (3, "hola", "fr"), (4, "hola", "pt"), (5, None, "es"), (6, "hola", None), (7, "", "es")],
                               "k int, t string, l string")
    table = spark.sql("""select * from values ('es', 'pt', 'hola', 'olá'), ('auto', 'pt', 'hola', 'oi'), ('es', 'en', 'hola', 'hello'), ('es', 'pt', null, 'x')
                         as t(src_lang, target_lang, text, translated)""")
    found = language.translate(df, "t", "l", table)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.columns == ["k", "t", "l", "_untranslated"]
    assert [r["t"] for r in found.orderBy("k").collect()] == ["olá", "olá", "oi", "hola", None, "hola", ""]


def test_lemmatize_keeps_order(spark):
    df = spark.createDataFrame([("1", ["vinhos", "bons", "x", "vinhos"])], "k string, toks array<string>").withColumn("l", F.lit("pt"))
    forms = spark.createDataFrame([("pt", "vinhos", "vinho", "vinh"), ("pt", "bons", None, "bom")],
                                  "lang string, token string, lemma string, stem string")
    assert language.lemmatize(df, "toks", "l", forms).first()["toks"] == ["vinho", "bom", "x", "vinho"]
