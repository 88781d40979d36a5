"""Loads of pending rows: split input, reruns, a failing source, and strict cells."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from adega import jobs
from adega.plans import cleaning
from adega.plans.chain import Chain
from adega.session import fresh_folder
from adega.sources.feedback import parse_feedback, valid_email, validate_feedback
from adega.tables import RawTables
from adega.warehouse import Warehouse

RUN = dt.datetime(2026, 1, 1)
SILVER = {"venda": "vendas", "file_csv_comentarios": "comentarios", "feeds_rss": "feeds"}


def _load(chain, wh, until=None, hour=0):
    raw = chain.raw
    rows = [raw.venda_bronze, raw.comentario_bronze, raw.feed_bronze]
    if until is not None:
        times = ["ingerido_em", "ingerido_em", F.to_timestamp_ntz("datahora")]
        rows = [df.where((F.col(t) if isinstance(t, str) else t) < until) for df, t in zip(rows, times)]
    return jobs.run_bronze_to_silver(chain, wh, *rows, RUN + dt.timedelta(hours=hour))


def test_split_runs_load_the_rows_of_one_run(spark, sf0001):
    chain = Chain(spark, RawTables(spark, sf0001))
    whole, split = (Warehouse(spark, fresh_folder(spark, n)) for n in ("whole", "split"))
    once = _load(chain, whole)
    _load(chain, split, F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))
    _load(chain, split, hour=1)
    assert set(_load(chain, split, hour=2).values()) == {(0, 0, 0)}
    for table, source in SILVER.items():
        want, got = ([r[0] for r in wh.read(table).select("bronze_id").collect()] for wh in (whole, split))
        assert sorted(got) == sorted(want) and len(want) == once[source][1]


def test_a_failing_source_does_not_stop_the_others(spark, sf0001):
    chain = Chain(spark, RawTables(spark, sf0001))
    wh = Warehouse(spark, fresh_folder(spark, "broken"))
    broken = chain.raw.comentario_bronze.withColumn("texto", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(ExceptionGroup):
        jobs.run_bronze_to_silver(chain, wh, chain.raw.venda_bronze, broken, chain.raw.feed_bronze, RUN)
    assert wh.read("venda").count() > 0 and wh.read("feeds_rss").count() > 0
    assert wh.read("file_csv_comentarios").count() == 0 and not wh.exists("comentario_bronze_flags")


def test_row_counts_are_those_of_the_pending_rows(spark, sf0001):
    loaded = {r["fonte"]: tuple(r)[1:] for r in jobs.bronze_to_silver(spark, sf0001).collect()}
    counts = {r["etapa"]: tuple(r)[1:] for r in jobs.stage_row_counts(spark, sf0001).collect()}
    n, written, rejected = counts.pop("feedback")
    assert counts == loaded
    assert n == written + rejected == RawTables(spark, sf0001).feedback_post.count()


def test_a_second_run_cleans_and_scores_nothing(spark, sf0001):
    chain = Chain(spark, RawTables(spark, sf0001))
    wh = Warehouse(spark, fresh_folder(spark, "scored"))
    first = jobs.write_sentiment_log(chain, wh).count()
    assert jobs.clean_new(chain, wh, ["feeds", "comentarios"]).count() == 0
    assert jobs.write_sentiment_log(chain, wh).count() == first > 0
    for table, _, _, parent in cleaning.SOURCES.values():
        assert wh.read(f"{parent}_estado").count() == wh.read(f"{table}_estado").count() == wh.read(table).count()


def test_the_last_words_of_a_long_text_count(spark, sf001):
    scorer = Chain(spark, RawTables(spark, sf001)).scorer
    word = scorer.weights.orderBy(F.desc("negative")).first()["token"]
    df = spark.createDataFrame([("zzzz " * 299 + word,), ("zzzz " * 300,)], "t string")
    assert [r["sentimento"] for r in scorer.score(df, "t").collect()] == ["NEGATIVO", "NEUTRO"]


def test_words_are_reduced_by_the_language_of_the_row(spark):
    from adega.plans import language

    forms = spark.createDataFrame(
        [(2, "pt", "vinhos", "outro", None), (1, "pt", "vinhos", "vinho", "vinh"), (3, "en", "wines", "", "wine"), (4, "es", "vinos", "vino", None)],
        "forma_id long, idioma string, palavra string, lema string, raiz string")
    df = spark.createDataFrame([(["vinhos", "wines"], "pt"), (["wines", "vinhos"], "en"), (["vinos"], "es"), (None, "pt")],
                               "t array<string>, l string")
    got = [r["t"] for r in language.lemmatize(df, "t", "l", language.word_forms(forms)).collect()]
    assert got == [["vinho", "wines"], ["wine", "vinhos"], ["vinos"], None]


def test_cells_and_addresses_end_where_their_pattern_ends(spark):
    from adega.functions import cells, text

    one = spark.range(1)
    value = one.select(cells.parse_integer(F.lit("7\n")), cells.parse_decimal(F.lit("7.5\n")), cells.parse_timestamp(F.lit("2024-01-01\n")),
                       cells.parse_ingest_time(F.lit("2024-01-01 00:00:00\n")), text.fold_accents(F.lit("a ")),
                       valid_email(F.lit("a@b.c\n"))).first()
    assert list(value) == [None, None, None, None, "a", False]


def test_a_body_is_one_object(spark):
    # The submissions are made up for the test.
    good = '{"email": "a@b.pt", "comentarios": "x", "classificacao": 3}'
    bodies = [good, good + good, good + "," + good, good + ', "b": 1', good.replace('"x"', '"\\n\\t"')]
    posts = spark.createDataFrame([(str(i), RUN, b) for i, b in enumerate(bodies)], "post_id string, recebido_em timestamp_ntz, corpo string")
    got = {r["post_id"]: (r["parsed"], r["reasons"]) for r in validate_feedback(parse_feedback(posts)).collect()}
    assert got == {"0": (True, []), "1": (False, ["body"]), "2": (False, ["body"]), "3": (False, ["body"]), "4": (True, ["comentarios"])}
