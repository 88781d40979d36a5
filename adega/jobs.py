"""Runnable jobs.  Each takes ``(spark, folder)``: the folder holds the raw input
tables as Parquet (``<folder>/<table>.parquet``).  A job that writes tables
writes them into a fresh warehouse below the session's working root and
returns what it wrote, read back; the others return their result lazily.

Clock-dependent jobs use fixed defaults (``as_of`` 2026-01-01, ``run_ts``
2026-01-01 00:00) so that reruns give the same output; the underlying plan
functions take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adega import erasure
from adega.functions import cells, text
from adega.operators import flags, keys
from adega.operators.quality import foreign_key_orphans as find_orphans
from adega.operators.quality import key_violations as find_key_violations
from adega.operators.quality import profile_columns
from adega.plans import cleaning, customers, feeds_text, gold, language, products, reports, segments, sentiment, silver
from adega.plans import token_model
from adega.plans.chain import DEFAULT_AS_OF, DEFAULT_RUN_TS, Chain, UNKNOWN_USER
from adega.session import fresh_folder
from adega.sources import bronze, feedback
from adega.tables import RawTables
from adega.warehouse import Warehouse


def _chain(spark: SparkSession, folder: str) -> Chain:
    return Chain(spark, RawTables(spark, folder))


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, name))


# -- customer analytics --------------------------------------------------------------
def _sales_by_known_user(c: Chain) -> DataFrame:
    return segments.of_known_users(segments.sales_by_user(c.sales_of_any_user, c.raw.produto), c.raw.utilizador)


def sales_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's accepted sales: dates, counts, quantity, value, distinct
    products, stores and product regions."""
    return _sales_by_known_user(_chain(spark, folder))


def comments_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted CSV comments per user (ids not checked against users)."""
    return segments.comments_by_user(_chain(spark, folder).accepted_comments)


def sentiment_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and number of sentiment log rows per user."""
    return segments.sentiment_by_user(_chain(spark, folder).sentiment_rows)


def _features(c: Chain) -> DataFrame:
    return segments.user_features(c.raw.utilizador, _sales_by_known_user(c),
                                  segments.sentiment_by_user(c.sentiment_rows),
                                  segments.comments_by_user(c.accepted_comments), c.as_of)


def build_features(c: Chain, wh: Warehouse) -> DataFrame:
    """Replace feature_utilizador with freshly computed features; returns the table."""
    wh.replace(_features(c), "feature_utilizador")
    return wh.read("feature_utilizador")


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve per-customer features, written to feature_utilizador."""
    return build_features(_chain(spark, folder), _warehouse(spark, "user_features"))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features z-scored by population deviation (columns prefixed z_)."""
    return segments.standardize(_features(_chain(spark, folder)))


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means segments over the standardized features."""
    return segments.kmeans(segments.standardize(_features(_chain(spark, folder))))


def run_segmentation(c: Chain, wh: Warehouse, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    features = build_features(c, wh)
    if features.isEmpty():
        raise ValueError("no customer features to segment")
    clusters = segments.kmeans(segments.standardize(features))
    wh.replace(clusters.withColumn("atualizado_em", F.lit(run_ts).cast("timestamp_ntz")), "utilizador_segmento")
    return wh.read("utilizador_segmento")


def segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild features, cluster, and replace utilizador_segmento (stamped run_ts)."""
    c = _chain(spark, folder)
    return run_segmentation(c, _warehouse(spark, "segmentation"), c.run_ts)


def dim_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Current segment of each user-dimension member, replacing dim_segmentacao."""
    c = _chain(spark, folder)
    wh = _warehouse(spark, "dim_segment")
    segs = run_segmentation(c, wh, c.run_ts)
    gold.load_dimension(wh, "dim_utilizador", gold.user_members(c.raw.utilizador))
    wh.replace(gold.member_segments(wh, c.raw.utilizador, segs), "dim_segmentacao")
    return wh.read("dim_segmentacao")


def segment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size, spending, age, favourite region and mood of each customer segment of one clustering."""
    c = _chain(spark, folder)
    wh = _warehouse(spark, "segment_report")
    segs = run_segmentation(c, wh, c.run_ts)
    return segments.segment_report(segs, wh.read("feature_utilizador"), c.sales_of_any_user, c.raw.produto, c.sentiment_rows)


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each product sold in each month, and what customers wrote about it and how they rated it."""
    c = _chain(spark, folder)
    ratings = customers.feedback_last_purchase(c.feedback_users, c.sales_of_any_user)
    return products.product_report(c.sales_of_any_user, c.accepted_comments, c.sentiment_rows, ratings, c.raw.utilizador, c.raw.produto)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Bottles of each product that will be sold in each month of the second half of 2025."""
    c = _chain(spark, folder)
    return products.demand_forecast(c.sales_of_any_user, c.raw.utilizador, c.raw.produto, dt.date(2025, 7, 1))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each buyer that they have not bought, the most fitting first."""
    c = _chain(spark, folder)
    return products.product_recommendations(c.sales_of_any_user, c.raw.utilizador)


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Load users, sales, comments and feedback, then erase the customers inactive since 2025: rows left and changed."""
    c = _chain(spark, folder)
    wh = _warehouse(spark, "customer_erasure")
    wh.replace(c.raw.utilizador, "utilizador")
    silver.load_sales(wh, c.typed_sales, c.run_ts)
    silver.load_comments(wh, c.typed_comments, c.run_ts)
    silver.load_feedback(wh, c.accepted_feedback, c.run_ts)
    changed = erasure.erase_inactive(wh, dt.date(2025, 1, 1))
    rows = [(t, wh.read(t).count(), changed[t]) for t in ("utilizador", "venda", "file_csv_comentarios", "website_feedback")]
    return spark.createDataFrame(rows, "tabela string, n bigint, n_alteradas bigint")


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each account: accounts with one e-mail, or one name and date of birth."""
    return customers.duplicate_customers(RawTables(spark, folder).utilizador)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers of each first-purchase month who keep buying, and what they spend."""
    c = _chain(spark, folder)
    return customers.cohort_retention(c.sales_of_any_user, c.raw.utilizador)


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Products that the same customers buy."""
    c = _chain(spark, folder)
    return customers.product_affinity(c.sales_of_any_user, c.raw.utilizador)


def feedback_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """The last purchase before each customer's web feedback."""
    c = _chain(spark, folder)
    return customers.feedback_last_purchase(c.feedback_users, c.sales_of_any_user)


# -- bronze ---------------------------------------------------------------------------
def bronze_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landed sales delivery into an empty bronze table; returns the
    copies kept per distinct line content."""
    raw = RawTables(spark, folder)
    wh = _warehouse(spark, "bronze_merge")
    cells_ = bronze.SALES_CELLS
    empty = spark.createDataFrame([], "ficheiro string, " + ", ".join(f"{c} string" for c in cells_)
                                  + ", ocorrencia bigint")
    added = bronze.merge_deliveries(empty, raw.venda_bronze, cells_)
    wh.append(added, "venda_bronze_merged")
    merged = spark.read.parquet(wh.path("venda_bronze_merged"))
    return bronze.content_counts(merged, cells_)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files landed more than once, per source."""
    raw = RawTables(spark, folder)
    return bronze.redelivered_files({"vendas": raw.venda_bronze, "comentarios": raw.comentario_bronze})


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival lag of sales lines per arrival month."""
    return reports.late_arrivals(RawTables(spark, folder).venda_bronze)


def feed_entry_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feed entry fetched several times: the earliest fetch and the count."""
    return bronze.feed_entry_dedup(RawTables(spark, folder).feed_bronze)


def pending_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze comment rows still waiting for extraction, in id order."""
    return flags.pending_rows(RawTables(spark, folder).comentario_bronze, ["_id", "texto"])


def mark_extracted(spark: SparkSession, folder: str) -> DataFrame:
    """Flags of venda_bronze after a load handled every pending row (replaced whole)."""
    raw = RawTables(spark, folder)
    wh = _warehouse(spark, "mark_extracted")
    wh.replace(flags.mark_extracted(raw.venda_bronze, None, DEFAULT_RUN_TS), "bronze_flags")
    return wh.read("bronze_flags")


def profile_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the landed sales, comments, feeds and feedback: nulls, blanks, NA tokens, distinct values."""
    raw = RawTables(spark, folder)
    return profile_columns({n: raw.table(n) for n in ("venda_bronze", "comentario_bronze", "feed_bronze", "feedback_post")})


def translation_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign feed headlines with their stored translation; those without one go to a backlog table."""
    raw = RawTables(spark, folder)
    found = feeds_text.translated_headlines(raw.feed_bronze, raw.traducao).checkpoint(eager=True)
    _warehouse(spark, "translation_backlog").append(found.where("traduzido is null").drop("traduzido"), "traducao_em_falta")
    return found


def feed_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Meaningful words of news-feed entries per month and language."""
    raw = RawTables(spark, folder)
    return feeds_text.feed_keywords(raw.feed_bronze, raw.forma_palavra)


# -- feedback ---------------------------------------------------------------------------
def feedback_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feedback rows parsed from the raw JSON bodies."""
    return feedback.parse_feedback(RawTables(spark, folder).feedback_post)


def feedback_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Validity and rejection reasons per submission; rejects go to quarantine."""
    c = _chain(spark, folder)
    silver.reject_feedback(_warehouse(spark, "feedback_validate"), c.validated_feedback, c.run_ts)
    return c.validated_feedback.select("post_id", "valid", "reasons")


def load_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Valid submissions appended to silver website_feedback."""
    c = _chain(spark, folder)
    wh = _warehouse(spark, "load_feedback")
    silver.load_feedback(wh, c.accepted_feedback, c.run_ts)
    return wh.read("website_feedback").select("object_id", "email", "comentarios", "classificacao",
                                              "datahora", "source")


def stored_feedback(wh: Warehouse, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The feedback stored in ``wh``, whatever columns its files had when they were written.

    A file from before submissions had a time of their own gives them ``run_ts``.
    """
    rows = wh.read("website_feedback", {"datahora": f"TIMESTAMP_NTZ '{run_ts:%Y-%m-%d %H:%M:%S}'"})
    return rows.select("object_id", "email", "comentarios", "classificacao", "datahora", "source", "extracted")


def feedback_user_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """User of each valid feedback by exact e-mail, else the unknown user."""
    return _chain(spark, folder).feedback_users.select("object_id", "utilizador_id")


def feedback_rating_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count, mean and low/high counts of valid feedback ratings."""
    return reports.feedback_rating_by_month(_chain(spark, folder).accepted_feedback)


# -- silver ---------------------------------------------------------------------------------
def load_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales with reasons; accepted rows go to silver venda, others to rejects."""
    c = _chain(spark, folder)
    return silver.load_sales(_warehouse(spark, "load_sales"), c.typed_sales, c.run_ts).typed


def load_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Typed comments with reasons; accepted rows go to silver file_csv_comentarios."""
    c = _chain(spark, folder)
    return silver.load_comments(_warehouse(spark, "load_comments"), c.typed_comments, c.run_ts).typed


def load_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feed entries appended to silver feeds_rss."""
    c = _chain(spark, folder)
    return silver.load_feeds(_warehouse(spark, "load_feeds"), c.typed_feeds, c.run_ts).typed


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales ids with no master row, counted per column and value."""
    raw = RawTables(spark, folder)
    typed = silver.typed_sales_values(raw.venda_bronze)
    refs = {col: (raw.table(t), k) for col, (t, k) in silver.SALES_MASTERS.items()}
    return find_orphans(typed, refs)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows breaking a primary-key or not-null rule."""
    raw = RawTables(spark, folder)
    return find_key_violations({
        "produto": (raw.produto, "produto_id", ["produto"]),
        "loja": (raw.loja, "loja_id", []),
        "metodo_pagamento": (raw.metodo_pagamento, "metodo_pagamento_id", []),
        "utilizador": (raw.utilizador, "utilizador_id", ["nome"]),
    })


def seed_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the four master tables from the inputs, always holding the unknown user."""
    raw = RawTables(spark, folder)
    wh = _warehouse(spark, "seed_master_data")
    unknown = spark.createDataFrame(
        [(UNKNOWN_USER, "Desconhecido", "", dt.datetime(1900, 1, 1), "D", "D")],
        "utilizador_id bigint, nome string, email string, data_nascimento timestamp_ntz, genero string, regiao string")
    users = raw.utilizador.unionByName(unknown.join(raw.utilizador.select("utilizador_id"), "utilizador_id", "left_anti"))
    counts = []
    for name, df in (("loja", raw.loja), ("metodo_pagamento", raw.metodo_pagamento), ("produto", raw.produto),
                     ("utilizador", users)):
        wh.replace(df, name)
        counts.append((name, wh.read(name).count()))
    return spark.createDataFrame(counts, "tabela string, n bigint")


def run_bronze_to_silver(c: Chain, wh: Warehouse, venda: DataFrame, comments: DataFrame, feeds: DataFrame,
                         run_ts: dt.datetime) -> dict[str, tuple[int, int, int]]:
    """Load pending rows of each source; returns pending, accepted, rejected.

    A source that fails leaves its rows pending and does not stop the others; its error is raised
    once all have run.
    """
    out, errors = {}, []
    jobs = {
        "vendas": (venda, lambda b: silver.type_sales(b, c.masters), silver.load_sales, "venda_bronze"),
        "comentarios": (comments, silver.type_comments, silver.load_comments, "comentario_bronze"),
        "feeds": (feeds, silver.type_feeds, silver.load_feeds, "feed_bronze"),
    }
    for fonte, (bronze_rows, typer, loader, flag_table) in jobs.items():
        try:
            flags_now = wh.read(f"{flag_table}_flags") if wh.exists(f"{flag_table}_flags") else None
            pending = silver.with_latest_flags(bronze_rows, flags_now).where(flags.is_pending())
            counts = loader(wh, typer(pending), run_ts)
            handled = counts.typed.select(F.col("bronze_id").alias("_id"))
            wh.extend(flags.mark_extracted(pending, handled, run_ts).where("extracted"), f"{flag_table}_flags")
            out[fonte] = (counts.read, counts.written, counts.rejected)
        except Exception as error:
            errors.append(error)
    if errors:
        raise ExceptionGroup("sources that could not be loaded", errors)
    return out


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Pending bronze rows of every source into silver, with rejects and flags."""
    c = _chain(spark, folder)
    wh = _warehouse(spark, "bronze_to_silver")
    raw = c.raw
    res = run_bronze_to_silver(c, wh, raw.venda_bronze, raw.comentario_bronze, raw.feed_bronze, c.run_ts)
    return spark.createDataFrame([(k, *v) for k, v in res.items()],
                                 "fonte string, n_pendentes bigint, n_aceites bigint, n_rejeitados bigint")


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, written and rejected by each stage of one run over the pending rows."""
    c = _chain(spark, folder)
    wh = _warehouse(spark, "stage_row_counts")
    raw = c.raw
    loaded = run_bronze_to_silver(c, wh, raw.venda_bronze, raw.comentario_bronze, raw.feed_bronze, c.run_ts)
    counts = silver.load_feedback(wh, c.accepted_feedback, c.run_ts)
    n_rejected = silver.reject_feedback(wh, c.validated_feedback, c.run_ts)
    rows = [*((k, *v) for k, v in loaded.items()), ("feedback", counts.written + n_rejected, counts.written, n_rejected)]
    return spark.createDataFrame(rows, "etapa string, lidos bigint, escritos bigint, rejeitados bigint")


# -- text -----------------------------------------------------------------------------------
def text_clean_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Comment text without markup, entities, links, case, punctuation or extra spaces."""
    raw = RawTables(spark, folder)
    return raw.comentario_bronze.select("_id", text.clean_basic_text("texto").alias("limpo"))


def fold_accents(spark: SparkSession, folder: str) -> DataFrame:
    """Comment text folded to plain ASCII (NFKD, then non-ASCII dropped)."""
    raw = RawTables(spark, folder)
    return raw.comentario_bronze.select("_id", text.fold_accents("texto").alias("ascii"))


def normalize_lang_code(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed entry's configured language mapped to a supported code or 'auto'."""
    raw = RawTables(spark, folder)
    code = language.normalize_lang_code("idioma", language.languages_table(spark))
    return raw.feed_bronze.select(F.col("_id").alias("bronze_id"), "idioma", code.alias("codigo"))


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every labelled sample text, from a detector fitted on 80% of them."""
    raw = RawTables(spark, folder)
    train, _ = token_model.split_sample(raw.amostra_rotulada, sentiment.SPLIT_SEED, 0.8, "amostra_id")
    detector = language.LanguageDetector.fit(train)
    return detector.detect(raw.amostra_rotulada, ["texto"], ["idioma_previsto"]).select("amostra_id", "idioma_previsto")


def _basic_texts(c: Chain) -> DataFrame:
    """Basic-cleaned text and detected language of the text fields of all sources; feeds have two."""
    parts = [("titulos", c.typed_feeds, "bronze_id", "titulo"), ("feeds", c.typed_feeds, "bronze_id", "sumario"),
             ("comentarios", c.accepted_comments, "bronze_id", "texto"), ("feedback", c.accepted_feedback, "object_id", "comentarios"),
             ("vendas", c.accepted_sales, "bronze_id", "comentario")]
    union = language.union_all([df.select(F.lit(origin).alias("origin"), F.col(key).alias("origin_id"), text.basic_clean(field).alias("texto"))
                                for origin, df, key, field in parts])
    return c.text_resources.detector.detect(union, ["texto"], ["idioma"])


def translate_if_needed(spark: SparkSession, folder: str) -> DataFrame:
    """Portuguese text of each cleaned text from the translation memory; ``traduzido`` is
    false where the original stays."""
    c = _chain(spark, folder)
    texts = _basic_texts(c).withColumn("texto_pt", F.col("texto"))
    out = language.translate(texts, "texto_pt", "idioma", language.translation_memory(c.raw.traducao))
    return out.select("origin", "origin_id", "idioma", "texto", "texto_pt",
                      (~F.col("_untranslated") & (F.col("texto") != F.col("texto_pt"))).alias("traduzido"))


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each cleaned text; Portuguese and English ones replaced by their lemma, else their stem."""
    c = _chain(spark, folder)
    texts = _basic_texts(c).withColumn("tokens", text.tokenize("texto"))
    out = language.lemmatize(texts, "tokens", "idioma", language.word_forms(c.raw.forma_palavra))
    return out.select("origin", "origin_id", "idioma", "tokens")


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each labelled text that are no stop words of its language."""
    raw = RawTables(spark, folder)
    texts = raw.amostra_rotulada.select("amostra_id", "idioma", text.tokenize(F.lower("texto")).alias("palavras"))
    return language.remove_stopwords(texts, "palavras", "idioma", language.stop_lists(raw.forma_palavra)).select(
        "amostra_id", F.coalesce("palavras", F.array().cast("array<string>")).alias("palavras"))


def clean_new(c: Chain, wh: Warehouse, origins: list[str]) -> DataFrame:
    """Clean the rows of ``origins`` that have no cleaned row yet, append them and mark their parents.

    Returns the rows cleaned by this run.
    """
    todo = [keys.insert_if_absent(c.text_parents(o), wh.read(cleaning.SOURCES[o][0]).select("r_id"), ["r_id"]) for o in origins]
    cleaned = c.clean(language.union_all(todo)).checkpoint(eager=True)
    for o in origins:
        _, _, fields, parent_table = cleaning.SOURCES[o]
        own = cleaned.where(F.col("origin") == o).withColumnsRenamed({f"f{i}": f for i, f in enumerate(fields)})
        cleaning.append_cleaned(wh, o, own, c.run_ts)
        cleaning.mark_done(wh, parent_table, own.select("r_id"), c.run_ts)
    return cleaned


def _clean_job(spark: SparkSession, folder: str, source: str) -> DataFrame:
    c = _chain(spark, folder)
    wh = _warehouse(spark, f"clean_{source}")
    clean_new(c, wh, [source])
    table, _, fields, _ = cleaning.SOURCES[source]
    return wh.read(table).select("r_id", *fields, "idioma")


def clean_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned feed titles and summaries linked to their feed rows."""
    return _clean_job(spark, folder, "feeds")


def clean_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text of accepted CSV comments."""
    return _clean_job(spark, folder, "comentarios")


def clean_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text of valid web feedback."""
    return _clean_job(spark, folder, "feedback")


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned comments of accepted sales ('' when a sale has none)."""
    return _clean_job(spark, folder, "vendas")


# -- sentiment --------------------------------------------------------------------------------
def sentiment_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Per-token weights for three sentiment classes from 80% of the labelled sample."""
    return sentiment.train_sentiment_weights(RawTables(spark, folder).amostra_rotulada).drop("ocorrencias")


def sentiment_label(scores: DataFrame) -> DataFrame:
    """Label and probability from ``logits`` (NEGATIVO, NEUTRO, POSITIVO) and ``texto``."""
    label, prob = sentiment.label_from_logits(F.col("logits"), F.col("texto"))
    return scores.select("amostra_id", label.alias("sentimento"), prob.alias("score"))


LOG_COLUMNS = ["origin", "origin_id", "utilizador_id", "text", "datahora", "modelo", "sentimento", "score"]


def write_sentiment_log(c: Chain, wh: Warehouse, origins: list[str] | None = None) -> DataFrame:
    """Clean and score the rows of ``origins`` that the sentiment log lacks; returns the log.

    A row that an earlier run cleaned but did not score is cleaned again for scoring; its
    cleaned row stays single.
    """
    chosen = origins or sentiment.ORIGINS
    key = ["origin", "r_id"]
    log = wh.read("sentimento").select("origin", F.col("origin_id").alias("r_id"))
    new = clean_new(c, wh, chosen)
    cleaned = language.union_all([wh.read(cleaning.SOURCES[o][0]).select(F.lit(o).alias("origin"), "r_id") for o in chosen])
    stale = keys.insert_if_absent(cleaned, log.union(new.select(key)), key).checkpoint(eager=True)
    if not stale.isEmpty():
        parents = language.union_all([c.text_parents(o) for o in chosen])
        new = new.unionByName(c.clean(parents.join(stale, key, "left_semi").select(parents.columns)))
    sentiment.append_log(wh, c.score(new), c.run_ts)
    log = wh.read("sentimento")
    for o in chosen:
        cleaning.mark_done(wh, cleaning.SOURCES[o][0], new.where(F.col("origin") == o).select("r_id"), c.run_ts)
    return log


def score_text_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment log rows of feed summaries, comments and feedback."""
    c = _chain(spark, folder)
    log = write_sentiment_log(c, _warehouse(spark, "score_text_sources"), ["feeds", "comentarios", "feedback"])
    return log.select(*LOG_COLUMNS)


def score_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment log rows of sale comments, attributed to buyer and sale time."""
    c = _chain(spark, folder)
    log = write_sentiment_log(c, _warehouse(spark, "score_sales"), ["vendas"])
    return log.select(*LOG_COLUMNS)


def sentiment_log(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning and scoring of all four sources into one log with ordered ids."""
    c = _chain(spark, folder)
    return write_sentiment_log(c, _warehouse(spark, "sentiment_log")).select("sentimento_id", *LOG_COLUMNS)


def sentiment_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The sentiment log exported as headed CSV, read back typed."""
    c = _chain(spark, folder)
    wh = _warehouse(spark, "sentiment_csv_export")
    log = write_sentiment_log(c, wh)
    target = wh.path("export_sentimento")
    sentiment.export_csv(log, target)
    return sentiment.read_export(spark, target)


def sentiment_trend_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of negative and positive texts and mean score per source."""
    return reports.sentiment_trend_by_source(_chain(spark, folder).sentiment_rows)


# -- gold -------------------------------------------------------------------------------------
def _logged(c: Chain, wh: Warehouse) -> DataFrame:
    return write_sentiment_log(c, wh)


def load_dimensions(c: Chain, wh: Warehouse, log: DataFrame | None = None,
                    start: dt.date = gold.CALENDAR_START, end: dt.date = gold.CALENDAR_END) -> dict[str, int]:
    """Load the dimensions of sales facts and, where a sentiment ``log`` is given, those of sentiment facts."""
    raw = c.raw
    added = {"dim_date": gold.load_dimension(wh, "dim_date", gold.calendar(c.spark, start, end)),
             "dim_metodo_pagamento": gold.load_dimension(wh, "dim_metodo_pagamento",
                                                         gold.payment_members(raw.metodo_pagamento)),
             "dim_regiao": gold.load_dimension(wh, "dim_regiao", gold.region_members(raw.produto)),
             "dim_produto": gold.load_dimension(wh, "dim_produto", gold.product_members(raw.produto))}
    if log is not None:
        added["dim_source"] = gold.load_dimension(wh, "dim_source", gold.source_members(c.spark, c.accepted_feedback))
        added["dim_tipo_sentimento"] = gold.load_dimension(wh, "dim_tipo_sentimento",
                                                           gold.sentiment_type_members(log))
    added["dim_utilizador"] = gold.load_dimension(wh, "dim_utilizador", gold.user_members(raw.utilizador))
    return added


def _dimension_job(spark: SparkSession, folder: str, name: str) -> DataFrame:
    c = _chain(spark, folder)
    wh = _warehouse(spark, name)
    raw = c.raw
    members = {
        "dim_date": lambda: gold.calendar(spark),
        "dim_metodo_pagamento": lambda: gold.payment_members(raw.metodo_pagamento),
        "dim_regiao": lambda: gold.region_members(raw.produto),
        "dim_produto": lambda: gold.product_members(raw.produto),
        "dim_source": lambda: gold.source_members(spark, c.accepted_feedback),
        "dim_tipo_sentimento": lambda: gold.sentiment_type_members(c.sentiment_rows),
        "dim_utilizador": lambda: gold.user_members(raw.utilizador),
    }[name]()
    gold.load_dimension(wh, name, members)
    return wh.read(name)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar 2022-01-01 to 2026-12-31, one row per day."""
    return _dimension_job(spark, folder, "dim_date")


def dim_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """One member per payment method name."""
    return _dimension_job(spark, folder, "dim_metodo_pagamento")


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """One member per product region."""
    return _dimension_job(spark, folder, "dim_regiao")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """One member per product name, with the lowest id's attributes."""
    return _dimension_job(spark, folder, "dim_produto")


def dim_source(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback sources, always holding 'website feedback'."""
    return _dimension_job(spark, folder, "dim_source")


def dim_sentiment_type(spark: SparkSession, folder: str) -> DataFrame:
    """One member per sentiment label seen in the log."""
    return _dimension_job(spark, folder, "dim_tipo_sentimento")


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    """One member per customer name and birth date."""
    return _dimension_job(spark, folder, "dim_utilizador")


def run_fact_sales(c: Chain, wh: Warehouse, sales: DataFrame | None = None) -> tuple[int, int]:
    """Load the facts of ``sales``, else of all accepted sales; their users are looked up once, with their keys."""
    rows = gold.fact_sales_rows(wh, c.sales_of_any_user if sales is None else sales, c.raw.utilizador,
                                c.raw.produto, c.raw.metodo_pagamento)
    return gold.load_fact_sales(wh, rows)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One sales fact per accepted sale with a calendar day, user member and product region."""
    c = _chain(spark, folder)
    wh = _warehouse(spark, "fact_sales")
    load_dimensions(c, wh)
    run_fact_sales(c, wh)
    return wh.read("ft_vendas").drop("ano")


def fact_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """One sentiment fact per log row with a calendar day and user member."""
    c = _chain(spark, folder)
    wh = _warehouse(spark, "fact_sentiment")
    log = _logged(c, wh)
    load_dimensions(c, wh, log)
    gold.load_fact_sentiment(wh, gold.fact_sentiment_rows(wh, log, c.raw.utilizador))
    return wh.read("ft_sentimento").drop("ano")


def run_gold_refresh(c: Chain, wh: Warehouse, log: DataFrame) -> list[tuple[str, int, int]]:
    added = load_dimensions(c, wh, log)
    sales_added, sales_rejected = run_fact_sales(c, wh)
    sent_added, sent_rejected = gold.load_fact_sentiment(wh, gold.fact_sentiment_rows(wh, log, c.raw.utilizador))
    rows = [(name, n, 0) for name, n in added.items()]
    return rows + [("ft_vendas", sales_added, sales_rejected), ("ft_sentimento", sent_added, sent_rejected)]


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All seven dimensions, then both facts, into empty gold tables: rows added per table."""
    c = _chain(spark, folder)
    wh = _warehouse(spark, "gold_refresh")
    rows = run_gold_refresh(c, wh, _logged(c, wh))
    return spark.createDataFrame(rows, "tabela string, n_inseridos bigint, n_rejeitados bigint")


def _facts_warehouse(spark: SparkSession, folder: str, name: str) -> tuple[Chain, Warehouse]:
    c = _chain(spark, folder)
    wh = _warehouse(spark, name)
    load_dimensions(c, wh)
    run_fact_sales(c, wh)
    return c, wh


def daily_grain_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales facts summed per day and dimension keys, money as decimal(18,2)."""
    _, wh = _facts_warehouse(spark, folder, "daily_grain_facts")
    return gold.daily_grain(wh.read("ft_vendas"))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales value, discount and VAT by year, month and region with subtotals."""
    _, wh = _facts_warehouse(spark, folder, "sales_rollup")
    return gold.sales_rollup(wh.read("ft_vendas"), wh.read("dim_date"), wh.read("dim_regiao"))


def sentiment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment score sums and counts by year, month and label with subtotals."""
    c = _chain(spark, folder)
    wh = _warehouse(spark, "sentiment_rollup")
    log = _logged(c, wh)
    load_dimensions(c, wh, log)
    gold.load_fact_sentiment(wh, gold.fact_sentiment_rows(wh, log, c.raw.utilizador))
    return gold.sentiment_rollup(wh.read("ft_sentimento"), wh.read("dim_date"), wh.read("dim_tipo_sentimento"))


# -- sales reports ------------------------------------------------------------------------------
def monthly_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly value, quantity, sales and buyers per product region."""
    c = _chain(spark, folder)
    return reports.monthly_sales_by_region(c.sales_of_any_user, c.raw.produto, c.raw.utilizador)


def top_products_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-selling products by value per region and year."""
    c = _chain(spark, folder)
    return reports.top_products_by_region(c.sales_with_value(), c.raw.produto)


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of value per payment method within each quarter and store."""
    return reports.payment_method_mix(_chain(spark, folder).sales_with_value())


def hot_customer_share(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest buyers per year and their share of the year's value."""
    c = _chain(spark, folder)
    return reports.hot_customer_share(c.sales_of_any_user, c.raw.utilizador)


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per product and month."""
    return reports.approx_distinct_buyers(_chain(spark, folder).sales_with_value())


def ticket_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of sale line value per store."""
    return reports.ticket_percentiles(_chain(spark, folder).sales_with_value())
