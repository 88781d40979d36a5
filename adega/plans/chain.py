"""The processing chain from raw tables to scored text, as lazy DataFrames.

``Chain`` assembles each stage from the raw tables once per job: typed silver
rows, cleaned text of the four sources and the sentiment log rows.  Nothing is
computed until a job writes or returns a result; stages that several later
steps read are checkpointed to the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.operators import keys
from adega.plans import cleaning, sentiment, silver
from adega.sources import feedback
from adega.tables import RawTables

DEFAULT_AS_OF = dt.date(2026, 1, 1)
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0)
UNKNOWN_USER = 1


def resolve_feedback_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Adds utilizador_id: the lowest user id whose e-mail equals the feedback
    e-mail exactly; empty, NULL or unmatched e-mails give the unknown user.

    Users are shuffled, never broadcast; there may be as many as feedbacks, so each has few copies.
    """
    by_email = (users.where(F.col("email").isNotNull())
                .groupBy("email").agg(F.min("utilizador_id").alias("_uid")))
    joined = keys.spread_lookup(rows, by_email, "email", "object_id", copies=4)
    uid = F.when(F.col("email").isNull() | (F.col("email") == ""), F.lit(UNKNOWN_USER)) \
        .otherwise(F.coalesce(F.col("_uid"), F.lit(UNKNOWN_USER)))
    return joined.select(*rows.columns, uid.cast("bigint").alias("utilizador_id"))


class Chain:
    def __init__(self, spark: SparkSession, raw: RawTables, as_of: dt.date = DEFAULT_AS_OF,
                 run_ts: dt.datetime = DEFAULT_RUN_TS, stopwords: list[str] | None = None,
                 translations: DataFrame | None = None, word_forms: DataFrame | None = None):
        self.spark = spark
        self.raw = raw
        self.as_of = as_of
        self.run_ts = run_ts
        self._stopwords = stopwords
        self._translations = translations
        self._word_forms = word_forms

    # -- silver --------------------------------------------------------------
    @cached_property
    def masters(self) -> dict[str, DataFrame]:
        return {n: self.raw.table(n) for n in ("utilizador", "loja", "produto", "metodo_pagamento")}

    @cached_property
    def typed_sales(self) -> DataFrame:
        return silver.type_sales(self.raw.venda_bronze, self.masters)

    @cached_property
    def accepted_sales(self) -> DataFrame:
        return silver.accepted(self.typed_sales).drop("reasons")

    @cached_property
    def sales_of_any_user(self) -> DataFrame:
        """Sales that are accepted if their user exists, with ``valor``.

        Reports by user sum these first and drop unknown users after: a join by user
        before the sum would bring all sales of a hot buyer to one task.
        """
        others = {n: df for n, df in self.masters.items() if n != "utilizador"}
        rows = silver.accepted(silver.type_sales(self.raw.venda_bronze, others)).drop("reasons")
        return rows.withColumn("valor", F.col("quantidade") * F.col("valor_unitario"))

    # Comments and feedback are typed by projections over the scan alone, so
    # Catalyst would push the "accepted" filter (size(reasons) = 0) below them
    # and into the scan, inlining every parsing expression into the filter and
    # parsing each row twice.  Both are materialized once per chain instead; the
    # filter then reads stored columns.  (Sales carry master joins, which keep
    # that filter above the parsed columns.)
    @cached_property
    def typed_comments(self) -> DataFrame:
        return silver.type_comments(self.raw.comentario_bronze).checkpoint(eager=True)

    @cached_property
    def accepted_comments(self) -> DataFrame:
        return silver.accepted(self.typed_comments).drop("reasons")

    @cached_property
    def typed_feeds(self) -> DataFrame:
        return silver.type_feeds(self.raw.feed_bronze)

    @cached_property
    def validated_feedback(self) -> DataFrame:
        return feedback.validate_feedback(feedback.parse_feedback(self.raw.feedback_post)).checkpoint(eager=True)

    @cached_property
    def accepted_feedback(self) -> DataFrame:
        return feedback.accepted_feedback(self.validated_feedback)

    @cached_property
    def feedback_users(self) -> DataFrame:
        return resolve_feedback_users(self.accepted_feedback, self.raw.utilizador)

    def sales_with_value(self) -> DataFrame:
        """Accepted sales with ``valor`` = quantidade x valor_unitario."""
        return self.accepted_sales.withColumn("valor", F.col("quantidade") * F.col("valor_unitario"))

    # -- text ----------------------------------------------------------------
    @cached_property
    def text_resources(self) -> cleaning.TextResources:
        return cleaning.TextResources.from_sample(self.spark, self.raw.amostra_rotulada, self._stopwords,
                                                  self._translations, self._word_forms)

    def text_parents(self, origin: str) -> DataFrame:
        """One source's rows with text: origin, r_id, f0, f1 (feeds: titulo and sumario;
        the others: their one text field and NULL), datahora, utilizador_id."""
        none = F.lit(None).cast("string")
        unknown = F.lit(UNKNOWN_USER).cast("bigint")
        rows, r_id, f0, f1, user = {
            "feeds": lambda: (self.typed_feeds, "bronze_id", "titulo", F.col("sumario"), unknown),
            "comentarios": lambda: (self.accepted_comments, "bronze_id", "texto", none, unknown),
            "feedback": lambda: (self.feedback_users, "object_id", "comentarios", none, F.col("utilizador_id")),
            "vendas": lambda: (self.accepted_sales, "bronze_id", "comentario", none, F.col("utilizador_id")),
        }[origin]()
        return rows.select(F.lit(origin).alias("origin"), F.col(r_id).alias("r_id"), F.col(f0).alias("f0"), f1.alias("f1"),
                           "datahora", user.alias("utilizador_id"))

    def clean(self, parents: DataFrame) -> DataFrame:
        """``parents`` with f0 and f1 cleaned and the row's idioma."""
        return cleaning.clean_fields(parents, ["f0", "f1"], self.text_resources)

    # -- sentiment -----------------------------------------------------------
    @cached_property
    def scorer(self) -> sentiment.TokenScorer:
        return sentiment.TokenScorer(sentiment.train_sentiment_weights(self.raw.amostra_rotulada))

    def score(self, cleaned: DataFrame) -> DataFrame:
        """Sentiment log rows, without ids, of cleaned rows: feeds are scored by their sumario."""
        scored_text = F.when(F.col("origin") == "feeds", F.col("f1")).otherwise(F.col("f0"))
        rows = cleaned.select("origin", F.col("r_id").alias("origin_id"), "utilizador_id", scored_text.alias("text"), "datahora")
        return self.scorer.score(rows, "text")

    @cached_property
    def sentiment_rows(self) -> DataFrame:
        """All four sources cleaned and scored: the sentiment log without ids (checkpointed)."""
        parents = reduce(DataFrame.unionByName, [self.text_parents(o) for o in sentiment.ORIGINS])
        return self.score(self.clean(parents)).checkpoint(eager=True)
