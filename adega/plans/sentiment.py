"""Sentiment scoring of cleaned text and the sentiment log.

The default scorer is a token model learned from the labelled review sample
(``amostra_rotulada``): three weights per token (negative, neutral, positive),
summed over a text's words to give class logits.  A small neutral
bias makes a text with no known word come out NEUTRO instead of tying.  A
caller may pass any other ``DataFrame -> DataFrame`` scorer that adds a
``logits`` array column.

Labels: softmax over the logits, the first class in the order NEGATIVO,
NEUTRO, POSITIVO wins a tie, and the score is the winning probability.  A NULL
or blank text is NEUTRO with score 0.0 whatever its logits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adega.functions.text import normalize_spaces, word_tokens
from adega.operators import keys
from adega.plans import token_model
from adega.warehouse import Warehouse

LABELS = ["NEGATIVO", "NEUTRO", "POSITIVO"]
WEIGHT_NAMES = ["negative", "neutral", "positive"]
NEUTRAL_BIAS = 1e-6
MODEL_NAME = "adega-token-nb-v1"
ORIGINS = ["feeds", "comentarios", "feedback", "vendas"]  # log order
SPLIT_SEED = 42


def label_from_logits(logits: Column, text: Column) -> tuple[Column, Column]:
    """(sentimento, score) from three logits; blank text gives NEUTRO, 0.0."""
    label, prob = token_model.softmax_label(logits, LABELS)
    blank = text.isNull() | (normalize_spaces(text) == "")
    return (F.when(blank, F.lit("NEUTRO")).otherwise(label),
            F.when(blank, F.lit(0.0)).otherwise(prob))


def train_sentiment_weights(sample: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = 0.8,
                            text_col: str = "texto", label_col: str = "sentimento",
                            key: str = "amostra_id") -> DataFrame:
    """Token weights from a reproducible ``train_fraction`` of the labelled rows."""
    labelled = sample.where(F.col(label_col).isNotNull())
    train, _ = token_model.split_sample(labelled, seed, train_fraction, key)
    return token_model.train_weights(train, text_col, label_col, LABELS, WEIGHT_NAMES)


@dataclass
class TokenScorer:
    weights: DataFrame
    name: str = MODEL_NAME
    bias: float = NEUTRAL_BIAS

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Adds modelo, sentimento and score to every row of ``df``."""
        found = token_model.text_logits(word_tokens(text_col), self.weights, WEIGHT_NAMES)
        with_sums = df.withColumn("_sums", F.coalesce(found, F.array(*[F.lit(0.0)] * len(LABELS))))
        parts = [F.col("_sums")[i] + F.lit(self.bias if n == "neutral" else 0.0) for i, n in enumerate(WEIGHT_NAMES)]
        with_logits = with_sums.withColumn("_logits", F.array(*parts))
        label, prob = label_from_logits(F.col("_logits"), F.col(text_col))
        return (with_logits.withColumn("modelo", F.lit(self.name))
                .withColumn("sentimento", label).withColumn("score", prob).drop("_sums", "_logits"))


def origin_rank(c: str = "origin") -> Column:
    rank = None
    for i, o in enumerate(ORIGINS):
        rank = F.when(F.col(c) == o, F.lit(i)) if rank is None else rank.when(F.col(c) == o, F.lit(i))
    return rank


def append_log(wh: Warehouse, rows: DataFrame, run_ts) -> int:
    """Append rows not yet logged (by origin and origin_id) with increasing ids:
    in origin order, then by origin_id, after the current maximum."""
    existing = wh.read("sentimento")
    keyed = keys.number_by_keys(rows.withColumn("_rank", origin_rank()), "sentimento_id", ["_rank", "origin_id"],
                                keys.current_max(existing, "sentimento_id"), existing.select(origin_rank().alias("_rank"), "origin_id"))
    from pyspark.sql import Observation
    obs = Observation(f"sentimento-{run_ts}")
    out = keyed.select("sentimento_id", "origin", "origin_id", "utilizador_id", "text", "datahora", "modelo",
                       "sentimento", "score", F.lit(run_ts).cast("timestamp_ntz").alias("created_on"))
    wh.append(out.observe(obs, F.count(F.lit(1)).alias("n")), "sentimento")
    return int(obs.get.get("n", 0))


EXPORT_COLUMNS = ["sentimento_id", "utilizador_id", "text", "datahora", "modelo", "sentimento", "score",
                  "created_on"]
EXPORT_SCHEMA = ("sentimento_id bigint, utilizador_id bigint, text string, datahora timestamp_ntz, "
                 "modelo string, sentimento string, score double, created_on timestamp_ntz")


def export_csv(log: DataFrame, folder: str) -> int:
    """Write the log's eight columns as headed UTF-8 CSV, replacing the folder.

    Returns the exported row count; an empty log writes nothing and gives 0.
    """
    from pyspark.sql import Observation
    obs = Observation("sentiment-export")
    rows = log.select(*EXPORT_COLUMNS).observe(obs, F.count(F.lit(1)).alias("n"))
    if log.isEmpty():
        return 0
    (rows.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(folder))
    return int(obs.get.get("n", 0))


def read_export(spark, folder: str) -> DataFrame:
    """The export read back typed.  The log's text is never NULL (cleaning makes
    missing text ''), but CSV cannot tell an empty field from a NULL one, so an
    empty text field is read back as ''."""
    df = (spark.read.schema(EXPORT_SCHEMA).option("header", True).option("escape", '"')
          .option("multiLine", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
          .csv(folder))
    return df.withColumn("text", F.coalesce(F.col("text"), F.lit("")))
