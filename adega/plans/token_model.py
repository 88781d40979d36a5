"""Per-token class weights learned from labelled text, applied by join and sum.

Training is a multinomial naive Bayes fit done as one aggregation: count each
(token, class), smooth, and keep ``log P(token | class)`` centred over the
classes, so every token row holds one weight per class.  A text's class logits are
the sums of its tokens' weights.

To score texts, tokens are hashed into a fixed number of slots, so what is sent to the
tasks has one size whatever vocabulary the sample has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adega.functions.text import word_tokens

#: Slots for the weights of all tokens; those that meet in one share it by their frequency.
SLOTS = 1 << 16


def split_sample(df: DataFrame, seed: int, train_fraction: float = 0.8,
                 key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Reproducible split: a row is in training when the hash of its key and seed says so."""
    cols = [F.col(key)] if key else [F.col(c) for c in df.columns]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(10_000)) / 10_000.0
    tagged = df.withColumn("_u", bucket)
    return (tagged.where(F.col("_u") < train_fraction).drop("_u"),
            tagged.where(F.col("_u") >= train_fraction).drop("_u"))


def train_weights(labelled: DataFrame, text_col: str, label_col: str, classes: list[str],
                  weight_names: list[str] | None = None, alpha: float = 1.0) -> DataFrame:
    """One row per token: centred smoothed log-likelihood per class.

    Output columns: token, then one double per class named by ``weight_names``, then ``ocorrencias``.
    """
    names = weight_names or classes
    tokens = (labelled.where(F.col(label_col).isin(classes))
              .select(F.col(label_col).alias("_c"), F.explode(word_tokens(text_col)).alias("token")))
    counts = tokens.groupBy("token").agg(
        *[F.count(F.when(F.col("_c") == c, 1)).alias(f"_n{i}") for i, c in enumerate(classes)])
    totals = counts.agg(F.count(F.lit(1)).alias("v"),
                        *[F.sum(f"_n{i}").alias(f"t{i}") for i in range(len(classes))]).first()
    vocab = int(totals["v"] or 0)
    logs = [F.log((F.col(f"_n{i}") + alpha) / F.lit(float((totals[f"t{i}"] or 0) + alpha * vocab)))
            for i in range(len(classes))]
    mean = sum(logs[1:], logs[0]) / len(classes)
    total = sum((F.col(f"_n{i}") for i in range(1, len(classes))), F.col("_n0"))
    return counts.select("token", *[(lg - mean).alias(n) for lg, n in zip(logs, names)], total.alias("ocorrencias"))


def _slot(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(SLOTS)).cast("int")


def text_logits(tokens: Column, weights: DataFrame, weight_names: list[str]) -> Column:
    """Summed weights per class over all ``tokens`` of a row, as an array; NULL when none is known.

    The weights travel with the function in ``SLOTS`` slots, so a text is scored where it
    lies, whatever its length.
    """
    shared = [(F.sum(F.col(n) * F.col("ocorrencias")) / F.sum("ocorrencias")).alias(n) for n in weight_names]
    rows = weights.groupBy(_slot(F.col("token")).alias("slot")).agg(*shared).toPandas()
    values = np.full((SLOTS, len(weight_names)), np.nan)
    values[rows["slot"].to_numpy(dtype=int)] = rows[weight_names].to_numpy(dtype=float)

    def logits(texts: pa.Array) -> pa.Array:
        found = values[texts.flatten().to_numpy(zero_copy_only=False)]
        known = ~np.isnan(found[:, 0])
        row = np.repeat(np.arange(len(texts)), pc.list_value_length(texts).fill_null(0).to_numpy(zero_copy_only=False))[known]
        found = found[known]
        sums = np.column_stack([np.bincount(row, column, len(texts)) for column in found.T])
        hits = np.bincount(row, minlength=len(texts))
        return pa.array([x if n else None for x, n in zip(sums.tolist(), hits.tolist())], pa.list_(pa.float64()))

    logits.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(logits, "array<double>")(F.transform(tokens, _slot))


def softmax_label(logits: Column, labels: list[str]) -> tuple[Column, Column]:
    """Softmax over an array of logits: (label of the top class, its probability).

    Ties take the first class in order.
    """
    top = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    position = F.array_position(logits, top)
    names = F.array(*[F.lit(x) for x in labels])
    return F.element_at(names, position.cast("int")), F.element_at(exps, position.cast("int")) / total
