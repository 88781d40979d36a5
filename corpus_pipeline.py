"""From raw documents to packed training sequences, in five stages.

Each stage works on the documents that the one before it kept.  All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.llm.curve_packing import pack_along_curve
from adega.llm.decontamination import find_benchmark_passages
from adega.llm.jobs import tokenizer_text
from adega.llm.near_duplicates import near_duplicates
from adega.llm.quality import KEEP_SCORE, add_quality, fit_quality
from adega.llm.secret_scan import redact_secrets
from adega.session import ensure_checkpoint_dir, fresh_folder

NEAR_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a model of the labelled ones rejects.

    Null and empty texts are scored like any other, rows without id too; all columns stay as they are.
    """
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    name = "score" + "_" * max(map(len, docs.columns))  # longer than any other
    return add_quality(docs, model, name).where(F.col(name) >= KEEP_SCORE).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Different texts that share an id count as documents of their own, behind all others.
    """
    ensure_checkpoint_dir(spark)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        dropped = near_duplicates(docs, NEAR_PERCENT).where("not kept").select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    high = docs.agg(F.max("doc_id").cast("long")).first()[0]
    texts = docs.join(repeated, "doc_id", "left_semi").select(
        F.col("doc_id").alias("shared_id"), F.xxhash64("text").alias("shared_hash")).distinct()
    texts = texts.withColumn("own_id", F.lit(high + 1) + F.monotonically_increasing_id()).checkpoint()
    is_text = (docs["doc_id"] == texts["shared_id"]) & (F.xxhash64(docs["text"]) == texts["shared_hash"])
    own = docs.join(texts, is_text, "left").select(
        F.coalesce(texts["own_id"], docs["doc_id"]).alias("doc_id"), docs["text"], F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    kept = own.join(near_duplicates(own, NEAR_PERCENT).where("not kept").select("doc_id"), "doc_id", "left_anti")
    is_shared = F.coalesce(F.col("doc_id") > high, F.lit(False))
    return kept.where(~is_shared).union(kept.where(is_shared).dropDuplicates(["doc_id"])).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item.

    Null and empty texts hold none and stay; rows that share an id are told apart by their text.
    """
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    bad = found.where("n_hit > 0").select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash"))
    is_bad = docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_hash"])
    return docs.join(bad, is_bad, "left_anti")


def redact_document_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark and count the characters anew.

    Every row stays, null and empty texts unchanged.
    """
    clean = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of the documents into training sequences, similar documents together.

    Null and empty texts have an end id alone; columns other than ``doc_id`` and ``text`` are ignored.
    """
    return pack_along_curve(docs, tokenizer_text())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("secrets", redact_document_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; what each keeps is stored before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
