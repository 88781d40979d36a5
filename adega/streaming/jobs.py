"""Structured Streaming versions of the incremental jobs.

Each stream reads a folder of landed Parquet files, runs with a checkpoint so
a stop and restart resumes where it left off, and writes every micro-batch
into its own ``batch=<id>`` folder with overwrite.  A batch replayed after a
failure therefore rewrites the same folder instead of adding rows twice, and
the file source hands a replayed batch exactly the same files.

None of these streams uses a watermark: a row is never dropped for arriving
late, it is simply handled in the batch in which it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adega.plans import cleaning, sentiment, silver
from adega.plans.chain import resolve_feedback_users
from adega.sources import bronze, feedback


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _run(query_builder, checkpoint: str, max_files: int):
    """Start a stream over what is available now and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _source(spark: SparkSession, folder: str, schema: StructType, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)


def feedback_intake(spark: SparkSession, source: str, schema: StructType, out: str, rejects: str,
                    checkpoint: str, max_files: int = 1):
    """Parse arriving submissions; parsed ones go to ``out``, others to ``rejects``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = feedback.parse_feedback(batch).checkpoint(eager=True)
        parsed.where("parsed").drop("parsed").write.mode("overwrite").parquet(_batch_path(out, batch_id))
        (parsed.where(~F.col("parsed")).select("post_id", "recebido_em")
         .write.mode("overwrite").parquet(_batch_path(rejects, batch_id)))

    stream = _source(spark, source, schema, max_files).writeStream.foreachBatch(write)
    return _run(stream, checkpoint, max_files)


def sales_to_silver(spark: SparkSession, source: str, schema: StructType, masters: dict[str, DataFrame],
                    out: str, rejects: str, checkpoint: str, max_files: int = 1):
    """Type arriving sales lines against the master tables; accepted lines to
    ``out`` and rejected lines with reasons to ``rejects``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        typed = silver.type_sales(batch, masters).checkpoint(eager=True)
        silver.accepted(typed).write.mode("overwrite").parquet(_batch_path(out, batch_id))
        silver.rejected(typed).write.mode("overwrite").parquet(_batch_path(rejects, batch_id))

    stream = _source(spark, source, schema, max_files).writeStream.foreachBatch(write)
    return _run(stream, checkpoint, max_files)


def clean_and_score(spark: SparkSession, source: str, schema: StructType, users: DataFrame,
                    resources: cleaning.TextResources, scorer: sentiment.TokenScorer,
                    cleaned_out: str, log_out: str, checkpoint: str, max_files: int = 1):
    """Validate arriving submissions, clean the valid ones' comments and score
    them; cleaned rows and sentiment rows are written per batch.

    A batch has few files, so its rows are spread over all tasks before the work starts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # Stored once: the filter on valid rows would otherwise parse each body again.
        validated = feedback.validate_feedback(feedback.parse_feedback(batch.repartition("post_id"))).checkpoint(eager=True)
        attributed = resolve_feedback_users(feedback.accepted_feedback(validated), users)
        parents = attributed.select("object_id", "comentarios", "datahora", "utilizador_id")
        cleaned = cleaning.cleaned_rows(parents, "object_id", ["comentarios"], resources,
                                        keep=["datahora", "utilizador_id"]).checkpoint(eager=True)
        cleaned.write.mode("overwrite").parquet(_batch_path(cleaned_out, batch_id))
        rows = cleaned.select(F.lit("feedback").alias("origin"), F.col("r_id").alias("origin_id"),
                              "utilizador_id", F.col("comentarios").alias("text"), "datahora")
        scored = scorer.score(rows, "text")
        scored.write.mode("overwrite").parquet(_batch_path(log_out, batch_id))

    stream = _source(spark, source, schema, max_files).writeStream.foreachBatch(write)
    return _run(stream, checkpoint, max_files)


def daily_sales(spark: SparkSession, source: str, schema: StructType, masters: dict[str, DataFrame], out: str,
                checkpoint: str, max_files: int = 1):
    """Totals of accepted sales per day and store, kept in the state store; each batch writes those it changed.

    Values are summed as decimals, so the order of arrival does not matter.
    """
    sales = silver.accepted(silver.type_sales(_source(spark, source, schema, max_files), masters))
    value = (F.col("quantidade") * F.col("valor_unitario")).cast("decimal(38,10)")
    totals = sales.groupBy(F.to_date("datahora").alias("dia"), "loja_id").agg(
        F.count(F.lit(1)).alias("vendas"), F.sum("quantidade").alias("quantidade"), F.sum(value).alias("valor"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_path(out, batch_id))

    return _run(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, max_files)


def current_daily_sales(spark: SparkSession, out: str) -> DataFrame:
    """The totals that ``daily_sales`` has reached: the last written version of each day and store."""
    last = spark.read.parquet(out).groupBy("dia", "loja_id").agg(F.max_by(F.struct("vendas", "quantidade", "valor"), "batch_id").alias("last"))
    return last.select("dia", "loja_id", "last.vendas", "last.quantidade", F.col("last.valor").cast("double").alias("valor"))


def feed_dedup(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
               max_files: int = 1):
    """Keyed state per feed entry (earliest fetch and fetch count), kept across
    restarts in the state store; each batch writes the entries it changed."""
    entries = (_source(spark, source, schema, max_files)
               .groupBy(bronze.feed_entry_key().alias("_e"))
               .agg(F.min(F.struct("datahora", "_id", "fonte_url", "link", "titulo")).alias("_f"),
                    F.count(F.lit(1)).alias("fetches")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.to_json("_e").alias("entry"), "_f", "fetches", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").parquet(_batch_path(out, batch_id)))

    stream = entries.writeStream.outputMode("update").foreachBatch(write)
    return _run(stream, checkpoint, max_files)


def latest_entries(spark: SparkSession, out: str) -> DataFrame:
    """Current state of ``feed_dedup``: the last written version of each entry."""
    changes = spark.read.parquet(out)
    last = changes.groupBy("entry").agg(F.max_by(F.struct("_f", "fetches"), "batch_id").alias("_l"))
    return last.select(F.col("_l._f._id").alias("bronze_id"), F.col("_l._f.fonte_url").alias("fonte_url"),
                       F.col("_l._f.link").alias("link"), F.col("_l._f.titulo").alias("titulo"),
                       F.col("_l._f.datahora").alias("datahora"), F.col("_l.fetches").alias("fetches"))
