"""What each of several document filters removes in every order they can be applied in.

Each filter has a table of the documents that fail it.  Left-anti joins with these tables
give what is left after each set of filters; a step of an order leads from one such set to the next.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adega.session import fresh_folder

_KEY = ["doc_id", "text_hash"]


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short, repetitive, shouting, or with symbols of markup and code."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals * 100 > F.char_length(text) * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def _is_same(left: DataFrame, right: DataFrame) -> Column:
    return reduce(Column.__and__, (left[c].eqNullSafe(right[c]) for c in _KEY))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each source of ``docs (doc_id, text, source)``, order of the filters A to E, and step of that order.

    A to D are those of :func:`text_failures`; E fails copies of a text with a smaller doc_id.  Columns:
    ``part``, the source; ``filter_order``; ``step``, from 1; the documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed by it, with ``quality`` or ``toxic`` 1 in ``labels (doc_id, quality, toxic)``); and ``shapley``,
    what its filter removes in all orders together.

    A null text counts as empty and a null source as ''.  A document without id is nobody's copy, and no document
    is a copy of it.  Repeated rows count each.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "audit")
    text = F.coalesce(F.col("text"), F.lit(""))
    checks = text_failures(text)
    checked = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.xxhash64(text).alias("text_hash"),
                          F.unhex(F.md5(text)).alias("digest"), *(fails.alias(name) for name, fails in checks.items()))
    checked.write.parquet(f"{folder}/documents")
    checked = spark.read.parquet(f"{folder}/documents")

    first = checked.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    failing = {name: checked.where(name) for name in checks}
    failing["E"] = checked.where("doc_id is not null").join(first, ["doc_id", "digest"], "left_anti")
    for name, rows in failing.items():
        rows.select(_KEY).distinct().write.parquet(f"{folder}/failing_{name}")

    def marked(label: str) -> DataFrame:
        return everyone.join(labels.where(F.col(label) == 1).select("doc_id"), "doc_id", "left_semi").select(everyone.columns)

    everyone = checked.select(*_KEY, "part")
    left = reduce(DataFrame.union, (rows.withColumn("kind", F.lit(kind)) for kind, rows in (
        ("all", everyone), ("good", marked("quality")), ("toxic", marked("toxic"))))).withColumn("applied", F.lit(0))
    counts = None
    for bit, name in enumerate(failing):
        fails = spark.read.parquet(f"{folder}/failing_{name}")
        passed = left.join(fails, _is_same(left, fails), "left_anti").withColumn("applied", F.col("applied") + (1 << bit))
        if bit + 1 < len(failing):
            left.union(passed).write.parquet(f"{folder}/left_{name}")
            left = spark.read.parquet(f"{folder}/left_{name}")
        else:
            counts = left.union(passed).groupBy("part", "applied", "kind").agg(F.count("*").alias("n"))
    return _steps(counts, list(failing))


def _steps(counts: DataFrame, names: list[str]) -> DataFrame:
    """The steps of all orders, from what is left of each part after each set of filters."""
    steps, full = [], (1 << len(names)) - 1
    for order in permutations(range(len(names))):
        applied = 0
        for step, bit in enumerate(order, 1):
            steps.append(("".join(names[k] for k in order), step, applied, 1 << bit))
            applied |= 1 << bit
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, bit int")

    def left(kind: str, applied: Column) -> Column:
        return F.coalesce(F.element_at("left", F.struct(F.lit(kind).alias("kind"), applied.alias("applied"))), F.lit(0))

    entry = F.struct(F.struct("kind", "applied"), "n")
    before, bit, after = F.col("before"), F.col("bit"), F.col("before").bitwiseOR(F.col("bit"))
    removed = left("all", before) - left("all", after)
    found = (counts.groupBy("part").agg(F.map_from_entries(F.collect_list(entry)).alias("left"))
             .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(full))))
             .join(F.broadcast(steps), "before")
             .select("part", "filter_order", "step", left("all", after).alias("kept"), removed.alias("removed"),
                     (left("all", F.lit(0)) - left("all", bit) - removed).alias("redundant"),
                     (left("all", F.lit(full).bitwiseXOR(bit)) - left("all", F.lit(full))).alias("unique_fails"),
                     (left("good", before) - left("good", after)).alias("good_lost"),
                     (left("toxic", before) - left("toxic", after)).alias("toxic_lost"), "bit"))
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")
