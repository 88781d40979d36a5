"""Benchmark passages in documents, by a prefix-filtered join with exact verification.

A benchmark item is cut into windows of ten consecutive words.  A document holds a
window only if it holds all its words, so one of them, the word that is rarest in
the documents, is a sufficient join prefix.  Where it occurs, its place in the
window fixes the only possible start; starts beyond the document's ends are
dropped and the rest are compared word by word.  Everything is built from
DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Bytes of benchmark text that are broadcast at a time; a larger benchmark takes a pass over the documents for each block.
BLOCK_BYTES = 4 << 20

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, A-Z as a-z."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def _windows(items: DataFrame, size: int) -> DataFrame:
    """``(window, items)``: each distinct run of ``size`` item words, or the whole of a shorter item."""
    words = items.select("item_id", benchmark_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), size).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items")))


def _prefixes(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``(word, place, window, items)``: the word of each window that the documents hold least often."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = (docs.select(F.explode_outer("words").alias("word")).join(F.broadcast(vocabulary), "word")
              .groupBy("word").count())
    placed = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    rarest = F.min_by(F.struct("word", "place", "items"),
                      F.struct(F.coalesce("count", F.lit(0)), F.col("word"), F.col("place")))
    return (placed.join(F.broadcast(counts), "word", "left").groupBy("window").agg(rarest.alias("first"))
            .select("first.word", "first.place", "window", "first.items"))


def _covered(spans: Column) -> Column:
    """Words inside at least one of the sorted ``(start, stop)`` spans."""
    start = F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        spans, start,
        lambda done, s: F.struct(
            F.greatest(done["stop"], s["stop"]).alias("stop"),
            (done["words"] + F.greatest(s["stop"] - F.greatest(done["stop"], s["start"]), F.lit(0))).alias("words")),
        lambda done: done["words"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs (doc_id, text)`` with what it holds of ``benchmark (item_id, text)``.

    ``n_words``; ``spans``, the places ``(start, stop)`` of item windows in words,
    counted from 0; ``n_hit``, the words inside any of them; ``items``, the sorted
    ids (as text) of the items with a window in the document; ``text_hash``, Spark's
    ``xxhash64`` of the text, which tells rows with one id apart.  Null and blank texts have
    no words; items without words match nothing; an item without id is matched but
    not listed.  Repeated rows get a row each.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), benchmark_words(F.col("text")).alias("words"))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1

    found = None
    for block in range(blocks):
        windows = _windows(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block), size).checkpoint()
        prefixes = _prefixes(windows, docs).checkpoint()
        # The empty word before the others stands for the document itself, so that one without a match stays.
        tokens = F.concat(F.array(F.lit("")), F.col("words")) if block == 0 else F.col("words")
        shift = 1 if block == 0 else 0
        start = F.col("at") - shift - F.col("place")
        is_match = ((start >= 0) & (start + F.size("window") <= F.size("words"))
                    & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")))
        rows = (docs.select("doc_id", "text_hash", "words", F.posexplode_outer(tokens).alias("at", "word"))
                .join(F.broadcast(prefixes), "word", "left")
                .where((F.col("word") == "") | is_match)
                .select("doc_id", "text_hash", F.size("words").alias("n_words"),
                        F.when(F.col("word") != "", F.struct(start.alias("start"), (start + F.size("window")).alias("stop")))
                        .alias("span"), "items", (F.col("word") == "").cast("long").alias("copies")))
        found = rows if found is None else found.union(rows)

    spans = F.array_sort(F.collect_set("span"))
    return (found.groupBy("doc_id", "text_hash")
            .agg(F.max("n_words").cast("long").alias("n_words"), spans.alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
                 F.sum("copies").cast("int").alias("copies"))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("doc_id", "text_hash", "n_words", _covered(F.col("spans")).alias("n_hit"), "spans", "items"))
