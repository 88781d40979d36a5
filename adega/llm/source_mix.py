"""A training mix that takes each source in proportion to a weight.

The words of each source form one stream, cut into blocks of fixed length.  The mix
is a row of slots, each filled by one block, and is dealt out in shards.  How many slots
of a shard go to which source is drawn at random: the counts are multinomial, given that
over all shards each source gets the slots of its target.  (Free draws would miss small
targets and repeat some documents too often.)  A source fills its slots by a
pseudorandom order of its blocks, and by another order when it starts over.
"""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 16
#: Slots that one task fills.
TASK_SLOTS = 1 << 22
MOST_REPEATS = 3
#: Each round doubles the places that a number can move to.
SHUFFLE_ROUNDS = 24
#: Tables of sources up to this many rows are broadcast.
BROADCAST_SOURCES = 1 << 14
_CELLS = 1 << 10


class Mix(NamedTuple):
    documents: DataFrame
    pieces: DataFrame


def count_words(text: Column) -> Column:
    """The number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _shuffled(number: Column, n: Column, *seed: Column) -> Column:
    """The place of ``number``, from 0 to n - 1, in a pseudorandom order of these numbers.

    Each round pairs all numbers off and swaps about half of the pairs, so every ``n`` is permuted exactly.
    """
    def turn(place: Column, key: Column) -> Column:
        pair = F.array(place, F.pmod(key - place, n))
        swap = F.xxhash64(F.array_max(pair), key).bitwiseAND(1).cast("int")
        return F.get(pair, swap)

    keys = F.array(*(F.shiftright(F.xxhash64(F.lit(k), *seed), 1) for k in range(SHUFFLE_ROUNDS)))
    return F.aggregate(keys, number, turn)


def source_targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources (source_size, weight, ...)`` with ``target``: the sum of all sizes, shared by weight.

    No target passes ``most_repeats`` times its source's size; what is left over goes to the others by weight.
    """
    most = F.col("source_size") * float(most_repeats)
    order = Window.orderBy(most / F.col("weight"), "source")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The sources that reach their limit come first in this order; the first that does not sets the share of a weight.
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    shared = sources.withColumn("share", share).withColumn("is_full", most <= F.col("share") * F.col("weight"))
    level = F.max(F.when(~F.col("is_full"), F.col("share"))).over(everything)
    return shared.withColumn("target", F.when(F.col("is_full"), most).otherwise(level * F.col("weight"))).drop("share", "is_full")


def _draw_slots(sources: DataFrame, shard_slots: int) -> DataFrame:
    """The slots ``(shard, slot, stream, block)`` of the mix."""
    n_sources, slots = sources.agg(F.count("*"), F.sum("slots")).first()
    spark = sources.sparkSession
    slots = slots or 0
    width = slots // _CELLS + 1
    last = F.sum("slots").over(Window.orderBy("stream"))
    owners = (sources.where("slots > 0").select("stream", (last - F.col("slots")).alias("first"), last.alias("stop"))
              .withColumn("cell", F.explode(F.expr(f"sequence(first div {width}, (stop - 1) div {width})"))))
    if n_sources <= BROADCAST_SOURCES:
        owners = F.broadcast(owners)
    tickets = spark.range(slots).withColumn("ticket", _shuffled(F.col("id"), F.lit(slots), F.lit("tickets")))
    counts = (tickets.select(F.expr(f"id div {shard_slots}").alias("shard"), "ticket", F.expr(f"ticket div {width}").alias("cell"))
              .join(owners, "cell").where("first <= ticket and ticket < stop")
              .groupBy("shard", "stream").agg(F.count("*").alias("drawn")))

    def drawn_before(key: str, order: str) -> Column:
        window = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("drawn").over(window), F.lit(0))

    counts = (counts.withColumn("number", drawn_before("stream", "shard")).withColumn("slot", drawn_before("shard", "stream"))
              .withColumn("shard_size", F.sum("drawn").over(Window.partitionBy("shard"))))
    blocks = sources.select("stream", "blocks", F.xxhash64("source").alias("seed"))
    # A few rows stand for all slots, so they are dealt out by number, which adaptive execution leaves as it is.
    tasks = max(spark.sparkContext.defaultParallelism, slots // TASK_SLOTS + 1)
    filled = (counts.repartition(tasks, "shard", "stream").join(F.broadcast(blocks) if n_sources <= BROADCAST_SOURCES else blocks, "stream")
              .withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("drawn") - 1)))
              .withColumn("number", F.col("number") + F.col("k")).withColumn("repeat", F.expr("number div blocks")))
    return filled.select("shard", _shuffled(F.col("slot") + F.col("k"), F.col("shard_size"), F.lit("slots"), F.col("shard")).alias("slot"), "stream",
                         _shuffled(F.col("number") % F.col("blocks"), F.col("blocks"), F.col("seed"), F.col("repeat")).alias("block"))


def mix_sources(docs: DataFrame, weights: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
                most_repeats: int = MOST_REPEATS) -> Mix:
    """Mix ``docs (doc_id, text, source)`` by ``weights (source, weight)``; returns two tables.

    ``documents`` has a row per row of ``docs``: ``doc_id``, ``text_hash`` (Spark's ``xxhash64`` of the text),
    ``size`` in words, and its source's ``source_size`` and ``target``, the words that the mix takes of it; ``stream`` and
    ``start`` are the source's number and the words of it before the document.  ``pieces`` is the mix: slot
    ``slot`` of ``shard`` holds, from word ``offset`` on, the ``length`` words of a document from its word ``begin`` on.

    Null and blank texts have no words and are in no piece.  Documents without a source are one source.
    Sources without a positive weight are left out: their target is 0, and the mix is as large as the others together.  Repeated rows are documents of their own.
    Other columns are ignored.  Equal input gives an equal mix.
    """
    buckets = isqrt(docs.count()) + 1
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), count_words(F.col("text")).alias("size"))
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(buckets))).checkpoint()

    # Streams are numbered in two steps, documents in buckets and then buckets, as one source may hold most documents.
    groups = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sizes = groups.groupBy(F.col("source").alias("of")).agg(F.sum("words").alias("source_size"))
    weighed = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").cast("double").alias("weight"))
    known = sizes.join(weighed, F.col("of").eqNullSafe(F.col("source")), "left")
    taken = source_targets(known.where("weight is not null").select(F.col("of").alias("source"), "source_size", "weight"), most_repeats)
    left_out = known.where("weight is null").select(F.col("of").alias("source"), "source_size", F.lit(0.0).alias("weight"), F.lit(0.0).alias("target"))
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.least(F.round(F.col("target") * F.col("blocks") / F.greatest("source_size", F.lit(1))).cast("long"), F.col("blocks") * most_repeats)
    sources = (taken.union(left_out).withColumn("blocks", blocks).withColumn("slots", slots)
               .withColumn("stream", F.row_number().over(Window.orderBy("source"))).checkpoint())

    in_stream = Window.partitionBy("stream").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = (groups.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source")))
              .select("of", F.col("bucket").alias("in_bucket"), "stream", "source_size", "target",
                      F.coalesce(F.sum("words").over(in_stream), F.lit(0)).alias("first")))
    in_bucket = Window.partitionBy("source", "bucket").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    documents = (sized.withColumn("before", F.coalesce(F.sum("size").over(in_bucket), F.lit(0)))
                 .join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in_bucket")))
                 .select("doc_id", "text_hash", "size", "source_size", "target", "stream", (F.col("first") + F.col("before")).alias("start")))

    begin = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    pieces = (documents.where("size > 0")
              .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
              .withColumn("begin", begin)
              .withColumn("length", F.least("size", (F.col("block") + 1) * block_words - F.col("start")) - F.col("begin"))
              .withColumn("offset", F.col("start") + F.col("begin") - F.col("block") * block_words))
    mixed = pieces.join(_draw_slots(sources, shard_slots), ["stream", "block"])
    return Mix(documents, mixed.select("shard", "slot", "offset", "doc_id", "text_hash", "begin", "length", "stream", "start"))


def words_taken(mix: Mix) -> DataFrame:
    """The documents of a mix with ``taken``, the words that the mix takes of each, repeats counted."""
    taken = mix.pieces.groupBy(F.col("stream").alias("of"), F.col("start").alias("at")).agg(F.sum("length").alias("taken"))
    # Only documents with words have a start of their own.
    is_own = (F.col("stream") == F.col("of")) & (F.col("start") == F.col("at")) & (F.col("size") > 0)
    return mix.documents.join(taken, is_own, "left").drop("of", "at").fillna(0, ["taken"])
