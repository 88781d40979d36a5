"""Document fingerprints by winnowing, from DataFrame functions alone.

Every run of ``GRAM_WORDS`` words has a hash; of each ``WINDOW_GRAMS`` hashes in a row the
least is kept, the rightmost of equal ones, with its place.  Two texts that share a
run of ``GRAM_WORDS + WINDOW_GRAMS - 1`` words therefore share a kept hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM_WORDS = 5
#: A power of two: minima of windows are built from those of half the size.
WINDOW_GRAMS = 8
PLACE_BITS = 24
#: Documents, on average, that stand in one group when each is given its successor.
GROUP_ROWS = 4096
#: Ranges of ids are found in two steps by at most this many limits each, so that all limits take 134 MB at most.
LIMITS = 4096
#: Groups whose first ids are sent to all tasks; more are joined by a shuffle.
BROADCAST_GROUPS = 500_000


def add_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the winnowed hashes of column ``text``, in the order of their places.

    An entry holds the hash in its upper 40 bits; the lower 24 count down from all ones at
    the first word (modulo 2^24), so that the rightmost of equal hashes is the least.
    Fewer words than a run are one run; null and blank texts have no entries.
    """
    # Each step refers to the array before it twice, which keeps the steps apart in the plan.
    hashes, grams = f"{name}_words", f"{name}_grams"
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    docs = docs.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))

    def entry(word: Column, i: Column) -> Column:
        run = F.xxhash64(word, *[F.get(hashes, i + k) for k in range(1, GRAM_WORDS)])
        return F.shiftleft(run, PLACE_BITS).bitwiseOR((F.lit((1 << PLACE_BITS) - 1) - i % (1 << PLACE_BITS)).cast("long"))

    docs = docs.withColumn(grams, F.slice(F.transform(hashes, entry), 1, F.greatest(F.size(hashes) - GRAM_WORDS + 1, F.lit(1))))
    least, width = grams, 1
    while width < WINDOW_GRAMS:
        wider = f"{name}_least_{2 * width}"
        docs = docs.withColumn(wider, _least_with_later(least, width)).drop(*{least} - {grams})
        least, width = wider, 2 * width
    kept = F.array_distinct(F.slice(least, 1, F.greatest(F.size(grams) - WINDOW_GRAMS + 1, F.lit(1))))
    return docs.withColumn(name, kept).drop(hashes, grams, least)


def _least_with_later(values: str, distance: int) -> Column:
    """Of each entry and the one ``distance`` places on, the lesser."""
    return F.transform(values, lambda x, i: F.least(x, F.get(values, i + distance)))


def likeness(a: str, b: str) -> Column:
    """Shared hashes of two fingerprints over all their hashes; 1 if neither has any."""
    left, right = (F.array_distinct(F.transform(x, lambda e: F.shiftright(e, PLACE_BITS))) for x in (a, b))
    shared = F.size(F.array_intersect(left, right))
    every = F.size(F.array_union(left, right))
    return F.when(every == 0, F.lit(1.0)).otherwise(shared / F.greatest(every, F.lit(1)))


def _numbers(values: list[float], kind: str) -> Column:
    """A constant array, written as one text to keep the plan small."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _count_up_to(limits: Column, most: int, value: Column) -> Column:
    """How many of the ascending ``limits``, ``most`` at most, are not above ``value``, by halving steps."""
    steps = _numbers([1 << k for k in reversed(range(most.bit_length()))], "int")
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(limits, n + step - 1) <= value, n + step).otherwise(n))


def _quantiles(n: int) -> Column:
    return F.percentile_approx("place", _numbers([k / n for k in range(n)], "double"), max(10_000, 10 * n))


def group_by_place(docs: DataFrame) -> DataFrame:
    """``docs`` in ranges of descending ``doc_id``, with the columns ``group``, ``place`` and ``guest``.

    Ranges let each task order a few thousand documents; their limits are quantiles of the
    ids, so that gaps between ids do not matter.  The first row of a range is also
    a guest of the range before it, and that of the first range a guest of the last.
    """
    low, n = docs.agg(F.min("doc_id"), F.count("*")).first()
    low, parts = (low or 0) - 1, n // GROUP_ROWS + 1
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(low)))
    wide = min(parts, LIMITS)
    narrow = min(-(-parts // wide), LIMITS)
    limits = _numbers(docs.agg(_quantiles(wide)).first()[0] or [low], "long")
    docs = docs.withColumn("range", _count_up_to(limits, wide, F.col("place")))
    within = docs.groupBy("range").agg(_quantiles(narrow).alias("limits")).checkpoint()
    docs = (docs.join(F.broadcast(within), "range")
            .withColumn("group", -(F.col("range").cast("long") * (LIMITS + 1) + _count_up_to(F.col("limits"), narrow, F.col("place"))))
            .drop("range", "limits"))
    order = Window.orderBy("group")  # one row for each range
    heads = docs.groupBy("group").agg(F.max("place").alias("place")).withColumn("before", F.lag("group").over(order)).checkpoint()
    last = heads.agg(F.max("group")).first()[0] or 0
    heads = heads.select("place", F.coalesce("before", F.lit(last)).alias("to"))
    few = n // GROUP_ROWS <= BROADCAST_GROUPS
    guests = docs.join(F.broadcast(heads) if few else heads, "place").withColumn("group", F.col("to"))
    return docs.withColumn("guest", F.lit(0)).unionByName(guests.drop("to").withColumn("guest", F.lit(1)))


def with_successor(grouped: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``group_by_place`` without guests, with ``next_<column>`` from the next document.

    Equal ids follow by descending text; rows without id come last.  After the last
    document comes the first; a single one is its own successor.
    """
    by = Window.partitionBy("group").orderBy("guest", F.desc("place"), F.desc("text"))
    nexts = [F.lead(c).over(by).alias(f"next_{c}") for c in columns]
    return grouped.select("*", *nexts).where("guest = 0").drop("place", "group", "guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs (doc_id, text)`` and of an edited copy of each text.

    The last half of a text's characters gives way to the first as many of the next
    document, in descending id.  Returns ``doc_id, text, edited, fingerprint,
    edited_fingerprint, near_edited, near_next``.  Null counts as an empty text; repeated
    rows get a row each; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = with_successor(add_fingerprint(group_by_place(docs), "text", "fingerprint"), ["text", "fingerprint"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    docs = add_fingerprint(docs.withColumn("edited", edited).drop("next_text"), "edited", "edited_fingerprint")
    return docs.select("doc_id", "text", "edited", "fingerprint", "edited_fingerprint",
                       likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                       likeness("fingerprint", "next_fingerprint").alias("near_next"))
