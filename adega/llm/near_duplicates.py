"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document's signature is a row of 16-bit MinHash symbols.  It is split into
chunks; by the pigeonhole principle two signatures that differ in fewer than
``CHUNKS * (ERRORS + 1)`` symbols have a chunk with at most ``ERRORS``
differences.  Every way to leave ``ERRORS`` symbols out of a chunk gives a key, so
all such pairs share a key.  Links are then confirmed on the full shingle sets.

Groups of copies stay linear: equal sets are one representative, and a key links its
members to one centre.  Members that this leaves outside the group's main component are
compared with the whole group in blocks of bounded size, spread over many tasks, each
of which returns no more links than join what was apart.  A group with more outsiders
than a block holds, such as pages of one template, is split first: sets of a link share
one of their rarest shingles, so only members that do are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adega.llm.words import find_words, hash_shingles, hash_words, mix, text_bytes
from adega.operators.components import connected_components
from adega.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
CHUNKS, CHUNK_SYMBOLS, ERRORS = 8, 6, 1
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Members of a group that are compared with as many others at a time.
BLOCK = 512
#: Shingles are counted in this many slots, a power of two, to tell rare ones from common ones.
SLOTS = 1 << 20
#: Symbols in which signatures of a link may differ; at a likeness of 0.8 more do so in about one of a million links.
MAX_DISTANCE = 24

_SEEDS = mix(np.arange(1, 2 * SYMBOLS + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _SEEDS[:SYMBOLS, None] | np.uint64(1), _SEEDS[SYMBOLS:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the least hash of the set under each of ``SYMBOLS`` hash functions."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        hashes = shingles[None, at:at + 4096] * _FACTORS + _SHIFTS
        np.minimum(least, (hashes ^ (hashes >> np.uint64(29))).min(axis=1), out=least)
    return (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """For each chunk, a key for every choice of one symbol that is left out."""
    places = mix(np.arange(SYMBOLS, dtype=np.uint64) + np.uint64(977)) | np.uint64(1)
    parts = mix(symbols.astype(np.uint64) + np.uint64(1)) * places
    parts = parts.reshape(CHUNKS, CHUNK_SYMBOLS)
    return mix(parts.sum(axis=1, keepdims=True) - parts + places.reshape(CHUNKS, CHUNK_SYMBOLS)).reshape(-1)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(texts)
    begins, stops, words = find_words(data, offsets)
    for shingles in hash_shingles(hash_words(data, begins, stops), words, SHINGLE_WORDS):
        yield np.unique(shingles)


def _small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches):
        sizes, ids, symbols = [], [], []
        for shingles in _sets(batch["text"]):
            sizes.append(len(shingles))
            ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            symbols.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(symbols, pa.binary())],
            ["doc_id", "n_shingles", "set_id", "symbols"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches):
        keys = [chunk_keys(np.frombuffer(s, dtype=np.uint16)) for s in batch["symbols"].to_pylist()]
        if keys:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)),
                 pa.array(np.repeat(batch["rep"].to_numpy(zero_copy_only=False), CHUNKS * CHUNK_SYMBOLS))],
                ["key", "rep"])


def _distance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches, 20_000):
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS)
                for c in ("symbols_a", "symbols_b"))
        apart = (a != b).sum(axis=1)
        near = pa.array(apart <= MAX_DISTANCE)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(apart, pa.int32())],
                                         ["a", "b", "distance"]).filter(near)


def _write_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches):
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([s.tobytes() for s in _sets(batch["text"])], pa.binary())], ["rep", "shingles"])


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            keep = []
            for x, y in zip(batch["shingles_a"], batch["shingles_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in _small(batches):
        for shingles in batch["shingles"]:
            np.add.at(total, np.frombuffer(shingles.as_buffer(), np.uint64) & np.uint64(SLOTS - 1), 1)
    slots = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(total[slots])], ["slot", "n"])


def _rarest(counts: np.ndarray, percent: int):
    """A row for each of a set's rarest shingles, as many as a set of a link can lack and one more.

    All sets order shingles alike, so two sets of a link share one of these whatever the counts are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            rare = []
            for shingles in batch["shingles"]:
                own = np.frombuffer(shingles.as_buffer(), np.uint64)
                order = np.argsort(counts[own & np.uint64(SLOTS - 1)], kind="stable")
                rare.append(own[order[:len(own) + percent * len(own) // -100 + 1]])
            if rare:
                rows = np.repeat(np.arange(len(rare)), [len(x) for x in rare])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rare).view(np.int64)), batch["rep"].take(pa.array(rows)), batch["label"].take(pa.array(rows))],
                    ["centre", "rep", "label"])

    return run


def _split_by_rarest(members: DataFrame, percent: int) -> DataFrame:
    """Groups ``(centre, rep, label)`` of ``members (rep, label, shingles)`` that share a rare shingle.

    Groups with the same members are one.
    """
    found = members.mapInArrow(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.float32)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    groups = members.mapInArrow(_rarest(counts, percent), "centre long, rep long, label long").checkpoint()
    alike = [F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("rep", F.lit(k))).alias(f"sum_{k}") for k in range(2)]]
    once = (groups.groupBy("centre").agg(*alike, F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
            .groupBy("n", "sum_0", "sum_1").agg(F.min("centre").alias("centre")))
    return groups.join(once.select("centre"), "centre")


def _find_outsiders(groups: DataFrame) -> DataFrame:
    """``(centre, main, outside, inside)``: a group's most common label, and how many members lack and have it.

    Groups of one label are left out.
    """
    labels = groups.groupBy("centre", "label").agg(F.count("*").alias("n"))
    return (labels.groupBy("centre").agg(F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("members"))
            .where("members > most.n")
            .select("centre", F.col("most.label").alias("main"), (F.col("members") - F.col("most.n")).alias("outside"),
                    F.col("most.n").alias("inside")))


def _deal_to_blocks(groups: DataFrame, outsiders: DataFrame) -> DataFrame:
    """A row for each pair of blocks that a member takes part in: outsiders meet all blocks, others those of outsiders."""
    first, rest = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("outside", "inside"))
    is_outside, place, own, other = F.col("label") != F.col("main"), F.xxhash64("rep"), F.col("own"), F.col("other")
    return (groups.join(outsiders, "centre")
            .withColumn("own", F.when(is_outside, F.pmod(place, first)).otherwise(first + F.pmod(place, rest)).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(is_outside, first + rest).otherwise(first) - 1)))
            .select("centre", F.concat_ws("-", F.least("own", other), F.greatest("own", other)).alias("pair"),
                    (own <= other).alias("is_left"), (own >= other).alias("is_right"), "rep", "label"))


def _compare(left: list[tuple], right: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """A link for every two labels that any pair of a left and a right member joins.

    Members are ``(rep, label, shingles)``.  All pairs are compared on their full sets,
    but for those whose labels an earlier link has joined.
    """
    sets = [np.frombuffer(m[2], np.uint64) for m in (*left, *right)]
    sizes = np.array([len(x) for x in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    theirs, their_starts = places[starts[len(left)]:], starts[len(left):-1] - starts[len(left)]
    labels = np.array([m[1] for m in (*left, *right)], np.int64)
    held = np.zeros(len(values), bool)
    for i, member in enumerate(left):
        if (labels[len(left):] == labels[i]).all():
            continue
        own = places[starts[i]:starts[i + 1]]
        held[own] = True
        shared = np.add.reduceat(held[theirs], their_starts, dtype=np.int64)
        held[own] = False
        near = 100 * shared >= percent * (sizes[i] + sizes[len(left):] - shared)
        for j in np.flatnonzero(near & (labels[len(left):] != labels[i])):
            if labels[len(left) + j] != labels[i]:
                yield member[0], right[j][0]
                labels[labels == labels[len(left) + j]] = labels[i]


def _link_blocks(percent: int):
    """Compares pairs of blocks; rows come sorted by centre and pair of blocks, at most about two blocks of each."""
    def links(rows: list[tuple]) -> pa.RecordBatch:
        found = list(_compare([r[4:] for r in rows if r[2]], [r[4:] for r in rows if r[3]], percent))
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in _small(batches):
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[0][:2] != row[:2]:
                    yield links(held)
                    held = []
                held.append(row)
        if held:
            yield links(held)

    return run


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when ``100 * shared >= percent * all`` for their sets
    of distinct five-word shingles (A-Z as a-z; fewer words make one shingle).
    ``component_id`` is the smallest id that links reach.  Null and blank texts have
    no shingles and no links.  A row without id keeps a null component and is kept.
    Rows that repeat an id get a row each.  Columns besides the two are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = docs.mapInArrow(
        _describe, "doc_id long, n_shingles long, set_id binary, symbols binary").checkpoint()
    sets = described.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "symbols")).alias("first"))
    reps = sets.select("set_id", "first.doc_id", "first.symbols").withColumnRenamed("doc_id", "rep").checkpoint()

    keys = reps.mapInArrow(_keys, "key long, rep long")
    shared = keys.groupBy("key").agg(F.min("rep").alias("centre"), F.count("*").alias("members")).where("members > 1")
    buckets = keys.join(shared, "key").checkpoint()

    symbols = reps.select("rep", "symbols")
    near = (buckets.where("rep <> centre").select(F.col("rep").alias("a"), F.col("centre").alias("b")).distinct()
            .join(symbols.toDF("a", "symbols_a"), "a").join(symbols.toDF("b", "symbols_b"), "b")
            .mapInArrow(_distance, "a long, b long, distance int"))
    nearest = near.groupBy("a").agg(F.min(F.struct("distance", "b")).alias("to")).select("a", "to.b")

    members = buckets.select(F.col("rep").alias("doc_id")).distinct()
    shingles = (docs.join(members, "doc_id").join(reps.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
                .mapInArrow(_write_sets, "rep long, shingles binary").checkpoint())

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.join(shingles.toDF("a", "shingles_a"), "a").join(shingles.toDF("b", "shingles_b"), "b")
                .mapInArrow(_confirm(percent), "a long, b long").checkpoint())

    links = confirmed(nearest)
    labels = connected_components(links)

    around = buckets.select("centre", "rep").distinct().join(labels.withColumnRenamed("id", "rep"), "rep", "left").select(
        "centre", "rep", F.coalesce("component", "rep").alias("label"))
    outsiders = _find_outsiders(around).checkpoint()
    many = around.join(outsiders.where(F.col("outside") > BLOCK), "centre").select("rep", "label").distinct()
    split = _split_by_rarest(many.join(shingles, "rep"), percent)
    dealt = _deal_to_blocks(around, outsiders.where(F.col("outside") <= BLOCK)).union(_deal_to_blocks(split, _find_outsiders(split)))
    spread = dealt.join(shingles, "rep").select("centre", "pair", "is_left", "is_right", "rep", "label", "shingles")
    more = (spread.repartition("centre", "pair").sortWithinPartitions("centre", "pair")
            .mapInArrow(_link_blocks(percent), "a long, b long").checkpoint())
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    groups = reps.select("set_id", "rep").join(labels.withColumnRenamed("id", "rep"), "rep", "left").select(
        "set_id", F.coalesce("component", "rep").alias("group"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return (described.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
