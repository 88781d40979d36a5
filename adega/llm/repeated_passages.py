"""Removal of long byte strings that occur more than once, by merged Burrows-Wheeler transforms.

Only text that can repeat needs its suffixes sorted.  Of all runs of ``GRAM`` bytes in a
string of the wanted length the one with the least hash is its anchor, so equal
strings have equal anchors at equal places.  A stretch of starts with one anchor is a
segment.  Segments whose anchor occurs once hold nothing repeated, and where all
segments of an anchor are equal, everything in them is.

The rest, where copies begin and end, meets by anchor.  There every shard of
segments has its own suffix order and transform, whose symbols are the blocks of
bytes before the suffixes.  The transforms are merged by refining the interleave of
the shards: each round sorts it by one more block, without comparing suffixes, and
splits the intervals of common prefixes.  Intervals that are left once the prefix has the wanted
length are the repeated strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adega.llm.words import hash_runs, mix, text_bytes
from adega.session import fresh_folder

LENGTH = 400
GRAM = 200
#: Bytes of a symbol of the transforms; a divisor of the length.
BLOCK = 100
#: Bytes of segments that are merged at a time, and of one shard.  An anchor with more is cut at single starts.
MERGE_BYTES, SHARD_BYTES = 1 << 21, 1 << 18

_PLACE = "doc_id long, text_hash long, start long, stop long"
_LOW = np.uint64((1 << 24) - 1)


def find_segments(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of every segment of a text, and hashes of its anchor and its content."""
    n, width = len(data) - length + 1, length - gram + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = hash_runs(data, np.arange(len(data) - gram + 1), np.full(len(data) - gram + 1, gram))
    # The upper bits order the grams, the lower ones make the rightmost of equal grams the least.
    order = (grams | _LOW) - (np.arange(len(grams), dtype=np.uint64) & _LOW)
    rows = np.append(order, np.full(-len(order) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
    to_right = np.minimum.accumulate(rows, axis=1).reshape(-1)
    to_left = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(to_left[:n], to_right[width - 1:width - 1 + n])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], n) - 1
    ahead = (_LOW - (least[first] & _LOW)).astype(np.int64) - (first & int(_LOW))
    anchor = first + ahead % (1 << 24)
    content = mix(hash_runs(data, first, last + length - first) + (anchor - first).astype(np.uint64))
    return first, last, grams[anchor], content


def repeated_starts(texts: list[np.ndarray], copies: np.ndarray, length: int = LENGTH, block: int = BLOCK,
                    shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For each text of at least ``length`` bytes, whether the string at each start occurs twice or more in all.

    ``copies`` says how often each text stands in the corpus.  Texts are taken as rings, so every
    place has a block before it; strings that cross an end don't count.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    text_of = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(total) - begins[text_of]
    rings = np.concatenate([x for t in texts for x in (t, t[:block])])
    symbols = np.unique(hash_runs(rings, np.arange(total) + text_of * block, np.full(total, block)), return_inverse=True)[1]
    back = begins[text_of] + (place - block) % sizes[text_of]
    ahead = begins[text_of] + (place + block) % sizes[text_of]

    shard_of_text = begins // shard_bytes
    suffixes, transform, shards = [], [], []
    for number, shard in enumerate(np.unique(shard_of_text)):
        own = np.flatnonzero(shard_of_text == shard)
        at = np.arange(begins[own[0]], begins[own[-1]] + sizes[own[-1]])
        keys, there = [], at
        for _ in range(length // block):
            keys.append(symbols[there])
            there = ahead[there]
        at = at[np.lexsort(keys[::-1])]
        suffixes.append(at)
        transform.append(symbols[back[at]])
        shards.append(np.full(len(at), number, np.uint16))
    suffixes, transform, interleave = map(np.concatenate, (suffixes, transform, shards))

    interval = np.zeros(total, np.int64)
    for _ in range(length // block):
        merged = np.empty(total, np.int64)
        merged[np.argsort(interleave, kind="stable")] = transform
        order = np.argsort(merged, kind="stable")
        merged, interval, interleave = merged[order], interval[order], interleave[order]
        interval = np.cumsum(np.append(False, (merged[1:] != merged[:-1]) | (interval[1:] != interval[:-1])))

    at = np.empty(total, np.int64)
    at[np.argsort(interleave, kind="stable")] = suffixes
    whole = place[at] <= sizes[text_of[at]] - length
    often = np.bincount(interval[whole], copies[text_of[at[whole]]], int(interval[-1]) + 1) > 1
    repeated = np.zeros(total, bool)
    repeated[at] = whole & often[interval]
    return [repeated[b:b + n - length + 1] for b, n in zip(begins, sizes, strict=True)]


def _spans(flags: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """The byte ranges that runs of true starts cover."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    for a, b in edges.reshape(-1, 2).tolist():
        yield a, b - 1 + length


def _segments(length: int, gram: int):
    """Segments of ``text``, which lies at byte ``at`` of its document and stands for ``copies``."""
    names = ["doc_id", "text_hash", "start", "stop", "anchor", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part = batch.slice(k, 200)
                data, offsets = text_bytes(part["text"])
                found = [find_segments(data[a:b], length, gram) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                first, last, anchor, content = (np.concatenate([f[i] for f in found]) for i in range(4))
                columns = [part["doc_id"].take(pa.array(rows)), part["text_hash"].take(pa.array(rows)), pa.array(first),
                           pa.array(last + length), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 200):
            part = batch.slice(k, 200)
            data, offsets = text_bytes(part["text"])
            rows = [{"doc_id": doc, "text_hash": text, **s, "bytes": data[a + s["start"]:a + s["stop"]].tobytes()}
                    for a, doc, text, places in zip(offsets.tolist(), *(part[c].to_pylist() for c in ("doc_id", "text_hash", "places")),
                                                    strict=False) for s in places]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [(n, pa.binary() if n == "bytes" else pa.int64())
                 for n in ("doc_id", "text_hash", "start", "stop", "anchor", "copies", "bytes")]))


def _span_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)],
                                      ["doc_id", "text_hash", "start", "stop"])


def _merge(length: int, block: int):
    """Repeated spans of segments that stand once; rows come sorted by anchor."""
    def spans(held: list[dict]) -> pa.RecordBatch:
        texts = [np.frombuffer(r["bytes"], np.uint8) for r in held]
        flags = repeated_starts(texts, np.array([r["copies"] for r in held]), length, block)
        return _span_batch([(r["doc_id"], r["text_hash"], r["start"] + a, r["start"] + b)
                            for r, f in zip(held, flags, strict=True) if r["copies"] == 1 for a, b in _spans(f, length)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= MERGE_BYTES // 2 and row["anchor"] != held[-1]["anchor"]:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield spans(held)

    return run


def _single_strings(length: int):
    """The string at every start of a segment, as a hash of 128 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["bytes"]) - length + 1
                keys = [hashlib.blake2b(row["bytes"][i:i + length], digest_size=16).digest() for i in range(n)]
                same = [pa.array([row[c]] * n, pa.int64()) for c in ("doc_id", "text_hash", "copies")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(row["start"] + np.arange(n)), pa.array(keys, pa.binary())],
                                                 ["doc_id", "text_hash", "copies", "start", "string"])

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 200):
            part = batch.slice(k, 200)
            data, offsets = text_bytes(part["text"])
            out = []
            for a, b, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), part["spans"].to_pylist(), strict=True):
                change = np.zeros(b - a + 1, np.int64)
                if spans:
                    np.add.at(change, [s["start"] for s in spans], 1)
                    np.add.at(change, [s["stop"] for s in spans], -1)
                removed = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
                out.append((edges.reshape(-1, 2).tolist(), data[a:b][~removed].tobytes(), b - a))
            removed = pa.array([[{"start": x, "stop": y} for x, y in o[0]] for o in out],
                               pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([o[2] for o in out], pa.int64()), removed,
                                              pa.array([o[1] for o in out], pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, block: int = BLOCK,
                             merge_bytes: int = MERGE_BYTES) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs (doc_id, text)``.

    Every byte goes that a string of ``length`` bytes covers which also starts elsewhere, in
    the same text or another.  ``removed`` has the maximal ranges, ``kept`` the bytes that are left, which
    may end inside a character.  Null and empty texts have no bytes.  Repeated rows are
    copies of each other, and each gets a row; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "passages")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def with_places(places: DataFrame, column: str) -> DataFrame:
        """``docs`` with an array of the rows of ``places`` for each, null without any."""
        fields = [c for c in places.columns if c not in ("doc_id", "text_hash")]
        lists = stored(places.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(*fields)).alias(column)), column)
        lists = lists.withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"})
        same = docs["doc_id"].eqNullSafe(F.col("of_id")) & (docs["text_hash"] == F.col("of_hash"))
        return docs.join(lists.hint("merge"), same, "left").select("doc_id", "text_hash", "text", column)

    segments = stored(docs.select("doc_id", "text_hash", "text").mapInArrow(
        _segments(length, gram), f"{_PLACE}, anchor long, content long"), "segments")
    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1")
    shared = stored(segments.join(anchors.select("anchor", "differ"), "anchor"), "shared")
    place = ["doc_id", "text_hash", "start", "stop"]

    kinds = stored(shared.where("differ").groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct(*place)).alias("at")).select("anchor", "content", "copies", "at.*"), "kinds")
    copied = shared.where("differ").join(kinds.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
    texts = stored(with_places(kinds.select(*place, "anchor", "copies"), "places").where("places is not null").mapInArrow(
        _cut_texts, f"{_PLACE}, anchor long, copies long, bytes binary"), "texts")

    crowded = stored(texts.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("n")).where(F.col("n") > merge_bytes).select("anchor"),
                     "crowded")
    merged = (texts.join(crowded, "anchor", "left_anti").select(*place, "anchor", "copies", "bytes")
              .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_merge(length, block), _PLACE))
    strings = texts.join(crowded, "anchor", "left_semi").mapInArrow(
        _single_strings(length), "doc_id long, text_hash long, copies long, start long, string binary")
    often = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    single = strings.where("copies = 1").join(often, "string").select(
        "doc_id", "text_hash", "start", (F.col("start") + length).alias("stop"))

    spans = shared.where("not differ").select(*place).union(copied.select(*place)).union(merged).union(single)
    return with_places(spans.distinct(), "spans").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")
