"""Fixed-length training sequences of neighbouring documents along a space-filling curve.

Each document's words are hashed to signs and averaged, which projects its hashed
word vector to a few dimensions.  The Hilbert key of that point orders the corpus so
that documents with similar words stand together; the ids of a range of keys then
fill one sequence after the other without gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adega.llm.tokens import text_encoder
from adega.llm.words import find_words, hash_words, text_bytes

SEQUENCE_IDS = 1024
END_ID = 0
DIMENSIONS, BITS = 4, 10
#: Means of word signs seldom leave -1/3 to 1/3, which is spread over the whole grid.
STRETCH = 1.5


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places along the Hilbert curve of grid points ``(n, dimensions)`` with ``bits`` bits a side."""
    x = [c.astype(np.int64) for c in points.T]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= (x[-1] >> bit & 1) * ((1 << bit) - 1)
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | (c ^ turn) >> bit & 1
    return key


def _add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            data, offsets = text_bytes(part["text"])
            begins, stops, words = find_words(data, offsets)
            hashes = hash_words(data, begins, stops)
            means = [np.diff(np.concatenate([[0], np.cumsum((hashes >> np.uint64(k) & np.uint64(1)).astype(np.int64))])[words])
                     / np.maximum(np.diff(words), 1) for k in range(DIMENSIONS)]
            points = np.clip(((np.column_stack(means) - 0.5) * 2 * STRETCH + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
            yield part.append_column("curve_key", pa.array(hilbert_keys(points)))


def pack_along_curve(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_IDS) -> DataFrame:
    """The pieces of ``docs (doc_id, text)`` in sequences of ``length`` ids; ``tokenizer`` is the file's text.

    A document's ids end with the end id; null and empty texts have that alone.  A row is a
    piece: ``doc_id``, ``start`` in the document, ``length``, its ``ids`` as little-endian unsigned
    32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  Only the last
    sequence of each range of keys may need padding.  Repeated rows are packed each;
    other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(spec.value)
        base, at = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                pieces = []
                for doc_id, found in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist()), strict=True):
                    ids = np.append(np.frombuffer(found, encoder.dtype), END_ID).astype("<u4")
                    start = 0
                    while start < len(ids):
                        n = min(length - at % length, len(ids) - start)
                        pieces.append((doc_id, start, n, ids[start:start + n].tobytes(), len(ids), base + at // length, at % length))
                        start, at = start + n, at + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), types, strict=True)], names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_add_keys, "doc_id long, text string, curve_key long")
            .repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id", "text")
            .mapInArrow(pack, ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)))
