"""Text probabilities by a Katz backoff model of word pairs.

A pair of words seen in training has its Good-Turing discounted share of what
followed the first word.  What the discounts take away goes to unseen followers, in
proportion to the next lower order, with a weight that makes each word's followers
sum to exactly one.  Single words have add-one estimates, with one more share for
all words that training lacks.

The documents are kept as blocks of word numbers.  Every block asks the partitions
of the count tables once for the words and once for the pairs that it holds, so a
count crosses the network once for each block and not for each token.  Pairs are
partitioned by their first word, those of very frequent first words by both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adega.llm.words import find_words, hash_words, mix, text_bytes
from adega.session import fresh_folder

FOLDS, HELD_OUT = 7, 2
BLOCK_BYTES = 10 << 20
#: Entries of a count table's partition, on average.
PARTITION_ENTRIES = 1_500_000
#: Good-Turing discounts hold up to this count; larger ones give up ``REST`` of a count.
LARGEST, REST = 5, 0.001
#: Ends a text, and stands before its first word.
END = np.uint64(0)

_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
_ANSWERS = "block long, part long, counts binary, firsts binary, extra array<double>"


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether the model never learns from a document."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS)) == HELD_OUT, F.lit(False))


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data, max_output_size=1 << 31), kind) if data else np.zeros(0, kind)


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``block, doc_ids, held_out, sizes, words, tokens`` of about ``BLOCK_BYTES`` of text each."""
    base, n = TaskContext.get().partitionId() << 32, 0
    held: list[tuple] = []
    size = 0

    def block() -> pa.RecordBatch:
        nonlocal n
        n += 1
        hashes = np.concatenate([h for h, _, _, _ in held])
        words, tokens = np.unique(hashes, return_inverse=True)
        # Frequent words get small numbers, whose bytes take less room side by side.
        often = np.argsort(-np.bincount(tokens, minlength=len(words)), kind="stable")
        number = np.empty(len(words), np.uint32)
        number[often] = np.arange(len(words))
        planes = number[tokens].view(np.uint8).reshape(-1, 4).T
        columns = [[base + n], *[[np.concatenate([x[i] for x in held]).tolist()] for i in (1, 2, 3)],
                   [_packed(words[often])], [_packed(planes)], [len(tokens)]]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["block", "doc_ids", "held_out", "sizes", "words", "tokens", "n_tokens"])

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            data, offsets = text_bytes(part["text"])
            begins, stops, words = find_words(data, offsets)
            hashes = np.insert(hash_words(data, begins, stops) | np.uint64(1), words[1:], END)
            ids = np.array(part["doc_id"].to_pylist(), dtype=object)
            held.append((hashes, ids, part["held_out"].to_numpy(zero_copy_only=False), np.diff(words) + 1))
            size += len(data)
            if size >= BLOCK_BYTES:
                yield block()
                held, size = [], 0
    if held:
        yield block()


def _slices(parts: np.ndarray) -> list[tuple[int, int, int]]:
    """``(part, start, stop)`` for each partition that stands in the ascending ``parts``."""
    found, starts = np.unique(parts, return_index=True)
    return list(zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(parts)], strict=True))


class _Block:
    """One block's words, tokens and distinct pairs."""

    def __init__(self, row: dict):
        by_number = _unpacked(row["words"], np.uint64)
        order = np.argsort(by_number)
        self.words = by_number[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        planes = _unpacked(row["tokens"], np.uint8).reshape(4, -1)
        self.tokens = place[np.ascontiguousarray(planes.T).view(np.uint32)[:, 0]]
        self.sizes = np.array(row["sizes"], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.trains = np.repeat(~np.array(row["held_out"], bool), self.sizes)

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.tokens[self.trains], minlength=len(self.words))

    def find_pairs(self, word_counts: np.ndarray, parts: int, often: float) -> None:
        """Number the distinct pairs and deal them to ``parts`` partitions; ``order`` lists them by partition."""
        before = np.empty_like(self.tokens)
        before[1:] = self.tokens[:-1]
        before[self.starts] = 0  # the end is the least hash
        pairs, self.pair_of = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.first, self.second = np.divmod(pairs, len(self.words))
        places = self.words[self.first]
        self.is_hot = word_counts[self.first] > often
        places = np.where(self.is_hot, places + self.words[self.second] * np.uint64(0x9E3779B97F4A7C15), places)
        part = _part_of(mix(places), parts)
        self.order = np.argsort(part, kind="stable")
        self.slices = _slices(part[self.order])


def _ask_for_words(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = _Block(row)
            counts = block.word_counts()
            yield pa.RecordBatch.from_pylist([
                {"block": row["block"], "part": k, "words": _packed(block.words[a:b]), "counts": _packed(counts[a:b])}
                for k, a, b in _slices(_part_of(block.words, parts))],
                pa.schema([("block", pa.int64()), ("part", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())]))

    return run


def _answers(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("part", pa.int64()), ("counts", pa.binary()),
                                                 ("firsts", pa.binary()), ("extra", pa.list_(pa.float64()))]))


def _count_words(asked: pa.Table) -> pa.Table:
    """The training count of every word asked for, and in a row of no block how many words training has."""
    rows = asked.to_pylist()
    words = [_unpacked(r["words"], np.uint64) for r in rows]
    found, places = np.unique(np.concatenate(words), return_inverse=True)
    total = np.bincount(places, np.concatenate([_unpacked(r["counts"], np.int64) for r in rows]), len(found)).astype(np.int64)
    limits = np.cumsum([0, *map(len, words)])
    answers = [{"block": r["block"], "part": r["part"], "counts": _packed(total[places[a:b]]), "firsts": None, "extra": None}
               for r, a, b in zip(rows, limits[:-1], limits[1:], strict=True)]
    return _answers([*answers, {"block": -1, "part": rows[0]["part"], "counts": None, "firsts": None,
                                "extra": [float((total > 0).sum())]}])


def _joined(answers: pa.Table, kind: type = np.int64) -> np.ndarray:
    rows = sorted(answers.to_pylist(), key=lambda r: r["part"])
    return np.concatenate([_unpacked(r["counts"], kind) for r in rows])


def _ask_for_pairs(parts: int, often: float):
    def run(own: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for row in own.to_pylist():
            block, counts = _Block(row), _joined(answers)
            block.find_pairs(counts, parts, often)
            local = np.bincount(block.pair_of[block.trains], minlength=len(block.first))
            for k, a, b in block.slices:
                own_pairs = block.order[a:b]
                firsts, lengths = _runs(block.first[own_pairs])
                # 40 bits tell the followers of one word apart
                followers = (block.words[block.second[own_pairs]] >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5]
                rows.append({"block": row["block"], "part": k, "firsts": _packed(block.words[firsts]), "lengths": _packed(lengths),
                             "hot": _packed(counts[firsts] > often), "seconds": followers.tobytes(),
                             "counts": _packed(local[own_pairs].astype(np.uint32)),
                             "second_counts": _packed(counts[block.second[own_pairs]].astype(np.uint64))})
        binary = ("firsts", "lengths", "hot", "seconds", "counts", "second_counts")
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("part", pa.int64()), *[(n, pa.binary()) for n in binary]]))

    return run


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and the length of every run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[starts], np.diff(np.append(starts, len(values))).astype(np.uint32)


def _count_pairs(asked: pa.Table) -> pa.Table:
    """Training counts of the pairs asked for.

    With them go, for first words that a block has with an unseen follower, how many followers have
    each count and how often all of them occur; for frequent first words these are rows of no block.
    """
    rows = asked.to_pylist()
    firsts = [_unpacked(r["firsts"], np.uint64) for r in rows]
    lengths = [_unpacked(r["lengths"], np.uint32) for r in rows]
    names, first_of = np.unique(np.concatenate(firsts), return_inverse=True)
    hot = np.zeros(len(names), bool)
    hot[first_of] = np.concatenate([_unpacked(r["hot"], bool) for r in rows])
    first = np.repeat(first_of, np.concatenate(lengths))
    seconds = np.zeros((len(first), 8), np.uint8)
    seconds[:, :5] = np.frombuffer(b"".join(r["seconds"] for r in rows), np.uint8).reshape(-1, 5)
    keys = (first.astype(np.uint64) << np.uint64(40)) | seconds.view(np.uint64)[:, 0]
    pairs, where, places = np.unique(keys, return_index=True, return_inverse=True)
    counts = np.concatenate([_unpacked(r["counts"], np.uint32) for r in rows])
    total = np.bincount(places, counts, len(pairs)).astype(np.int64)

    seen = total > 0
    second_counts = np.concatenate([_unpacked(r["second_counts"], np.uint64) for r in rows])[where]
    level = np.minimum(total, LARGEST + 1)[seen]
    stats = np.zeros((len(names), LARGEST + 2))
    np.add.at(stats, (first[where][seen], level - 1), 1)
    stats[:, -1] = np.bincount(first[where][seen], second_counts[seen] + 1.0, len(names))

    answers, at, first_at = [], 0, 0
    for r, own, n in zip(rows, firsts, lengths, strict=True):
        stop = at + int(n.sum())
        found = total[places[at:stop]]
        unseen = np.unique(first[at:stop][found == 0])
        unseen = unseen[~hot[unseen]]
        answers.append({"block": r["block"], "part": r["part"], "counts": _packed(found.astype(np.uint32)),
                        "firsts": _packed(names[unseen]), "extra": stats[unseen].reshape(-1).tolist()})
        at, first_at = stop, first_at + len(own)
    levels = np.bincount(np.minimum(total[seen], LARGEST + 2), minlength=LARGEST + 3)[1:LARGEST + 2]
    answers.append({"block": -1, "part": rows[0]["part"], "counts": None, "firsts": None, "extra": levels.astype(float).tolist()})
    answers += [{"block": -2, "part": int(names[k].view(np.int64)), "counts": None, "firsts": None, "extra": stats[k].tolist()}
                for k in np.flatnonzero(hot)]
    return _answers(answers)


def discounts(levels: np.ndarray) -> np.ndarray:
    """The share of a count that stays, for counts 1 to ``LARGEST``, from how many pairs have counts 1, 2, ...

    Where too few pairs make a Good-Turing estimate leave the range 0 to 1, half a count is taken away.
    """
    r = np.arange(1, LARGEST + 1)
    with np.errstate(all="ignore"):
        cut = (LARGEST + 1) * levels[LARGEST] / levels[0]
        kept = ((r + 1) * levels[1:] / (r * levels[:-1]) - cut) / (1 - cut)
    return np.where((kept > 0) & (kept < 1), kept, (r - 0.5) / r)


def _score(parts: int, often: float, train_tokens: int, n_words: int, kept: np.ndarray, frequent: dict[int, list[float]]):
    lowest = train_tokens + n_words + 1

    def left_over(stats: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Backoff weights of first words with ``counts``: the mass that is free over the lower order's share of it."""
        free = stats[:, :LARGEST] @ ((1 - kept) * np.arange(1, LARGEST + 1)) + REST * stats[:, LARGEST]
        return free / counts / (1 - stats[:, -1] / lowest)

    def run(own: pa.Table, words: pa.Table) -> pa.Table:
        tables = []
        for row in own.to_pylist():
            block = _Block(row)
            is_pair = np.array([f is not None for f in words["firsts"].to_pylist()], bool)
            counts = _joined(words.filter(pa.array(~is_pair)))
            answers = sorted(words.filter(pa.array(is_pair)).to_pylist(), key=lambda r: r["part"])
            block.find_pairs(counts, parts, often)
            seen = np.empty(len(block.first), np.int64)
            seen[block.order] = np.concatenate([_unpacked(r["counts"], np.uint32) for r in answers])

            weights = np.ones(len(block.words))
            firsts = np.concatenate([_unpacked(r["firsts"], np.uint64) for r in answers])
            stats = np.concatenate([np.array(r["extra"], float) for r in answers]).reshape(-1, LARGEST + 2)
            for names, values in ((firsts, stats), (np.array(list(frequent), np.int64).view(np.uint64),
                                                    np.array(list(frequent.values()), float).reshape(-1, LARGEST + 2))):
                at = np.searchsorted(block.words, names)
                known = (at < len(block.words)) & (block.words[np.minimum(at, len(block.words) - 1)] == names)
                known[known] = counts[at[known]] > 0
                weights[at[known]] = left_over(values[known], counts[at[known]])

            single = (counts + 1) / lowest
            share = np.concatenate([[0], kept])[np.minimum(seen, LARGEST) * (seen <= LARGEST)]
            mass = np.where(seen <= LARGEST, share * seen, seen - REST)
            chance = np.where(seen > 0, mass / np.maximum(counts[block.first], 1), weights[block.first] * single[block.second])
            tables.append(pa.table({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
                "n_tokens": block.sizes, "n_known": np.add.reduceat((counts > 0)[block.tokens].astype(np.int64), block.starts),
                "train_tokens": np.full(len(block.sizes), train_tokens),
                "base_score": np.add.reduceat(np.log10(single)[block.tokens], block.starts),
                "score": np.add.reduceat(np.log10(chance)[block.pair_of], block.starts)}))
        return pa.concat_tables(tables)

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """The log10 probability of every text in ``docs (doc_id, text)``.

    Words are runs without white space, A-Z as a-z; each text ends with an end token.
    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (from single words alone) and ``score``.  Null and empty texts have the end
    token only.  A row without id is learned from.  Repeated rows count and return as often
    as they stand; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "katz")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), in_held_out_fold(F.col("doc_id")).alias("held_out"))
        .mapInArrow(_number_words, "block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, words binary, "
                                   "tokens binary, n_tokens long"), "blocks")
    learned = F.aggregate(F.zip_with("sizes", "held_out", lambda n, out: F.when(out, 0).otherwise(n)), F.lit(0).cast("long"), lambda a, b: a + b)
    n_tokens, train_tokens = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum(learned), F.lit(0))).first()
    parts = n_tokens // PARTITION_ENTRIES + 1
    often = train_tokens / parts

    words = stored(blocks.mapInArrow(_ask_for_words(parts), "block long, part long, words binary, counts binary")
                   .groupBy("part").applyInArrow(_count_words, _ANSWERS), "words")
    n_words = int(words.where("block = -1").agg(F.coalesce(F.sum(F.col("extra")[0]), F.lit(0.0))).first()[0])

    asked = blocks.groupBy("block").cogroup(words.where("block > 0").groupBy("block")).applyInArrow(
        _ask_for_pairs(parts, often), "block long, part long, firsts binary, lengths binary, hot binary, seconds binary, "
                                      "counts binary, second_counts binary")
    pairs = stored(asked.groupBy("part").applyInArrow(_count_pairs, _ANSWERS), "pairs")

    def summed(rows: DataFrame, n: int) -> DataFrame:
        return rows.agg(F.array(*[F.coalesce(F.sum(F.col("extra")[k]), F.lit(0.0)) for k in range(n)]).alias("extra"))

    levels = np.array(summed(pairs.where("block = -1"), LARGEST + 1).first()[0])
    # Frequent first words have over one part's share of the tokens each, so there are fewer than parts.
    frequent = {r["part"]: r["extra"] for r in summed(pairs.where("block = -2").groupBy("part"), LARGEST + 2).collect()}
    answers = words.union(pairs).where("block > 0")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(parts, often, train_tokens, n_words, discounts(levels), frequent), _SCORES)
