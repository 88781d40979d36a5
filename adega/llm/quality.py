"""Document quality by a generalised additive model with pairwise interactions.

Every document becomes a few numbers about its letters, words and lines.  Cyclic
boosting visits one number after the other and adds a shallow tree's steps to that
number's lookup table; then it does the same for the pairs that explain most of
what is left.  A score is the sum of one table entry per number and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from adega.llm.words import find_words, hash_words, text_bytes

FEATURES = ("words", "word_length", "capitals", "digits", "symbols", "stops", "beyond_ascii", "distinct_words",
            "same_as_before", "lines", "distinct_lines", "symbol_ends", "single_letters")
#: Labelled documents that the model is fitted on, at most; they are chosen by a hash of their id.
SAMPLE_ROWS = 20_000
FOLDS, HELD_OUT = 4, 2
KEEP_SCORE = 0.7


def _members(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    for low, high in ranges:
        out[low:high] = True
    return out


_CAPITALS, _SMALL, _DIGITS = _members((65, 91)), _members((97, 123)), _members((48, 58))
_STOPS = np.isin(np.arange(256), list(b".,;:?'\"-()"))
_BEYOND_ASCII = _members((128, 256))
_SYMBOLS = _members((33, 127)) & ~(_CAPITALS | _SMALL | _DIGITS | _STOPS)
_NOT_NEWLINE = _members((0, 10), (11, 256))


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; null and empty texts have zeros."""
    data, offsets = text_bytes(texts)
    begins, stops, words = find_words(data, offsets)
    hashes = hash_words(data, begins, stops)
    line_begins, line_stops, lines = find_words(data, offsets, _NOT_NEWLINE)
    line_hashes = hash_words(data, line_begins, line_stops)

    def share(of: np.ndarray, among: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Rows' counts of true items of ``of``, cut at ``among``, over ``total``."""
        sums = np.concatenate([[0], np.cumsum(of)])
        return np.diff(sums[among]) / np.maximum(total, 1)

    n_bytes, n_words, n_lines = np.diff(offsets), np.diff(words), np.diff(lines)
    letters = share(_CAPITALS[data] | _SMALL[data], offsets, 1)
    repeats = np.zeros(len(hashes), dtype=bool)
    repeats[1:] = hashes[1:] == hashes[:-1]
    distinct = [len(np.unique(hashes[a:b])) for a, b in zip(words[:-1], words[1:], strict=True)]
    distinct_lines = [len(np.unique(line_hashes[a:b])) for a, b in zip(lines[:-1], lines[1:], strict=True)]
    return np.column_stack([
        np.log1p(n_words),
        share(stops - begins, words, n_words),
        share(_CAPITALS[data], offsets, letters),
        share(_DIGITS[data], offsets, n_bytes),
        share(_SYMBOLS[data], offsets, n_bytes),
        share(_STOPS[data], offsets, n_bytes),
        share(_BEYOND_ASCII[data], offsets, n_bytes),
        np.array(distinct, dtype=float) / np.maximum(np.sqrt(n_words), 1),
        share(repeats, words, n_words),
        n_lines / np.maximum(n_words, 1),
        np.array(distinct_lines, dtype=float) / np.maximum(n_lines, 1),
        share(_SYMBOLS[data[stops - 1]] if len(stops) else repeats, words, n_words),
        share(stops - begins == 1, words, n_words),
    ])


@dataclass
class AdditiveModel:
    """Lookup tables over binned numbers: one for each number and one for each chosen pair."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        fine = [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)]
        total = np.full(len(x), self.start)
        for table, bins in zip(self.tables, fine, strict=True):
            total += table[bins]
        for (i, j), table in self.pairs.items():
            total += table[self.coarse[i][fine[i]], self.coarse[j][fine[j]]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _steps(gradient: np.ndarray, weight: np.ndarray, depth: int, smooth: float) -> np.ndarray:
    """A tree of ``depth`` over ordered bins, as its value in each bin."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    value = np.full(len(g), g[-1] / (w[-1] + smooth))
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (w[:-1] + smooth) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + smooth)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g[-1] ** 2 / (w[-1] + smooth) + 1e-9:
            value[:cut] = _steps(gradient[:cut], weight[:cut], depth - 1, smooth)
            value[cut:] = _steps(gradient[cut:], weight[cut:], depth - 1, smooth)
    return value


def _quadrants(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[np.ndarray, float]:
    """The best cut of a pair's grid into four parts, as values and the gain."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = []
    for s in (g, w):
        low, left, top = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        parts.append((low, left - low, top - low, s[-1, -1] - left - top + low))
    gain = sum(a ** 2 / (b + smooth) for a, b in zip(*parts, strict=True))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    value = np.empty_like(gradient)
    for part, (rows, columns) in enumerate(((slice(0, i + 1), slice(0, j + 1)), (slice(0, i + 1), slice(j + 1, None)),
                                            (slice(i + 1, None), slice(0, j + 1)), (slice(i + 1, None), slice(j + 1, None)))):
        value[rows, columns] = parts[0][part][i, j] / (parts[1][part][i, j] + smooth)
    return value, float(gain[i, j])


def fit(x: np.ndarray, y: np.ndarray, bins: int = 64, coarse_bins: int = 12, rounds: int = 150, rate: float = 0.15,
        n_pairs: int = 6, smooth: float = 4.0) -> AdditiveModel:
    """Boost the tables on rows ``x`` with labels ``y`` (0 or 1); without rows every score is 0.5."""
    if not len(y):
        return AdditiveModel([np.zeros(0)] * x.shape[1], [np.zeros(1, int)] * x.shape[1], [np.zeros(1)] * x.shape[1], {}, 0.0)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    fine = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T, strict=True)]
    coarse = [np.arange(len(e) + 1) * coarse_bins // (len(e) + 1) for e in edges]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, coarse, [np.zeros(len(e) + 1) for e in edges], {}, float(np.log(share / (1 - share))))
    total = np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for table, b in zip(model.tables, fine, strict=True):
            g, w = slopes()
            step = rate * _steps(np.bincount(b, g, len(table)), np.bincount(b, w, len(table)), 2, smooth)
            table += step
            total += step[b]

    grid = {(i, j): coarse[i][fine[i]] * coarse_bins + coarse[j][fine[j]] for i, j in combinations(range(x.shape[1]), 2)}

    def cut(cells: np.ndarray) -> tuple[np.ndarray, float]:
        g, w = (np.bincount(cells, v, coarse_bins ** 2).reshape(coarse_bins, -1) for v in slopes())
        return _quadrants(g, w, smooth)

    gains = {pair: cut(cells)[1] for pair, cells in grid.items()}
    for pair in sorted(gains, key=gains.get)[::-1][:n_pairs]:
        model.pairs[pair] = np.zeros((coarse_bins, coarse_bins))
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * cut(grid[pair])[0]
            table += step
            total += step.reshape(-1)[grid[pair]]
    return model


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that the model never learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS)) == HELD_OUT, F.lit(False))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
        x = text_features(batch["text"])
        yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64())), batch["quality"]],
                                         ["features", "quality"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """A model of ``labels (doc_id, quality)`` on at most ``sample_rows`` labelled texts outside the held-out fold.

    Rows with a null id or a label other than 0 and 1 teach nothing; of several labels
    for an id the highest counts.
    """
    sample = (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
              .where("doc_id is not null and quality in (0, 1)").where(~in_held_out_fold(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
            .mapInArrow(_measure, "features array<double>, quality int").toPandas())
    x = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)
    return fit(x[order], rows["quality"].to_numpy(dtype=float)[order])


def add_quality(docs: DataFrame, model: AdditiveModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for each row's ``text``; null texts are scored as empty ones."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield part.append_column(name, pa.array(model.score(text_features(part["text"]))))

    docs = docs.drop(name)
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs (doc_id, text)``.

    Without usable labels each score is 0.5.  A row without id is scored too and not
    held out.  Repeated rows get a row each; other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    return add_quality(texts, fit_quality(docs, labels)).select(
        "doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
