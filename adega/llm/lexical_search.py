"""The best documents for each of many query texts, by the weights of the terms that they share.

A document is reduced to the terms that any query has, and these are ordered by how many
documents have them.  Documents whose most frequent terms agree share a path in a tree.  Each
node knows how often its documents have each term at most and the least of their length marks, which gives a
score that none of them passes.  A query walks down the tree, the most promising branch first, and leaves out
branches that cannot reach the documents it has found so far.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adega.llm.words import find_words, hash_words, text_bytes
from adega.session import fresh_folder

BEST = 50
#: Query texts are taken in blocks of about this size; the documents are read once for each.
BLOCK_BYTES = 4 << 20
#: Documents that are scored one by one at the end of a branch.
LEAF_DOCUMENTS = 32

#: Letters, digits and everything beyond ASCII belong to a term.
TERM_BYTES = np.ones(256, dtype=bool)
TERM_BYTES[:128] = [chr(c).isalnum() for c in range(128)]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms, and the n + 1 offsets of the texts."""
    data, offsets = text_bytes(texts)
    begins, stops, terms = find_words(data, offsets, TERM_BYTES)
    return hash_words(data, begins, stops), terms


def _count_terms(known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reduce documents to the terms in ``known``, a sorted array, which they name by their place there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, 1000) for batch in batches for at in range(0, batch.num_rows, 1000)):
            hashes, offsets = _terms(part["text"])
            places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            rows = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            is_known = known[places] == hashes
            found, counts = np.unique(rows[is_known] * len(known) + places[is_known], return_counts=True)
            starts = pa.array(np.searchsorted(found, np.arange(part.num_rows + 1) * len(known)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(offsets), pa.int64()),
                 pa.ListArray.from_arrays(starts, pa.array(found % len(known), pa.int32())),
                 pa.ListArray.from_arrays(starts, pa.array(counts, pa.int32()))], ["doc_id", "n_terms", "terms", "counts"])

    return run


def _impact(counts: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight; grows with its count, falls with the length mark."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * marks)


class TermTree:
    """Documents as a tree of their terms, the smallest term numbers first."""

    def __init__(self, ids: np.ndarray, marks: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        order = np.lexsort((terms, np.repeat(np.arange(len(ids)), sizes)))
        path, stops = terms[order].astype(">u4").tobytes(), 4 * np.cumsum(sizes)
        paths = [path[a:b] for a, b in zip((stops - 4 * sizes).tolist(), stops.tolist(), strict=True)]
        by_path = np.array(sorted(range(len(ids)), key=paths.__getitem__), dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        self.ids, self.marks, sizes = ids[by_path], marks[by_path], sizes[by_path]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        order = order[np.repeat(starts[by_path] - self.starts[:-1], sizes) + np.arange(len(order))]
        self.terms, self.counts = terms[order], counts[order].astype(np.int64)
        self.impacts = _impact(self.counts, np.repeat(self.marks, sizes))
        self.nodes, self.branches = [(0, len(ids), 0)], []
        for first, stop, depth in self.nodes:
            parts = self._split(first, stop, depth) if stop - first > LEAF_DOCUMENTS else []
            self.branches.append((len(self.nodes), *self._limits([p[0] for p in parts], stop)) if parts else None)
            self.nodes += parts

    def _split(self, first: int, stop: int, depth: int) -> list[tuple[int, int, int]]:
        """The nodes below one: documents with one next term, or neighbouring small groups of them together."""
        a, b = (self.terms[self.starts[i] + depth:self.starts[i + 1]] for i in (first, stop - 1))
        shared = min(len(a), len(b))
        apart = np.flatnonzero(a[:shared] != b[:shared])
        if not len(apart) and len(a) == len(b):
            return []
        depth += int(apart[0]) if len(apart) else shared
        at = self.starts[first:stop] + depth
        following = np.where(at < self.starts[first + 1:stop + 1], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
        edges = [*(np.flatnonzero(np.diff(following)) + 1 + first).tolist(), stop]
        parts, begin, last = [], first, first
        for edge in edges:
            if edge - begin > LEAF_DOCUMENTS and last > begin:
                parts.append((begin, last, depth))
                begin = last
            last = edge
        return [*parts, (begin, stop, depth)] if parts else [(first, edges[0], depth), (edges[0], stop, depth)]

    def _limits(self, firsts: list[int], stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The terms below each of some neighbouring nodes, their greatest impacts, and where each node's terms begin."""
        a, b = self.starts[firsts[0]], self.starts[stop]
        sizes = np.diff(self.starts[[*firsts, stop]])
        node = np.repeat(np.arange(len(firsts)), sizes)
        order = np.lexsort((self.terms[a:b], node))
        node, terms = node[order], self.terms[a:b][order]
        heads = np.flatnonzero(np.concatenate([[True], (np.diff(node) != 0) | (np.diff(terms) != 0)]))
        most = np.maximum.reduceat(self.counts[a:b][order], heads)
        least = np.minimum.reduceat(self.marks[:stop], firsts)
        node = node[heads]
        return terms[heads], _impact(most, least[node]), np.searchsorted(node, np.arange(len(firsts)))

    def search(self, weights: np.ndarray, best: list[tuple[int, int]], size: int) -> None:
        """Put the highest ``(score, -id)`` into the heap ``best`` of up to ``size`` of them; a score is above 0."""
        waiting = [(math.inf, 0)]
        while waiting:
            limit, node = waiting.pop()
            floor = best[0][0] if len(best) == size else 1
            if limit < floor:
                continue
            if branch := self.branches[node]:
                below, terms, impacts, heads = branch
                limits = np.add.reduceat(weights[terms] * impacts, heads)
                order = np.argsort(limits)
                order = order[np.searchsorted(limits[order], floor):]
                waiting += zip(limits[order].tolist(), (below + order).tolist(), strict=True)
                continue
            first, stop, _ = self.nodes[node]
            a, b = self.starts[first], self.starts[stop]
            scores = np.add.reduceat(weights[self.terms[a:b]] * self.impacts[a:b], self.starts[first:stop] - a)
            for at in np.flatnonzero(scores >= floor).tolist():
                found = int(scores[at]), -int(self.ids[first + at])
                if len(best) < size:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _search(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, numbers: np.ndarray,
            size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of each task for all ``queries``; ``numbers`` has each term's number by frequency."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        of_query = np.zeros(len(weights), dtype=np.int64)
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            if not len(sizes):
                continue
            tree = TermTree(batch["doc_id"].to_numpy(zero_copy_only=False), batch["mark"].to_numpy(zero_copy_only=False), sizes,
                            numbers[batch["terms"].flatten().to_numpy()], batch["counts"].flatten().to_numpy())
            for (_, terms), found in zip(queries, best, strict=True):
                of_query[terms] = weights[terms]
                tree.search(of_query, found, size)
                of_query[terms] = 0
        for (query, _), found in zip(queries, best, strict=True):
            if found:
                yield pa.RecordBatch.from_pydict({"query": [query] * len(found), "doc_id": [-i for _, i in found], "score": [s for s, _ in found]})

    return run


def search_documents(docs: DataFrame, items: DataFrame, size: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``size`` best of ``docs (doc_id, text)`` for each row of ``items (item_id, text)``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z as a-z.  A term that few documents have weighs
    more, and counts for more the more often a document has it and the shorter the document is.  Only documents that share a term
    with the item are listed; of equal scores, the smaller id comes first.

    Null texts have no terms: such items find nothing, and such documents are not found.  Documents without id count for
    the weights but are not listed.  Repeated rows are documents, or items, of their own.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = items.where("text is not null").select("text").distinct().withColumn("query", F.xxhash64("text")).checkpoint()
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for block in range(blocks):
        queries = texts.where(F.pmod("query", F.lit(blocks)) == block).collect()
        hashes, offsets = _terms(pa.array([q["text"] for q in queries], pa.string()))
        known = np.unique(hashes)
        if not len(known):
            continue
        folder = fresh_folder(spark, "terms")
        docs.mapInArrow(_count_terms(known), "doc_id long, n_terms long, terms array<int>, counts array<int>").write.parquet(folder)
        reduced = spark.read.parquet(folder)
        n_docs, n_terms = reduced.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        having = np.zeros(len(known), dtype=np.int64)
        for term, count in reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            having[term] = count
        by_frequency = np.argsort(-having, kind="stable")
        numbers = np.empty(len(known), dtype=np.int64)
        numbers[by_frequency] = np.arange(len(known))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in having[by_frequency].tolist()], dtype=np.int64)
        wanted = [(q["query"], np.unique(numbers[np.searchsorted(known, hashes[a:b])]))
                  for q, a, b in zip(queries, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        mark = F.expr(f"50 + (cast(50 as decimal(20)) * n_terms * {n_docs}) div {max(n_terms or 0, 1)}")
        found = found.union(reduced.where("doc_id is not null and size(terms) > 0").select("doc_id", mark.alias("mark"), "terms", "counts")
                            .mapInArrow(_search(wanted, weights, numbers, size), "query long, doc_id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return items.select("item_id", F.xxhash64("text").alias("query")).join(ranked, "query").select("item_id", "rank", "doc_id", "score")
