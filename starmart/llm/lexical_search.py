"""Ranked word search: the best documents for each of many query texts.

A document's score is the sum of its impacts over the query's terms, so it is the
product of two sparse vectors.  Documents are indexed in segments of a few
thousand.  In a segment the posting list of each term is cut into blocks of
similar documents, and each block keeps the largest impact that any of its
documents has for each term that some query uses with the list's own: an exact
upper bound for every query.

A document that shares several terms with a query is looked for only in the list
of the rarest of them, so a block of a term's list needs bounds for that term and
the more frequent ones alone.  Lists of frequent terms then have low bounds and are
passed over whole, without being built, as soon as a task has seen ten good documents.
A block is skipped only if its bound is below the tenth best score so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.words import text_slices
from starmart.operators.keys import with_positions
from starmart.session import scratch_dir

#: For each byte of UTF-8 text: A-Z in lower case, other ASCII letters, digits and all bytes beyond ASCII as they are, the rest a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

FIRST_SEGMENT_DOCS = 1024
SEGMENT_DOCS = 4096
BLOCK_DOCS = 32


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class Vectors:
    """Sparse rows: row i holds ``ids[starts[i]:starts[i + 1]]`` with their ``values``."""

    starts: np.ndarray
    ids: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        """The given rows, in that order."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return Vectors(starts, self.ids[places], self.values[places])

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Each row's product with a dense vector, in whole numbers."""
        sums = np.concatenate([[0], np.cumsum(weights[self.ids] * self.values)])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


def similarity_order(docs: Vectors, n_terms: int) -> np.ndarray:
    """Places of the rows in an order that keeps similar rows close.

    Rows are sorted by the sides of fixed random hyperplanes on which they lie.
    """
    planes = np.random.default_rng(1).standard_normal((n_terms, 16)).astype(np.float32)
    sides = np.zeros((len(docs.starts) - 1, 16), np.float32)
    filled = np.flatnonzero(np.diff(docs.starts))
    if len(filled):
        spread = planes[docs.ids] * np.sqrt(docs.values)[:, None].astype(np.float32)
        sides[filled] = np.add.reduceat(spread, docs.starts[filled], axis=0)
    order = np.empty(len(sides), np.int64)
    order[np.argsort((sides > 0) @ (1 << np.arange(16)), kind="stable")] = np.arange(len(sides))
    return order


@dataclass
class Segment:
    """Some documents with the blocks of those posting lists that were asked for."""

    number: int
    doc_ids: list
    docs: Vectors
    n_terms: int
    shared: SharedTerms
    lists: dict[int, tuple[list[np.ndarray], Vectors]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        order = similarity_order(self.docs, self.n_terms)
        rows = self.docs.rows()
        by_term = np.lexsort((order[rows], self.docs.ids))
        self.members = rows[by_term]
        self.bounds = np.searchsorted(self.docs.ids[by_term], np.arange(self.n_terms + 1))
        self.largest = np.zeros(self.n_terms, np.int64)
        self.marked = np.zeros(self.n_terms, bool)
        np.maximum.at(self.largest, self.docs.ids, self.docs.values)

    def blocks(self, term: int) -> tuple[list[np.ndarray], Vectors]:
        """The documents of each block of a term's list, and the blocks' largest impacts."""
        if term not in self.lists:
            listed = self.members[self.bounds[term] : self.bounds[term + 1]]
            vectors = self.docs.take(listed)
            asked = self.shared.of_term(term)
            self.marked[asked] = True
            later = np.flatnonzero(self.marked[vectors.ids] & (vectors.ids >= term))
            self.marked[asked] = False
            key = (vectors.rows()[later] // BLOCK_DOCS) * self.n_terms + vectors.ids[later]
            order = np.argsort(key, kind="stable")
            key = key[order]
            firsts = np.flatnonzero(np.diff(key, prepend=-1))
            top = np.maximum.reduceat(vectors.values[later][order], firsts)
            n_blocks = -(-len(listed) // BLOCK_DOCS)
            starts = np.searchsorted(key[firsts] // self.n_terms, np.arange(n_blocks + 1))
            members = [listed[i : i + BLOCK_DOCS] for i in range(0, len(listed), BLOCK_DOCS)]
            self.lists[term] = members, Vectors(starts, key[firsts] % self.n_terms, top)
        return self.lists[term]


class BestDocuments:
    """The best documents of one query so far: by score, then by id, null ids last."""

    def __init__(self, terms: np.ndarray, uses: np.ndarray, k: int):
        self.terms, self.uses, self.k = terms, uses, k
        self.found: list[tuple[int, bool, int, tuple[int, int]]] = []

    @property
    def needed(self) -> int:
        """The least score that could still enter."""
        return -self.found[-1][0] if len(self.found) == self.k else 1

    def search(self, segment: Segment, weights: np.ndarray) -> None:
        """Take in a segment's documents; ``weights`` is all zeros before and after."""
        weights[self.terms] = self.uses
        rest = np.cumsum((segment.largest[self.terms] * self.uses)[::-1])[::-1]
        for term, bound in zip(self.terms.tolist(), rest.tolist(), strict=True):
            if bound < self.needed:
                break
            if segment.bounds[term] < segment.bounds[term + 1]:
                members, tops = segment.blocks(term)
                limits = tops.dot(weights)
                for block in np.argsort(-limits, kind="stable").tolist():
                    if limits[block] < self.needed:
                        break
                    rows = members[block]
                    self._take(segment, rows, segment.docs.take(rows).dot(weights))
        weights[self.terms] = 0

    def _take(self, segment: Segment, rows: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.needed
        for row, score in zip(rows[good].tolist(), scores[good].tolist(), strict=True):
            doc_id, place = segment.doc_ids[row], (segment.number, row)
            if all(f[3] != place for f in self.found):
                self.found.append((-score, doc_id is None, doc_id or 0, place))
        self.found = sorted(self.found)[: self.k]


@dataclass
class Queries:
    """Query texts as places in a shared list of distinct terms."""

    ids: list
    terms: list[bytes]
    used: list[np.ndarray]
    uses: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Queries:
        counted = [Counter(terms_of(t)) for t in texts]
        place = {t: i for i, t in enumerate(sorted(set().union(*counted)))}
        used = [np.array([place[t] for t in c], np.int64) for c in counted]
        return cls(ids, list(place), used, [np.array(list(c.values()), np.int64) for c in counted])


def term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """(doc_id, n, ids, uses): each document's number of terms, and how often it uses the given ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {t: i for i, t in enumerate(terms)}
        for batch in text_slices(batches, "text"):
            lengths, ids, uses = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms_of(text)
                lengths.append(len(words))
                found = np.array([place[w] for w in words if w in place], np.int32)
                one, count = np.unique(found, return_counts=True)
                ids.append(one)
                uses.append(count)
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64())]
            columns += [pa.array(ids, pa.list_(pa.int32())), pa.array(uses, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "ids", "uses"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInArrow(run, "doc_id long, n long, ids array<int>, uses array<long>")


@dataclass
class SharedTerms:
    """Which terms the queries use together: queries by term, and terms by query."""

    queries: Vectors
    holders: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, searches: list[BestDocuments], n_terms: int) -> SharedTerms:
        """The terms of all searches, numbered below ``n_terms``."""
        starts = np.cumsum([0, *[len(s.terms) for s in searches]])
        ids = np.concatenate([np.zeros(0, np.int64), *[s.terms for s in searches]])
        queries = Vectors(starts, ids, np.ones(len(ids), np.int64))
        order = np.argsort(ids, kind="stable")
        return cls(queries, queries.rows()[order], np.searchsorted(ids[order], np.arange(n_terms + 1)))

    def of_term(self, term: int) -> np.ndarray:
        """All terms of the queries that hold ``term``, in any order, with repeats."""
        return self.queries.take(self.holders[self.bounds[term] : self.bounds[term + 1]]).ids


def growing_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into segments.  The first ones are small: they build nearly every
    list, and the scores found in them spare the later ones most of that."""
    size = FIRST_SEGMENT_DOCS
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            yield batch.slice(start, size)
            start, size = start + size, min(2 * size, SEGMENT_DOCS)


def _best_of(counts: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, doc_id, score): each task's ``k`` best documents per query, by place of the query."""
    total = counts.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).head()
    n_docs, n_terms = total[0], total[1] or 0
    holding = np.zeros(len(queries.terms), np.int64)
    for row in counts.select(F.explode("ids").alias("id")).groupBy("id").count().toLocalIterator():
        holding[row[0]] = row[1]
    rarity = np.empty(len(holding), np.int64)
    rarity[np.argsort(holding, kind="stable")] = np.arange(len(holding))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = []
        for used, uses in zip(queries.used, queries.uses, strict=True):
            order = np.argsort(rarity[used])
            searches.append(BestDocuments(rarity[used][order], uses[order], k))
        shared = SharedTerms.of(searches, len(rarity))
        scratch = np.zeros(len(rarity), np.int64)
        for number, batch in enumerate(growing_slices(batches)):
            ids, uses = batch.column("ids"), batch.column("uses").flatten().to_numpy()
            starts = ids.offsets.to_numpy().astype(np.int64)
            starts, ids = starts - starts[0], ids.flatten().to_numpy()
            spread = 25 + (75 * batch.column("n").to_numpy() * n_docs) // n_terms if n_terms else np.zeros(0, np.int64)
            spread = np.repeat(spread, np.diff(starts)) if len(ids) else np.zeros(0, np.int64)
            impacts = weight[ids] * ((1_000_000_000 * uses) // (1000 * uses + 8 * spread))
            vectors = Vectors(starts, rarity[ids], impacts)
            segment = Segment(number, batch.column("doc_id").to_pylist(), vectors, len(rarity), shared)
            for search in searches:
                search.search(segment, scratch)
        found = [(q, None if f[1] else f[2], -f[0]) for q, s in enumerate(searches) for f in s.found]
        columns = [pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ([], [], []))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return counts.mapInArrow(run, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, block_queries: int = 50_000) -> DataFrame:
    """The ``k`` best documents for each row of ``queries`` (``item_id``, ``text``).

    Exact: every document of ``docs`` (``doc_id``, ``text``) is indexed, and equal
    scores rank by ascending ``doc_id``, null ids last.  Null and empty texts match
    nothing, rows that repeat an id are documents or queries of their own, and a
    query without matches has no rows.  Queries are taken in blocks of
    ``block_queries`` rows, which bounds what is sent to every task; each block
    reads the documents once.  Columns: item_id, rank, doc_id, score.
    """
    spark = docs.sparkSession
    id_type = queries.schema["item_id"].dataType.simpleString()
    placed = with_positions(queries.select("item_id", "text"), "place", [F.col("item_id"), F.col("text")])
    blocks = []
    for first in range(0, max(1, placed.count()), block_queries):
        rows = placed.where(F.col("place").between(first, first + block_queries - 1)).collect()
        block = Queries.of([r.item_id for r in rows], [r.text for r in rows])
        path = scratch_dir(spark, "term-counts")
        term_counts(docs, block.terms).write.parquet(path)
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = _best_of(spark.read.parquet(path), block, k).withColumn("rank", F.row_number().over(best))
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query long, item_id {id_type}")
        blocks.append(found.where(F.col("rank") <= k).join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, blocks)


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best of all ``documents`` for each item of the ``benchmark`` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return search_documents(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"), k=10)
