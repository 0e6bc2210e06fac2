"""Find benchmark items in documents by greedy string tiling.

A document that holds a test item, even cut up and reordered, shares long runs
of words with it.  Runs of five words that both have are the seeds.  Around
them, the longest common run is marked again and again, in both texts, until none
of five words is left unmarked (running Karp-Rabin).  The share of the item that
these tiles cover decides.

Benchmark items are handed to the tasks in blocks of bounded size, with each
block's seeds as a sorted array, and each document is read once per block; so
documents are neither shuffled nor paired with items that they share no run with.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import PRIME, row_key, text_slices, without_marks, word_codes, word_hashes


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every word, starts per text); case and punctuation at a
    word's ends do not count, and a word of punctuation alone is none."""
    found = word_codes(texts, lower=True)
    hashes = word_hashes(without_marks(found.words))[found.codes]
    kept = hashes != 0
    return hashes[kept], np.concatenate([[0], np.cumsum(kept)])[found.starts]


def run_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Rolling hash of every run of ``length`` tokens."""
    count = max(0, len(tokens) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * PRIME + tokens[k : k + count]
    return total


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (place in item, place in text, length) of matches that
    do not overlap in either, longest first, none shorter than ``least`` tokens.

    Each pass tries one length: runs without a marked token are hashed, equal
    ones compared and extended, and matches longer than the length restart it.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    found: list[tuple[int, int, int]] = []
    length = max(least, len(item))

    def open_runs(tokens: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        blocked = np.concatenate([[0], np.cumsum(~free)])
        count = max(0, len(tokens) - length + 1)
        at = np.flatnonzero(blocked[length : length + count] == blocked[:count])
        return at, run_hashes(tokens, length)[at]

    while length >= least:
        item_at, item_runs = open_runs(item, free_item)
        text_at, text_runs = open_runs(text, free_text)
        shared = np.isin(text_runs, item_runs)
        places = defaultdict(list)
        for a, h in zip(item_at.tolist(), item_runs.tolist(), strict=True):
            places[h].append(a)
        for b, h in zip(text_at[shared].tolist(), text_runs[shared].tolist(), strict=True):
            if not free_text[b : b + length].all():
                continue
            for a in places[h]:
                if free_item[a : a + length].all() and np.array_equal(item[a : a + length], text[b : b + length]):
                    free_item[a : a + length] = free_text[b : b + length] = False
                    found.append((a, b, length))
                    break
        # No match is longer than the longest free run of the item, nor than this length.
        stops = np.flatnonzero(np.concatenate([[True], ~free_item, [True]]))
        length = min(length - 1, int(np.diff(stops).max()) - 1)
    return found


def benchmark_blocks(benchmark: DataFrame, block_rows: int) -> Iterator[pa.Table]:
    """Distinct item texts in blocks of at most ``block_rows``, each with its smallest id."""
    items = (
        benchmark.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("item_id"))
        .withColumn("block", F.xxhash64("text"))
    )
    count = items.count()
    blocks = 1 if count <= block_rows else 2 * count // block_rows + 1  # hashed, so half full on average
    for i in range(blocks):
        yield items.where(F.pmod("block", F.lit(blocks)) == i).select("item_id", "text").toArrow().combine_chunks()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_run: int = 5, min_coverage: float = 0.8, block_rows: int = 100_000
) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for every document that holds a benchmark item.

    ``coverage`` is the share of the item's words inside tiles of ``min_run``
    words or more; ``tiles`` lists (item_word, doc_word, n_words).  Items of fewer than
    ``min_run`` words and null texts match nothing.  Items with the same
    text count once, under their smallest id; repeated documents are found each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, item_id {item_type}, coverage double, "
        "tiles array<struct<item_word int, doc_word int, n_words int>>"
    )
    found = None
    for table in benchmark_blocks(benchmark, block_rows):
        part = _leaks_of_block(docs, table, schema, min_run, min_coverage)
        found = part if found is None else found.unionAll(part)
    return found


def _leaks_of_block(docs: DataFrame, table: pa.Table, schema: str, min_run: int, min_coverage: float) -> DataFrame:
    names = table["item_id"].to_pylist()
    tokens, starts = token_hashes(pa.chunked_array(table["text"]).combine_chunks())
    items = [tokens[starts[i] : starts[i + 1]] for i in range(len(names))]
    runs = [run_hashes(x, min_run) for x in items]
    seeds = np.concatenate([*runs, np.zeros(0, np.uint64)])
    of = np.repeat(np.arange(len(items)), [len(r) for r in runs])
    order = np.argsort(seeds, kind="stable")
    shared = docs.sparkSession.sparkContext.broadcast((names, items, seeds[order], of[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, items, seeds, of = shared.value
        low = np.zeros(1 << 20, bool)  # most runs are no seed, which their lowest bits show
        low[(seeds & np.uint64(len(low) - 1)).astype(np.int64)] = True
        for batch in text_slices(batches, "text"):
            tokens, starts = token_hashes(batch.column("text"))
            hashes = run_hashes(tokens, min_run)
            at = np.flatnonzero(low[(hashes & np.uint64(len(low) - 1)).astype(np.int64)])
            left, right = np.searchsorted(seeds, hashes[at]), np.searchsorted(seeds, hashes[at], side="right")
            text = np.searchsorted(starts, at, side="right") - 1
            inside = (right > left) & (at + min_run <= starts[text + 1])
            rows = []
            at, left, right, text = at[inside], left[inside], right[inside], text[inside]
            bounds = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                seeded = defaultdict(list)
                for place, i, j in zip(at[a:b].tolist(), left[a:b].tolist(), right[a:b].tolist(), strict=True):
                    for item in of[i:j].tolist():
                        seeded[item].append(place)
                for item, places in seeded.items():
                    # A tile of n words holds n - min_run + 1 seeds, so at least one for every min_run words.
                    if len(places) * min_run / len(items[item]) < min_coverage:
                        continue
                    # Words outside shared runs are in no tile; one marker stands for each gap.
                    near = np.unique(np.add.outer(places, np.arange(min_run)))
                    gaps = np.flatnonzero(np.diff(near) > 1) + 1
                    words = np.insert(tokens[near], gaps, 0)
                    if np.isin(items[item], words).mean() < min_coverage:
                        continue
                    where = np.insert(near - starts[text[a]], gaps, -1)
                    matched = tiles(items[item], words, min_run)
                    coverage = sum(n for _, _, n in matched) / len(items[item])
                    if coverage >= min_coverage:
                        rows.append((int(text[a]), names[item], coverage, [(i, int(where[j]), n) for i, j, n in matched]))
            if rows:
                text_of, item, coverage, parts = zip(*rows, strict=True)
                kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("item_word", "doc_word", "n_words")]))
                tile_rows = [[dict(zip(("item_word", "doc_word", "n_words"), t, strict=True)) for t in p] for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text_of)), pa.array(item, table_type), pa.array(coverage, pa.float64()),
                     pa.array(tile_rows, kind)],
                    ["doc_id", "item_id", "coverage", "tiles"],
                )

    table_type = table["item_id"].type
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns.

    Null and empty texts hold none.  Documents that share an id, or have none, are
    judged one by one; repeated rows go or stay together.
    """
    rows = docs.select(row_key().alias("doc_id"), "text")
    leaked = find_leaks(rows, benchmark).select(F.col("doc_id").alias("__leaked")).distinct()
    return docs.join(leaked, row_key() == F.col("__leaked"), "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``, with its tiles."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
