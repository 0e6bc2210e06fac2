"""SimHash near-duplicates: 64-bit fingerprints linked within a few bits.

Candidates come from the pigeonring principle.  Cut the 64 bits into a ring of
``bits + 1`` segments.  If two fingerprints differ in at most ``bits`` places,
some segment starts a chain whose first l segments differ in at most
``l * bits / segments`` places, for every l at once.  For l = 1 that budget is
below one, so the first segment is equal; for l = 2 it is one place.  The first
segment and the second with at most one flipped bit are therefore a join key,
about twice as selective in bits as the usual single-segment key, and the longer
chains are checked on the joined rows before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import text_slices
from starmart.operators.components import connected_components
from starmart.session import checkpoint_root, default_partitions

HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text: bit b is set when over half of the shingle hashes set it.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)),
        np.uint64,
        len(starts),
    )
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        octets = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << b for b in np.flatnonzero(2 * set_bits > len(hashes)).tolist())


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """One row (id, fingerprint long) per document; a null text counts as empty."""
    id_type = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(run, f"id {id_type.simpleString()}, fingerprint long")


def _differing(a: Column, b: Column, mask: int = -1) -> Column:
    return F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(mask)))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_pairs(prints: DataFrame, bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``fingerprint`` values at most ``bits`` apart.

    ``prints`` holds each fingerprint once.  The flipped variants are made on
    one side only, so a fingerprint costs ``segments * (segment bits + 2)`` slim rows.
    They are many times the size of ``prints``, which is all that Spark can judge
    them by: so the fingerprints are spread over all tasks before, and the join
    never gathers a side in the driver to broadcast it.
    """
    prints = prints.repartition(default_partitions(prints.sparkSession))
    m = bits + 1
    edges = [round(i * 64 / m) for i in range(m + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(m)]
    exact, probes = [], []
    for i in range(m):
        nxt = (i + 1) % m
        key = F.col("fingerprint").bitwiseAND(F.lit(_signed(masks[i] | masks[nxt])))
        exact.append(F.struct(F.lit(i).alias("ring"), key.alias("key")))
        flips = [0] + ([1 << b for b in range(edges[nxt], edges[nxt + 1])] if bits >= m / 2 else [])
        probes += [F.struct(F.lit(i).alias("ring"), key.bitwiseXOR(F.lit(_signed(f))).alias("key")) for f in flips]
    left = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*exact)).alias("k")).select("a", "k.*")
    right = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*probes)).alias("k")).select("b", "k.*")

    a, b = F.col("a"), F.col("b")
    within = F.lit(False)
    for i in range(m):
        chain, fits = 0, F.lit(True)
        for length in range(1, m + 1):
            chain |= masks[(i + length - 1) % m]
            if length > 2:
                fits = fits & (_differing(a, b, _signed(chain)) <= length * bits // m)
        within = within | ((F.col("l.ring") == i) & fits)
    joined = left.alias("l").hint("merge").join(
        right.alias("r"), (F.col("l.ring") == F.col("r.ring")) & (F.col("l.key") == F.col("r.key")) & (a < b) & within
    )
    return joined.select("a", "b").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, bits: int = 4
) -> DataFrame:
    """One row per document: id, fingerprint (long) and component_id.

    Documents whose fingerprints differ in at most ``bits`` places are linked;
    ``component_id`` is the smallest id reachable over links (null ids rank last).
    Copies share a fingerprint, so links are searched between distinct
    fingerprints only and a group of copies of any size costs one of them.
    """
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    grouped = connected_components(near_pairs(firsts.select("fingerprint"), bits), "a", "b")
    linked = (
        grouped.join(firsts, grouped.node == firsts.fingerprint)
        .groupBy("component")
        .agg(F.min("first").alias("component_id"))
        .join(grouped, "component")
        .select(F.col("node").alias("fingerprint"), "component_id")
    )
    of_print = firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")
    )
    return prints.join(of_print, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, bits: int = 4) -> DataFrame:
    """Documents without near-duplicates before them: each group keeps its smallest ``doc_id``.

    Columns and row contents are unchanged.  Rows repeating a ``doc_id`` share
    its fate; rows with a null ``doc_id`` cannot be named in a group and stay.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, bits=bits)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, fingerprints in hex."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    groups = near_duplicate_groups(docs, shingle_words=4, bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
