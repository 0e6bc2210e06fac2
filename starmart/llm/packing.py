"""Pack documents into training windows of several lengths, in place.

Documents are routed to tiers of window sizes, each tier is packed, and what a
long window has left is filled from the shorter tiers, cutting a document where
the window ends.  Only the last window of a task can stay short, so padding does
not depend on how document lengths fall.  Each task packs the rows it reads: no
shuffle, and memory bounded by one slice of texts.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tokenizing import shared_tokenizer
from starmart.llm.words import text_slices

PIECES = (
    "start long, length long, doc_tokens long, ids array<int>, ids_crc32 long, "
    "sequence_id long, offset long, window int, step_group long"
)


class TierPacker:
    """Fills windows of ``tiers`` sizes (largest last) with pieces of documents.

    A piece is (row, start, ids, document tokens).  Windows are numbered in the
    order they open; ``step_group`` gathers as many windows of one size as make
    ``step_tokens``, so every training step sees the same number of tokens.
    """

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_id: int):
        self.tiers, self.step_tokens, self.next_id, self.first_id = tiers, step_tokens, first_id, first_id
        self.waiting: dict[int, deque] = {t: deque() for t in tiers}
        self.tokens = dict.fromkeys(tiers, 0)
        self.groups: dict[int, tuple[int, int]] = {}
        self.next_group = first_id

    def _group(self, window: int) -> int:
        group, left = self.groups.get(window, (0, 0))
        if not left:
            group, left = self.next_group, max(1, self.step_tokens // window)
            self.next_group += 1
        self.groups[window] = (group, left - 1)
        return group

    def _fill(self, window: int, sources: list[int]) -> Iterator[tuple]:
        """One window from the given tiers in turn; its last piece is cut to fit."""
        sequence, group, offset = self.next_id, self._group(window), 0
        self.next_id += 1
        for tier in sources:
            queue = self.waiting[tier]
            while queue and offset < window:
                row, start, ids, total = queue.popleft()
                taken = ids[: window - offset]
                if len(taken) < len(ids):
                    queue.appendleft((row, start + len(taken), ids[len(taken) :], total))
                self.tokens[tier] -= len(taken)
                yield row, start, taken, total, sequence, offset, window, group
                offset += len(taken)

    def add(self, row: tuple, ids: np.ndarray) -> None:
        """Route a document to the smallest tier that holds it, or to the largest."""
        tier = next((t for t in self.tiers if len(ids) <= t), self.tiers[-1])
        self.waiting[tier].append((row, 0, ids, len(ids)))
        self.tokens[tier] += len(ids)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Fill every window that can be filled; with ``last``, all that is left too."""
        for i, window in reversed(list(enumerate(self.tiers))):
            shorter = list(reversed(self.tiers[: i + 1]))
            while self.tokens[window] >= window or (
                self.tokens[window] and sum(self.tokens[t] for t in shorter) >= window
            ):
                yield from self._fill(window, shorter)
        while last and any(self.tokens.values()):
            yield from self._fill(self.tiers[-1], list(reversed(self.tiers)))


def pack_texts(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    tiers: tuple[int, ...] = (256, 512, 1024, 2048),
    step_tokens: int = 1 << 19,
) -> DataFrame:
    """One row per piece of a document, with its place in a window.

    Columns: the id; ``start`` (ids of the document before the piece), ``length``
    and ``ids``, with their crc32 as little-endian words; ``doc_tokens`` with the end id that closes every document;
    ``sequence_id``, ``offset`` and ``window``; ``step_group``.  A null text is
    an end id alone, repeated rows are packed each, an empty table gives no row.
    Short windows are always full; at most one window of a task is not.
    """
    tiers = tuple(sorted(tiers))
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        packer = TierPacker(tiers, step_tokens, TaskContext.get().partitionId() << 33)

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            pieces = list(packer.pack(last))
            for at in range(0, len(pieces), 4000):
                who, start, ids, total, sequence, offset, window, group = zip(*pieces[at : at + 4000], strict=True)
                sizes = np.fromiter(map(len, ids), np.int32, len(ids))
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.concatenate(ids))
                checks = pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())
                columns = [pa.array(who, id_arrow), pa.array(start, pa.int64()), pa.array(sizes.astype(np.int64)),
                           pa.array(total, pa.int64()), lists, checks, pa.array(sequence, pa.int64()),
                           pa.array(offset, pa.int64()), pa.array(window, pa.int32()), pa.array(group, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)

        names = ["id", *(c.split()[0] for c in PIECES.split(", "))]
        id_arrow = pa.null()
        for batch in text_slices(batches, "text", 4 << 20):
            id_arrow = batch.schema.field("id").type
            ids, starts = tokenizer.encode(batch.column("text"))
            for i, who in enumerate(batch.column("id").to_pylist()):
                packer.add(who, np.append(ids[starts[i] : starts[i + 1]], np.int32(end_id)))
            yield from rows(last=False)
        yield from rows(last=True)

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(run, f"id {id_type}, {PIECES}").withColumnRenamed("id", id_col)


def pack_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole ``documents`` table packed into windows of at most 2048 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_texts(docs, path, end_id=1).drop("ids")
