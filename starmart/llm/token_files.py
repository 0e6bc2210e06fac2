"""Token ids in Parquet files made for selective reads.

One row per document: its id, the number of its tokens and the ids as a list
column.  Rows are in ascending id order over files and inside them.  Row groups
and pages have set sizes and page indexes, so a reader fetches the pages of some
documents, or only the counts; ids are dictionary-encoded (16 bits or fewer
each) and document ids delta-encoded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tokenizing import shared_tokenizer
from starmart.llm.words import text_slices
from starmart.session import scratch_dir

#: Options of Spark's Parquet writer: version 2 pages hold plain numbers as deltas,
#: and the writer adds column and offset indexes to every file.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def with_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(doc_id, part, start_in_part, n_tokens, ids) per row of ``docs``.

    ``start_in_part`` counts the ids of the rows before it in its partition.
    Every document closes with ``end_id``, which is all that a null or empty text has.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = shared_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "text", 2 << 20):
            ids, starts = tokenizer.encode(batch.column("text"))
            closed = np.insert(ids, starts[1:], np.int32(end_id))
            offsets = starts + np.arange(len(starts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(batch.num_rows, part, np.int32)),
                    pa.array(before + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(offsets.astype(np.int32), closed),
                ],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids"],
            )
            before += int(offsets[-1])

    schema = f"doc_id {id_type}, part int, start_in_part long, n_tokens long, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the token files of ``docs`` to the new folder ``path``.

    Texts are range-partitioned by id before they are encoded, so sampling the
    ranges reads ids only, and each file holds one range in order.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with_token_ids(ordered, tokenizer_path, end_id).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a folder of token files.

    ``start`` counts the ids of all documents before.  A first read of the counts
    alone gives each file's offset; columns that are not selected are not read.
    """
    rows = spark.read.parquet(path)
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    start = (F.col("offset") + F.col("start_in_part")).alias("start")
    return rows.join(F.broadcast(offsets), "part").select("doc_id", start, "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the ids of each row as the crc32 of
    little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = (lists.offsets.to_numpy() - lists.offsets[0].as_py()) * 4
            octets = lists.flatten().to_numpy().astype("<i4", copy=False).view(np.uint8)  # no copy of the batch
            checks = [zlib.crc32(octets[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(checks, pa.int64())], names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
    )


def token_file_digest(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and check what they hold:
    each document's start, count and checksum, read back from the files."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    path = scratch_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs, path, tokenizer, end_id=2)
    return with_checksums(read_token_files(spark, path))
