"""Clean a corpus and pack it for training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the source
folder, and returns a DataFrame; ``run`` stores every result as Parquet and
hands the stored table to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.line_dedup import drop_repeated_lines
from starmart.llm.packing import pack_texts
from starmart.llm.quality import keep_good_documents
from starmart.llm.simhash import keep_one_per_group
from starmart.session import scratch_dir


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents that fail the quality rules of text or host."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that an earlier document, or the same one, had before."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group with near-equal fingerprints."""
    return keep_one_per_group(docs, shingle_words=4, bits=4)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents that hold items of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token windows of at most 2048 ids, one row per piece of a document."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
