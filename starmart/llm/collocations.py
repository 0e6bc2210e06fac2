"""Phrases whose words occur together far more often than their parts suggest.

A phrase of two or three words scores ``a * a / (l * r)``: its own count squared
over the counts of the two parts it is cut into, for its worst cut.  Phrases are
grown best first.  ``a`` never exceeds ``l`` or ``r``, so no three-word phrase that
begins with the words x y can score above ``f(x y) / f(x)``: the counts of a prefix
bound everything below it.  Each pass lowers one score level per language, counts
the extensions of just those prefixes whose bound reaches the level, and settles
the phrases above it.  A language is done when enough phrases survive at or above
its level, so that nothing left unexpanded could join them, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.words import text_slices
from starmart.session import scratch_dir

#: For each byte of UTF-8 text: A-Z in lower case, tabs as spaces, and whatever ends a piece as a line break.
FOLD = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()
SCALE = 1_000_000

#: How many times the wanted number of phrases the first level takes in, and each later one over the one before.
LEVEL_GROWTH = 4

#: Bits of the filters sent to every task, whatever the number of words behind them.
FILTER_BITS = 1 << 23
SLICE_BYTES = 8 << 20


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """A fixed number of bits, with one set for each value of the column ``hash``."""
    slot = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    octets = hashes.select(F.shiftright(slot, 3).alias("octet"), F.expr("shiftleft(1, cast(hash & 7 as int))").alias("bit"))
    bits = np.zeros(FILTER_BITS >> 3, np.uint8)
    for batch in octets.groupBy("octet").agg(F.bit_or("bit").alias("bits")).toArrow().to_batches():
        bits[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return np.unpackbits(bits, bitorder="little").view(bool)


def _pair_hash(first: Column, second: Column) -> Column:
    return F.xxhash64(first).bitwiseXOR(F.shiftright(F.xxhash64(second), 1))


def _word_codes(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of some texts, and their words in order as places there; -1 ends a piece."""
    folded = "\n".join(texts).encode().translate(FOLD).replace(b"\n", b" \n ")
    found = pc.split_pattern(pa.array([folded.decode()]), " ").flatten().dictionary_encode()
    codes, marks = found.indices.to_numpy().astype(np.int64), found.dictionary.to_pylist()
    if "\n" in marks:
        codes[codes == marks.index("\n")] = -1
    return found.dictionary, codes[codes != marks.index("")] if "" in marks else codes


def run_counts(docs: DataFrame, length: int, words: np.ndarray | None = None, heads: np.ndarray | None = None) -> DataFrame:
    """(lang, w1, ..., n): how often each run of ``length`` words occurs within pieces, overlaps included.

    Runs are counted in every task before they are shuffled.  The filters leave out
    runs with a word, or with two first words, that is surely not wanted.
    """
    names = [f"w{i + 1}" for i in range(length)]

    def count(lang: str, texts: list[str]) -> pa.RecordBatch:
        distinct, codes = _word_codes(texts)
        if words is not None or heads is not None:
            hashes = np.array([xxh64_intdigest(w, 42) for w in distinct.to_pylist()], np.uint64).view(np.int64)
        if words is not None:
            codes = np.where((codes >= 0) & words[hashes[codes] & (FILTER_BITS - 1)], codes, -1)
        columns = [codes[i : len(codes) - length + 1 + i] for i in range(length)]
        whole = np.logical_and.reduce([c >= 0 for c in columns])
        if heads is not None:
            whole &= heads[(hashes[columns[0]] ^ (hashes[columns[1]] >> 1)) & (FILTER_BITS - 1)]
        columns = [c[whole] for c in columns]
        run, first = columns[0], np.arange(len(columns[0]))
        for column in columns[1:]:
            _, first, run = np.unique(run * len(distinct) + column, return_index=True, return_inverse=True)
        if length == 1:
            _, first, run = np.unique(run, return_index=True, return_inverse=True)
        found = [distinct.take(pa.array(c[first])) for c in columns]
        n = np.bincount(run, minlength=len(first))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), *found, pa.array(n)], ["lang", *names, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            for lang in batch.column("lang").unique().to_pylist():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                yield count(lang, texts.to_pylist())

    slim = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = slim.mapInArrow(run, ", ".join(["lang string", *(f"{n} string" for n in names), "n long"]))
    return counted.groupBy("lang", *names).agg(F.sum("n").alias("n"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(SCALE * a * a / (left * right)), exact beyond 64 bits."""
    exact = [c.cast("decimal(15,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * exact[0] * exact[0], exact[1] * exact[2])


def _level(scored: DataFrame, place: int) -> DataFrame:
    """(lang, level): the score at ``place`` per language, or zero if it has fewer phrases."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"))
    top = scored.select("lang", "score", F.row_number().over(best).alias("place")).where(F.col("place") <= place)
    reached = F.max("place") == place
    return top.groupBy("lang").agg(F.when(reached, F.min("score")).otherwise(0).alias("level"))


def _prefixes(pairs: DataFrame, levels: DataFrame, min_share: float) -> DataFrame:
    """Two-word prefixes to extend at these levels: those that may lead to a phrase at
    the level, and those whose extensions may absorb a pair that stands there."""
    known = pairs.join(F.broadcast(levels), "lang")
    bound = F.floor(F.lit(SCALE) * F.col("a") / F.col("l")) + 1
    own = known.where((bound >= F.col("level")) | (F.col("score") >= F.col("level"))).select("lang", "w1", "w2")
    standing = known.where(F.col("score") >= F.col("level")).select("lang", F.col("w1").alias("w2"), F.col("a").alias("pair"))
    before = (
        pairs.join(standing, ["lang", "w2"]).where(F.col("a") >= min_share * F.col("pair")).select("lang", "w1", "w2")
    )
    return own.union(before).distinct()


def phrase_collocations(
    docs: DataFrame, top: int = 2000, min_count: int = 10, absorbed_percent: int = 50
) -> DataFrame:
    """The ``top`` phrases of two or three words per language, best first.

    ``docs`` needs ``text`` and ``lang``; a null language counts as ``und``, and a
    null text as empty.  A phrase must occur ``min_count`` times.  A pair is left
    out when some three-word phrase holding it occurs in at least
    ``absorbed_percent`` of its places.  Equal scores rank by count, then by phrase.
    Columns: lang, rank, phrase, a (its count), l and r (the counts of the parts of
    its worst cut), n (all words of the language), score; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "collocations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(run_counts(docs, 1), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    common = words.where(F.col("n") >= min_count)
    first = common.select("lang", "w1", F.col("n").alias("l"))
    second = common.select("lang", F.col("w1").alias("w2"), F.col("n").alias("r"))

    counted = run_counts(docs, 2, words=_filter_of(common.select(F.xxhash64("w1").alias("hash"))))
    counted = counted.withColumnRenamed("n", "a").where(F.col("a") >= min_count)
    pairs = counted.join(first, ["lang", "w1"]).join(second, ["lang", "w2"])
    pairs = stored(pairs.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r"))), "pairs")

    third = common.select("lang", F.col("w1").alias("w3"), F.col("n").alias("last"))
    head = pairs.select("lang", "w1", "w2", F.col("a").alias("head"), F.col("l").alias("first"))
    tail = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("tail"))
    place, triples, grown, levels, turn = top, None, None, None, 0
    while levels is None or open_langs.head(1):
        place *= LEVEL_GROWTH
        reached = _level(pairs, place)
        if levels is not None:
            reached = reached.join(open_langs, "lang", "left_semi").union(levels.join(open_langs, "lang", "left_anti"))
        levels = stored(reached, f"levels-{turn}")
        frontier = _prefixes(pairs, levels, absorbed_percent / 100)
        if grown is not None:
            frontier = frontier.join(grown, ["lang", "w1", "w2"], "left_anti")
        frontier = stored(frontier, f"frontier-{turn}")
        heads = _filter_of(frontier.select(_pair_hash(F.col("w1"), F.col("w2")).alias("hash")))
        extended = run_counts(docs, 3, heads=heads).withColumnRenamed("n", "a").where(F.col("a") >= min_count)
        extended = extended.join(frontier, ["lang", "w1", "w2"], "left_semi")
        early = _score(F.col("a"), F.col("first"), F.col("tail"))
        late = _score(F.col("a"), F.col("head"), F.col("last"))
        cut = F.when(early <= late, F.struct(early.alias("score"), F.col("first").alias("l"), F.col("tail").alias("r")))
        cut = cut.otherwise(F.struct(late.alias("score"), F.col("head").alias("l"), F.col("last").alias("r")))
        scored = extended.join(head, ["lang", "w1", "w2"]).join(tail, ["lang", "w2", "w3"]).join(third, ["lang", "w3"])
        scored = stored(scored.select("lang", "w1", "w2", "w3", "a", cut.alias("cut")), f"triples-{turn}")
        triples = scored if triples is None else triples.union(scored)
        grown = frontier if grown is None else grown.union(frontier)

        survivors = stored(_survivors(pairs, triples, levels, absorbed_percent), f"survivors-{turn}")
        enough = survivors.groupBy("lang").count().where(F.col("count") >= top)
        open_langs = stored(levels.where("level > 0").join(enough, "lang", "left_anti").select("lang"), f"open-{turn}")
        turn += 1

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = survivors.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _survivors(pairs: DataFrame, triples: DataFrame, levels: DataFrame, absorbed_percent: int) -> DataFrame:
    """Phrases at or above their language's level that no longer phrase absorbs."""
    inside = triples.select("lang", "w1", "w2", "a").union(triples.select("lang", "w2", "w3", "a"))
    longest = inside.groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer"))
    standing = pairs.join(F.broadcast(levels), "lang").where("score >= level")
    kept = standing.join(longest, ["lang", "w1", "w2"], "left").where(
        F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True))
    )
    two = kept.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", "l", "r", "score")
    three = triples.join(F.broadcast(levels), "lang").where("cut.score >= level")
    three = three.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    return two.union(three)


def corpus_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of the whole ``documents`` table."""
    return phrase_collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
