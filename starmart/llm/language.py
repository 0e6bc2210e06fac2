"""Language of every word, as spans over texts that mix languages.

The script of a word narrows the candidate languages.  Each remaining one gets
a score for the word from its letter trigrams, and the Viterbi path over a
text's words, with a penalty for every change of language, labels the spans.

The model is byte-trigram statistics in hashed slots, learned from a bounded
sample of labelled texts; training and scoring share one NumPy routine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import text_slices, total_per_text, word_codes

#: Scripts and the Unicode ranges of their letters; the first letter decides.
SCRIPTS = {
    "latin": r"A-Za-z\x{AA}\x{BA}\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{1E00}-\x{1EFF}",
    "greek": r"\x{370}-\x{3FF}\x{1F00}-\x{1FFF}",
    "cyrillic": r"\x{400}-\x{52F}",
    "hebrew": r"\x{590}-\x{5FF}",
    "arabic": r"\x{600}-\x{6FF}\x{750}-\x{77F}",
    "indic": r"\x{900}-\x{DFF}",
    "thai": r"\x{E00}-\x{E7F}",
    "kana": r"\x{3040}-\x{30FF}",
    "hangul": r"\x{1100}-\x{11FF}\x{AC00}-\x{D7AF}",
    "han": r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}",
}
SLOTS = 1 << 18
WORD_FLOOR = -6.0  # no single word outweighs its neighbours by more, in log odds
WRONG_SCRIPT = -30.0


def _trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(slot of every byte trigram of the padded words, starts per word)."""
    padded = pc.binary_join_element_wise("", words, " ", " ")
    sizes = pc.binary_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = np.frombuffer("".join([" ", *padded.to_pylist(), "  "]).encode(), np.uint8).astype(np.uint32)
    mixed = joined[:-2] * np.uint32(0x9E3779B1) + joined[1:-1] * np.uint32(0x85EBCA6B) + joined[2:] * np.uint32(0xC2B2AE35)
    return (mixed >> np.uint32(14)) & np.uint32(SLOTS - 1), np.concatenate([[0], np.cumsum(sizes)])


def _scripts(words: pa.Array) -> np.ndarray:
    """Place in SCRIPTS of each word's first letter; len(SCRIPTS) for another script, -1 for no letter."""
    has_letter = pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)
    found = np.where(has_letter, len(SCRIPTS), -1)
    for i, ranges in enumerate(SCRIPTS.values()):
        found[pc.match_substring_regex(words, rf"^\P{{L}}*[{ranges}]").to_numpy(zero_copy_only=False)] = i
    return np.where(has_letter, found, -1)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # SLOTS x languages: log probability of a trigram
    allowed: np.ndarray  # scripts x languages: 0, or WRONG_SCRIPT

    def word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(log odds per word and language, whether the word has a letter)."""
        slots, starts = _trigrams(words)
        scores = total_per_text(self.weights[slots[: starts[-1]]], starts).astype(np.float32)
        script = _scripts(words)
        scores += self.allowed[script]
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True, initial=-np.inf), WORD_FLOOR)
        scores[script < 0] = 0
        return scores, script >= 0


def fit_language_model(texts: pa.Array, languages: pa.Array) -> LanguageModel:
    """Learn trigram statistics and scripts of each language from labelled texts.

    Without any, the model calls every text ``und``.
    """
    names = sorted(pc.unique(languages).to_pylist()) or ["und"]
    counts = np.full((SLOTS, len(names)), 0.05)
    scripts = np.zeros((len(SCRIPTS) + 1, len(names)))
    for k, name in enumerate(names):
        found = word_codes(texts.filter(pc.equal(languages, name)), lower=True)
        uses = np.bincount(found.codes, minlength=len(found.words))
        slots, starts = _trigrams(found.words)
        np.add.at(counts[:, k], slots[: starts[-1]], np.repeat(np.sqrt(uses), np.diff(starts)))
        script = _scripts(found.words)
        scripts[:, k] = np.bincount(script[script >= 0], uses[script >= 0], len(SCRIPTS) + 1)
    seen = scripts / np.maximum(scripts.sum(axis=0), 1) >= 0.02
    # A script that no language was seen in rules none out; the last row serves words without letters.
    allowed = np.where(seen | ~seen.any(axis=1, keepdims=True), 0.0, WRONG_SCRIPT)
    weights = np.log(counts / counts.sum(axis=0))
    return LanguageModel(names, weights.astype(np.float32), np.vstack([allowed, np.zeros(len(names))]).astype(np.float32))


def viterbi(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word: the path with the highest sum of scores less
    ``penalty`` per change.  All texts advance together, one word a step."""
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    first, size = starts[:-1][order], sizes[order]
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest), side="left")  # texts with more than t words
    stay = np.ones(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    best = np.zeros((len(size), scores.shape[1]))
    for t in range(longest):
        n = active[t]
        at, now = first[:n] + t, best[:n]
        if t:
            top = now.argmax(axis=1)
            switched = now[np.arange(n), top][:, None] - penalty
            source[at] = top
            stay[at] = now >= switched
            now = np.maximum(now, switched)
        np.add(now, scores[at], out=best[:n])
    path = np.zeros(len(scores), np.int16)
    state = best.argmax(axis=1).astype(np.int16) if longest else np.zeros(0, np.int16)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        path[at] = state[:n]
        state[:n] = np.where(stay[at, state[:n]], state[:n], source[at])
    return path


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", penalty: float = 8.0) -> DataFrame:
    """(id, lang_pred, score, spans) per row.

    ``spans`` lists (lang, first_word, n_words) in text order.  ``lang_pred`` is the
    language with the most letters-bearing words, ``score`` their share; a text
    that is null or has no letter is ``und`` with score 0 and no span.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"id {id_type}, lang_pred string, score double, spans array<struct<lang string, first_word int, n_words int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array(model.languages)
        for batch in text_slices(batches, "text"):
            found = word_codes(batch.column("text"), lower=True)
            per_word, lettered = model.word_scores(found.words)
            path = viterbi(per_word[found.codes], found.starts, penalty)
            votes = np.zeros((len(path), len(names)))
            votes[np.arange(len(path)), path] = lettered[found.codes]
            votes = total_per_text(votes, found.starts)
            total = votes.sum(axis=1)
            lang = pc.if_else(pa.array(total > 0), names.take(pa.array(votes.argmax(axis=1))), "und")
            score = votes.max(axis=1) / np.maximum(total, 1)

            change = np.concatenate([[True], path[1:] != path[:-1]]) if len(path) else np.zeros(0, bool)
            change[found.starts[:-1][found.starts[:-1] < len(path)]] = True
            begins = np.flatnonzero(change)
            text_of = np.searchsorted(found.starts, begins, side="right") - 1
            kept = total[text_of] > 0
            lengths = np.diff(np.append(begins, len(path)))[kept]
            begins, text_of = begins[kept], text_of[kept]
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(path[begins])), pa.array((begins - found.starts[text_of]).astype(np.int32)),
                 pa.array(lengths.astype(np.int32))],
                ["lang", "first_word", "n_words"],
            )
            ends = np.searchsorted(text_of, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), lang, pa.array(score), pa.ListArray.from_arrays(ends, spans)],
                ["id", "lang_pred", "score", "spans"],
            )

    slim = docs.select(F.col(id_col).alias("id"), "text")
    return slim.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def sample_ids(docs: DataFrame, label: str, per_label: int) -> DataFrame:
    """Ids of up to ``per_label`` texts of each value of ``label``, the same ones every time."""
    from pyspark.sql import Window

    # Hash bands keep each window small: a label's rows spread over many, each giving its first few.
    ranked = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", F.col(label).alias("of"), F.xxhash64("doc_id").alias("turn")
    )
    first = lambda *by: F.row_number().over(Window.partitionBy("of", *by).orderBy("turn", "doc_id")) <= per_label
    band = F.pmod(F.col("turn"), F.lit(64))
    few = ranked.withColumn("band", band).withColumn("ok", first("band")).where("ok")
    return few.withColumn("ok", first()).where("ok").select("doc_id")


def sample_texts(docs: DataFrame, label: str, per_label: int) -> pa.Table:
    """The whole texts of ``sample_ids``.  Ids are picked first, so only the picked texts move."""
    picked = sample_ids(docs, label, per_label)
    # At most per_label rows for each label.
    return docs.join(F.broadcast(picked), "doc_id", "left_semi").select("text", label).toArrow()


def document_languages(spark: SparkSession, source_dir: str, per_language: int = 400) -> DataFrame:
    """Language of every row of ``documents``, from a model that never saw the held-out quarter.

    The model learns from at most ``per_language`` texts of each language.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    sample = sample_texts(docs.where(~held_out), "lang", per_language).combine_chunks()
    model = fit_language_model(sample["text"].combine_chunks(), sample["lang"].combine_chunks())
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
