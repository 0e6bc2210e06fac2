"""Toxicity scores from a small convolutional network, trained and run in NumPy.

A word's embedding is the sum of three hashed rows: the word, its first four and
its first six letters, so unseen forms of a known stem still count.  Filters
over one, two and three words slide over the whole text, the strongest response
of each filter is kept, and a logistic layer turns these into a score.

A filter over k words is a sum of k products of one embedding each.  Those are
computed once per distinct word, so a text costs a few look-ups per word.

Scores are shifted so that 0.7 is the threshold in every language.  A text's
language is told from its words alone, by how often each language uses their slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.language import sample_ids, sample_texts
from starmart.llm.words import (
    PRIME,
    WordCodes,
    text_slices,
    total_per_text,
    without_marks,
    word_bytes,
    word_codes,
    word_hashes,
)
from starmart.session import scratch_dir

SLOT_BITS = 16
WIDTH, WIDTHS, FILTERS = 12, (1, 2, 3), 8
THRESHOLD = 0.7
STEPS = 100  # of log odds, in score counts
STEMS = (4, 6)  # bytes


def word_slots(words: pa.Array) -> np.ndarray:
    """Embedding rows of each word, without punctuation at its ends: one for the
    whole word and one for each stem."""
    bare = without_marks(words)
    letters, first, sizes = word_bytes(bare)
    keys = np.zeros((len(bare), 1 + len(STEMS)), np.uint64)
    keys[:, 0] = word_hashes(bare)
    for k, length in enumerate(STEMS, start=1):
        keys[:, k] = k
        for j in range(length if len(letters) else 0):
            letter = np.where(j < sizes, letters[np.minimum(first + j, len(letters) - 1)], 0)
            keys[:, k] = keys[:, k] * PRIME + letter
    return ((keys * PRIME) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def padded(codes: np.ndarray, starts: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Close every text with blanks, so that windows end inside it and no text is empty."""
    gap = max(WIDTHS) - 1
    return np.insert(codes, np.repeat(starts[1:], gap), blank), starts + gap * np.arange(len(starts))


class ConvNet:
    """Embeddings, filters of several widths, max pooling and a logistic layer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.1, (1 << SLOT_BITS, WIDTH)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (k, WIDTH, FILTERS)).astype(np.float32) for k in WIDTHS]
        self.bias = np.zeros((len(WIDTHS), FILTERS), np.float32)
        self.out = rng.normal(0, 0.1, (len(WIDTHS), FILTERS)).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def vectors(self, slots: np.ndarray) -> np.ndarray:
        """Embedding of each distinct word, and a zero row for the blank."""
        return np.vstack([self.embedding[slots].sum(axis=1), np.zeros((1, WIDTH), np.float32)])

    def responses(self, vectors: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each width: the filters' response at every word, and its peak in every text."""
        blanks = (starts[1:, None] - np.arange(1, max(WIDTHS))).ravel()
        for filters in self.filters:
            response = (vectors @ filters[0])[codes]
            for j in range(1, len(filters)):
                response[:-j] += (vectors @ filters[j])[codes[j:]]
            response[blanks] = -np.inf
            yield response, np.maximum.reduceat(response, starts[:-1], axis=0)

    def log_odds(self, slots: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Score of each text before the logistic function."""
        codes, starts = padded(codes, starts, len(slots))
        total = np.repeat(self.offset.astype(np.float64), len(starts) - 1)
        for f, (_, peak) in enumerate(self.responses(self.vectors(slots), codes, starts)):
            total += np.maximum(peak + self.bias[f], 0) @ self.out[f]
        return total

    def gradients(self, slots: np.ndarray, codes: np.ndarray, starts: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list:
        """(rows, gradient) of each layer, in the order of ``layers``, for the weighted log loss."""
        codes, starts = padded(codes, starts, len(slots))
        vectors, peaks, places = self.vectors(slots), [], []
        for response, peak in self.responses(vectors, codes, starts):
            # The first of equal peaks takes the gradient.
            word, column = np.nonzero(response == np.repeat(peak, np.diff(starts), axis=0))
            text = np.searchsorted(starts, word, side="right") - 1
            where = np.zeros(peak.shape, np.int64)
            where[text[::-1], column[::-1]] = word[::-1]
            peaks.append(np.where(np.isfinite(peak), peak, -np.inf))
            places.append(where)
        pooled = np.maximum(np.stack(peaks, axis=1) + self.bias, 0)
        odds = np.tensordot(pooled, self.out, 2) + self.offset
        error = ((1 / (1 + np.exp(-odds)) - labels) * weight / len(labels)).astype(np.float32)
        back = np.where(pooled > 0, error[:, None, None] * self.out, 0)
        to_vectors, to_filters = np.zeros_like(vectors), []
        for f, filters in enumerate(self.filters):
            change = np.zeros_like(filters)
            for j in range(len(filters)):
                word = codes[np.minimum(places[f] + j, len(codes) - 1)]
                change[j] = np.einsum("tc,tcd->dc", back[:, f], vectors[word])
                np.add.at(to_vectors, word, back[:, f, :, None] * filters[j].T)
            to_filters.append((slice(None), change))
        rows, at = np.unique(slots, return_inverse=True)
        to_rows = np.zeros((len(rows), WIDTH), np.float32)
        np.add.at(to_rows, at.reshape(slots.shape), to_vectors[:-1, None, :])
        whole = slice(None)
        return [(rows, to_rows), *to_filters, (whole, back.sum(axis=0)),
                (whole, np.tensordot(error, pooled, 1)), (whole, error.sum(keepdims=True))]

    def fit(self, found: WordCodes, labels: np.ndarray, passes: int = 6, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the log loss, in which both classes weigh the same."""
        rng, slots = np.random.default_rng(7), word_slots(found.words)
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        layers = [self.embedding, *self.filters, self.bias, self.out, self.offset]
        moments = [(np.zeros_like(x), np.zeros_like(x)) for x in layers]
        step = 0
        for _ in range(passes):
            for picked in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
                step += 1
                texts = [found.codes[found.starts[i] : found.starts[i + 1]] for i in picked]
                used, codes = np.unique(np.concatenate(texts), return_inverse=True)
                starts = np.cumsum([0, *map(len, texts)])
                changes = self.gradients(slots[used], codes, starts, labels[picked], weight[picked])
                for layer, (mean, square), (rows, change) in zip(layers, moments, changes, strict=True):
                    mean[rows] = 0.9 * mean[rows] + 0.1 * change
                    square[rows] = 0.99 * square[rows] + 0.01 * change * change
                    size = np.sqrt(square[rows] / (1 - 0.99**step)) + 1e-6
                    layer[rows] -= rate * mean[rows] / (1 - 0.9**step) / size


def slot_profiles(texts: pa.Array, languages: pa.Array) -> np.ndarray:
    """Log share of each slot in the words of each language: slots x languages."""
    names = sorted(pc.unique(languages).to_pylist())
    uses = np.full((1 << SLOT_BITS, max(1, len(names))), 0.1)
    for k, name in enumerate(names):
        found = word_codes(texts.filter(pc.equal(languages, name)), lower=True)
        slots = word_slots(found.words)
        np.add.at(uses[:, k], slots, np.bincount(found.codes, minlength=len(slots))[:, None])
    return np.log(uses / uses.sum(axis=0)).astype(np.float32)


@dataclass
class ToxicityModel:
    network: ConvNet
    profiles: np.ndarray
    thresholds: np.ndarray  # log odds above which a text of each language is toxic
    decided: bool = True  # False when there was nothing to set thresholds from

    def odds_and_language(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = word_codes(texts, lower=True)
        slots = word_slots(found.words)
        language = total_per_text(self.profiles[slots].sum(axis=1)[found.codes], found.starts).argmax(axis=1)
        return self.network.log_odds(slots, found.codes, found.starts), language


def best_threshold(odds: np.ndarray, toxic: np.ndarray, other: np.ndarray) -> float:
    """Middle of the gap where cutting gives the best F1 of the toxic class, for the
    number of toxic and other texts at each of the ``odds``."""
    levels, at = np.unique(-odds, return_inverse=True)
    toxic, other = np.bincount(at, toxic), np.bincount(at, other)
    hits = np.cumsum(toxic)
    best = int((2 * hits / (hits + np.cumsum(other) + toxic.sum())).argmax())
    return -float(levels[best] + levels[min(best + 1, len(levels) - 1)]) / 2


def fit_toxicity_model(texts: pa.Array, labels: np.ndarray, profiles: np.ndarray) -> ToxicityModel:
    """Train the network; ``set_thresholds`` completes the model.  Without both labels every score is 0.5."""
    if not profiles.shape[1]:
        profiles = np.zeros((len(profiles), 1))
    model = ToxicityModel(ConvNet(), profiles, np.full(profiles.shape[1], np.log(THRESHOLD / (1 - THRESHOLD))))
    if len(np.unique(labels)) < 2:
        model.network.out[:] = 0
    else:
        model.network.fit(word_codes(texts, lower=True), labels)
    return model


def text_odds(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id") -> DataFrame:
    """(id, odds, language) per row: log odds before thresholds, and the place of the closest language."""
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            odds, language = shared.value.odds_and_language(batch.column("text"))
            columns = [batch.column("id"), pa.array(odds.astype(np.float64)), pa.array(language.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "odds", "language"])

    slim = docs.select(F.col(id_col).alias("id"), "text")
    return slim.mapInArrow(run, f"id {id_type}, odds double, language int").withColumnRenamed("id", id_col)


def set_thresholds(model: ToxicityModel, unseen: DataFrame, totals: dict[int, int], least: int = 20) -> None:
    """Set each language's threshold from all ``unseen`` (odds, language, toxic) rows, which the network did not learn from.

    Toxic and other texts weigh as in ``totals``, their numbers among all labelled rows, since
    learning takes more of the rarer ones.  A language with fewer than ``least`` toxic texts
    takes the threshold of all.  Without both labels every score is 0.5.
    """
    step = F.rint(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("odds"))) * STEPS).cast("long").alias("step")
    # At most 60 * STEPS + 1 rows for each language and label.
    table = unseen.groupBy("language", F.col("toxic").cast("long").alias("toxic"), step).agg(F.count(F.lit(1)).alias("n")).toArrow()
    language, label, step, n = (table[c].to_numpy() for c in ("language", "toxic", "step", "n"))
    seen = [n[label == k].sum() for k in (0, 1)]
    if not all(seen):
        model.decided = False
        return
    other, toxic = (np.where(label == k, n * totals[k] / seen[k], 0) for k in (0, 1))
    model.thresholds[:] = best_threshold(step / STEPS, toxic, other)
    for k in range(len(model.thresholds)):
        mine = language == k
        if n[mine & (label == 1)].sum() >= least:
            model.thresholds[k] = best_threshold(step[mine] / STEPS, toxic[mine], other[mine])


def toxicity_score(model: ToxicityModel) -> Column:
    """Score from ``odds`` and ``language``, 0 to 1; THRESHOLD is where the language's threshold lies."""
    if not model.decided:
        return F.lit(0.5)
    # One number for each language learned.
    shifts = F.array(*[F.lit(float(np.log(THRESHOLD / (1 - THRESHOLD)) - t)) for t in model.thresholds])
    odds = F.col("odds") + F.get(shifts, F.col("language"))
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds))))


def document_toxicity(spark: SparkSession, source_dir: str, per_label: int = 2500, per_language: int = 200) -> DataFrame:
    """Toxicity of every row of ``documents``, from a model that never saw the held-out third.

    The network learns from at most ``per_label`` toxic and as many other
    labelled texts, the language profiles from ``per_language`` texts of each language.
    All other labelled texts, a fifth at least, set the thresholds.  Every text is read
    by the network once; labels only ever meet ids and odds.  A null text is scored like
    an empty one.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic").where("toxic IS NOT NULL")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    learning = docs.where(~held_out)
    spoken = sample_texts(learning, "lang", per_language).combine_chunks()
    profiles = slot_profiles(spoken["text"].combine_chunks(), spoken["lang"].combine_chunks())
    filled = learning.where("text IS NOT NULL").select("doc_id", F.lit("").alias("text"))
    open_to_learning = filled.join(labels, "doc_id").where(F.pmod(F.xxhash64("doc_id", F.lit("thresholds")), F.lit(5)) != 0)
    # At most per_label rows for each of the two labels.
    picked = sample_ids(open_to_learning, "toxic", per_label).join(labels, "doc_id")
    sample = learning.join(F.broadcast(picked), "doc_id").select("text", "toxic").toArrow().combine_chunks()
    model = fit_toxicity_model(sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(int), profiles)

    path = scratch_dir(spark, "toxicity")
    text_odds(docs, model).write.parquet(path)
    odds = spark.read.parquet(path)
    labelled = odds.where(~held_out).join(labels, "doc_id")
    totals = {int(r.toxic): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    set_thresholds(model, labelled.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_anti"), totals)
    scored = odds.select("doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
