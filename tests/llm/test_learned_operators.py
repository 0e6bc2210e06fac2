"""Accuracy on held-out rows of the learned operators, and their odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import language, toxicity
from starmart.llm.words import word_codes

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_languages_of_held_out_documents(spark):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{DATA}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language.document_languages(spark, DATA).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_text_splits_into_spans(spark):
    english = "the river runs through the old town and the people walk there with their children"
    german = "der alte Fluss durch die schöne Stadt und die Leute gehen dort mit ihren Kindern"
    greek = "ο ποταμός και η πόλη"
    texts = pa.array([english, german, greek] * 3)
    model = language.fit_language_model(texts, pa.array(["en", "de", "el"] * 3))
    rows = [(1, f"{english} {german} {greek}"), (2, None), (3, "12 34 !"), (4, "")]
    found = {r.doc_id: r for r in language.label_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [(s.lang, s.n_words) for s in found[1].spans] == [("en", 15), ("de", 15), ("el", 5)]
    assert all((found[i].lang_pred, found[i].score, found[i].spans) == ("und", 0.0, []) for i in (2, 3, 4))


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(0)
    scores, starts = rng.normal(0, 2, (15, 3)), np.array([0, 5, 5, 6, 15 - 3, 15])
    path = language.viterbi(scores, starts, 1.5)
    value = lambda p, s: sum(s[i, x] for i, x in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:], strict=False))
    for a, b in zip(starts, starts[1:], strict=False):
        best = max(value(p, scores[a:b]) for p in np.ndindex(*[3] * (b - a)))
        assert value(path[a:b].tolist(), scores[a:b]) == pytest.approx(best)


def test_toxic_documents_held_out(spark):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{DATA}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, DATA).collect() if r.held_out and labels.get(r.doc_id) is not None]
    toxic, other = ([r.predicted for r in rows if labels[r.doc_id] == k] for k in (1, 0))
    assert np.mean(toxic) > 0.75 and np.mean(other) < 0.05
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_threshold_follows_the_share_of_toxic_texts():
    odds, toxic, other = np.array([-1, 1, 3]), np.array([0, 40, 60]), np.array([60, 40, 0])
    assert toxicity.best_threshold(odds, toxic, other) == 0
    assert toxicity.best_threshold(odds, toxic, other * 100) == 2


def test_toxic_documents_from_a_small_sample(spark):
    """Learning from as many toxic as other texts does not make clean documents toxic."""
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{DATA}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, DATA, per_label=150).collect() if r.held_out]
    assert np.mean([r.predicted for r in rows if labels.get(r.doc_id) == 0]) < 0.2


def test_gradients_match_differences():
    net = toxicity.ConvNet()
    found = word_codes(pa.array(["a bad word here", "nothing", "", "some other words in a longer text"]))
    slots, labels, weight = toxicity.word_slots(found.words), np.array([1, 0, 0, 1]), np.ones(4)
    loss = lambda: np.mean(np.logaddexp(0, np.where(labels == 1, -1, 1) * net.log_odds(slots, found.codes, found.starts)))
    changes = net.gradients(slots, found.codes, found.starts, labels, weight)
    for layer, (rows, change) in list(zip([net.embedding, *net.filters, net.bias, net.out, net.offset], changes, strict=True))[1:]:
        at = np.unravel_index(np.abs(change).argmax(), change.shape)
        old = layer[at]
        layer[at] = old + 0.01
        up = loss()
        layer[at] = old - 0.01
        down = loss()
        layer[at] = old
        assert change[at] == pytest.approx((up - down) / 0.02, rel=0.05, abs=1e-4)


def test_toxicity_without_toxic_labels(spark, tmp_path):
    docs = [(i, t, "en") for i, t in enumerate(["some words here"] * 40 + [None, ""])]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    found = toxicity.document_toxicity(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == list(range(42))
    assert {(r.score, r.predicted) for r in found} == {(0.5, 0)}


def test_without_known_languages_all_texts_are_undetermined(spark, tmp_path):
    rows = [(i, text, None) for i, text in enumerate(["some words", None, "", "12 34"] * 3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.lang_pred for r in language.document_languages(spark, str(tmp_path)).collect()} == {"und"}
