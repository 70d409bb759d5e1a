"""Quality and language models: gradients, held-out accuracy, odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from ledgerflow.llm import language, quality
from ledgerflow.llm.language import ByteTagger, DocumentPooler, label_documents
from ledgerflow.llm.quality import fit_moments, score_documents, statistics


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = ByteTagger.fresh(["a", "b"], rng)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    codes, labels = rng.integers(0, 256, (3, 5)), np.array([0, 1, 1])
    _, gradient = model.gradients(codes, labels)
    for name, weight in model.weights.items():
        at = np.unravel_index(np.argmax(abs(gradient[name])), weight.shape)
        weight[at] += 1e-3
        above, _ = model.gradients(codes, labels)
        weight[at] -= 2e-3
        below, _ = model.gradients(codes, labels)
        weight[at] += 1e-3
        assert (above - below) / 2e-3 == pytest.approx(gradient[name][at], abs=1e-4)


def test_texts_without_letters_are_undetermined():
    pooler = DocumentPooler(ByteTagger.fresh(["a", "b"], np.random.default_rng(0)))
    labels = pooler.label([None, "", "12 ² ½ !?", "a", "„ö“", "x" * 100000, "一。二"])
    assert [name == "und" for name, _ in labels] == [True, True, True, False, False, False, False]
    assert all(0 <= score <= 1 for _, score in labels)


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = label_documents(spark, folder).toPandas()
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").toPandas()
    both = found[found["held_out"]].merge(known.dropna(), on="doc_id")
    assert len(both) > 100 and (both["lang_pred"] == both["lang"]).mean() > 0.95


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = score_documents(spark, folder).toPandas()
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    both = found[found["held_out"]].merge(labels, on="doc_id")
    assert found["score"].between(0, 1).all()
    assert len(both) > 200 and (both["predicted"] == both["quality"]).mean() > 0.97


def test_one_missing_class_still_gives_scores():
    x = np.array([statistics(t) for t in (None, "", "One two.", "x" * 100000)])
    gram = np.stack([np.zeros((x.shape[1],) * 2), x.T @ x])
    model = fit_moments(np.array([0, len(x)]), np.stack([0 * x[0], x.sum(0)]), gram, 0.1)
    assert (model.score(x) > 0.5).all()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for rows in (docs, docs.limit(0)):
        model = quality.fit(rows, labels)
        assert [r[0] for r in docs.select(quality.quality_score(model, docs.text)).collect()] == [0.5]
        tagger = language.fit(rows)
        assert [r[0]["lang_pred"] for r in docs.select(language.language_of(tagger, docs.text)).collect()] == ["und"]


def test_a_rare_language_is_learned(spark):
    # Made-up words of two scripts; one document in 60 is in the second.
    rows = [(i, "żółw łódź ćma " * 5 if i % 60 == 7 else "stone river hill " * 5, "pl" if i % 60 == 7 else "en") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tagger = language.fit(docs, documents=20)
    assert tagger.languages == ["en", "pl"]
