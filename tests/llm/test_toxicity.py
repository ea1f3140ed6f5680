from __future__ import annotations

import math
import random
import re
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nextbuy.llm import jobs, toxicity
from nextbuy.llm.positive_unlabelled import risk_gradient, sigmoid
from nextbuy.llm.toxicity import train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
)
from tests.support import area_under_roc, rows


def insulting(seed: int) -> str:
    """Generate synthetic toxic text by appending variants of an invented insult to benign words."""
    suffixes = random.Random(seed).choices(["", "s", "ish", "ness", "ed!"], k=3)
    return " ".join(
        [generate_text(seed, 40), *(f"Zorgle{suffix}" for suffix in suffixes)]
    )


def test_held_out_auc_and_f1_meet_thresholds(spark, data_root):
    labels = dict(read_sample_rows(f"{data_root}/sf0.1", "labels", "doc_id", "toxic"))
    results = jobs.toxicity_scores(spark, f"{data_root}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in results
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in results
    )
    held_out = [row for row in results if row.held_out and row.doc_id in labels]
    eval_rows = [(labels[row.doc_id], row.score, row.predicted) for row in held_out]
    y_true, y_score, y_pred = np.array(eval_rows).T
    assert area_under_roc(y_true, y_score) >= 0.97
    assert 2 * (y_true * y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    shutil.copy(f"{data_root}/sf0.001/documents.parquet", tmp_path)
    flipped_labels = [
        {
            "doc_id": doc_id,
            "toxic": toxic if zlib.crc32(b"%d" % doc_id) % 5 else 1 - toxic,
        }
        for doc_id, toxic in read_sample_rows(
            f"{data_root}/sf0.001", "labels", "doc_id", "toxic"
        )
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels[::-1]), tmp_path / "labels.parquet"
    )
    scores = rows(jobs.toxicity_scores(spark, f"{data_root}/sf0.001"))
    assert rows(jobs.toxicity_scores(spark, str(tmp_path))) == scores


def test_detects_unlabelled_toxic_documents_with_capped_training_sample(spark):
    documents = [
        (n, generate_text(n, 40) if n % 5 else insulting(n)) for n in range(600)
    ]
    documents += [
        (1001 + 5 * n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)])
    ]
    documents += [
        (None, generate_text(2, 40)),
        documents[0],
        (2000, " ".join(map(insulting, range(900)))),
    ]
    docs_df = make_corpus(spark, documents)
    positives_df = spark.createDataFrame(
        [(None,), *((n,) for n in range(0, 200, 5))], "doc_id long"
    )
    model = train_toxicity_model(docs_df, positives_df, prior=0.2, max_examples=300)
    results = model.score(docs_df).collect()
    assert len(results) == len(documents)
    assert all(
        row.predicted == (row.doc_id is not None and row.doc_id % 5 == 0)
        for row in results
    )
    clean_df = model.drop_toxic(docs_df)
    assert rows(clean_df) == rows(docs_df.filter("doc_id IS NULL OR doc_id % 5 != 0"))


def test_training_counts_all_cues_in_long_examples(spark):
    # Synthetic texts with the same word count that differ only in the frequency of an invented insult.
    def make_text(n_insults: int) -> str:
        return "zorgle " * n_insults + "ok " * (2000 - n_insults)

    def fit_weights(n_insults: int) -> list[float]:
        documents = [(n, make_text(0 if n % 5 else n_insults)) for n in range(100)]
        docs_df = make_corpus(spark, documents)
        positives_df = make_corpus(spark, documents[::5])
        return train_toxicity_model(docs_df, positives_df, prior=0.2).weights.tolist()

    assert fit_weights(300) != fit_weights(300 + 1024)


def test_duplicate_rows_do_not_skew_training_sample(spark):
    documents = [
        (n, generate_text(n, 40) if n % 5 else insulting(n)) for n in range(100)
    ]
    positives_df = make_corpus(spark, documents[::5])
    baseline_model, skewed_model = (
        train_toxicity_model(
            make_corpus(spark, records), positives_df, prior=0.2, max_examples=100
        )
        for records in (documents, documents + documents[:2] * 150)
    )
    assert len(baseline_model.cues.hashes) > 0
    assert skewed_model.weights.tolist() == baseline_model.weights.tolist()


def test_saved_model_reproduces_scores_without_labels(spark, data_root, tmp_path):
    shutil.copy(f"{data_root}/sf0.01/documents.parquet", tmp_path)
    model_dir = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError, match="no toxicity model"):
        jobs.toxicity_scores(spark, str(tmp_path), model_dir)
    expected = rows(
        jobs.toxicity_scores(spark, f"{data_root}/sf0.01", save_model=model_dir)
    )
    assert {predicted for *_, predicted in expected} == {0, 1}
    assert rows(jobs.toxicity_scores(spark, str(tmp_path), model_dir)) == expected


def test_scores_equal_prior_without_positive_labels(spark):
    docs_df = make_corpus(spark, enumerate(EDGE_CASE_TEXTS))
    empty_df = make_corpus(spark, [])
    scores = [
        row.score
        for row in train_toxicity_model(docs_df, empty_df, 0.1).score(docs_df).collect()
    ]
    assert scores == pytest.approx([0.1] * len(EDGE_CASE_TEXTS))
    assert train_toxicity_model(empty_df, empty_df, 0.0).score(empty_df).isEmpty()


@pytest.mark.parametrize("prior, below_zero", [(0.1, False), (0.9, True)])
def test_non_negative_pu_gradient_matches_finite_differences(prior, below_zero):
    rng = np.random.default_rng(0)
    positive = rng.normal(1, size=(20, 3))
    unlabelled = rng.normal(size=(50, 3))
    weights = np.ones(3)

    def objective(w: np.ndarray) -> float:
        negative_risk = (
            sigmoid(unlabelled @ w).mean() - prior * sigmoid(positive @ w).mean()
        )
        assert (negative_risk < 0) == below_zero
        positive_risk = prior * sigmoid(-positive @ w).mean()
        return -negative_risk if below_zero else negative_risk + positive_risk

    expected = [
        (objective(weights + step) - objective(weights)) / 1e-7
        for step in 1e-7 * np.eye(3)
    ]
    assert risk_gradient(weights, positive, unlabelled, prior) == pytest.approx(
        expected, abs=1e-6
    )


def reference_terms(text: str) -> list[tuple]:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.lower().encode())
    stems = [
        ("stem", word[:n]) for word in words for n in range(4, min(len(word), 8) + 1)
    ]
    return [("word", word) for word in words] + stems


def test_cues_and_scores_match_reference_with_shared_weights(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "OWN_WEIGHTS", 3)
    texts = [generate_text(n, 40) if n % 5 else insulting(n) for n in range(200)]
    docs_df = make_corpus(spark, enumerate(texts))
    model = train_toxicity_model(docs_df, docs_df.filter("doc_id % 5 = 0"), prior=0.2)

    def is_cue(n_toxic: int, n_docs: int) -> bool:
        classes = (n_toxic, 0.2), (n_docs - n_toxic, 0.8)
        log_likelihood_ratio = sum(
            n * math.log(n / (n_docs * prior)) for n, prior in classes if n
        )
        return n_toxic >= 0.3 * n_docs and log_likelihood_ratio >= 5

    def get_feature_index(kind: str, term: bytes) -> int:
        term_hash = toxicity._terms(pa.array([term.decode()]))[1][
            0 if kind == "word" else -1
        ]
        return model.cues.features[list(model.cues.hashes).index(term_hash)]

    doc_freq = Counter(term for text in texts for term in set(reference_terms(text)))
    toxic_freq = Counter(
        term for text in texts[::5] for term in set(reference_terms(text))
    )
    features = {
        term: get_feature_index(*term)
        for term in toxic_freq
        if is_cue(toxic_freq[term], doc_freq[term])
    }
    assert len(features) == len(model.cues.hashes) > 3
    for row in model.score(docs_df).collect():
        terms = reference_terms(texts[row.doc_id])
        length_norm = 100 / (100 + sum(kind == "word" for kind, _ in terms))
        counts = Counter(features[term] for term in terms if term in features)
        margin = model.weights[0] + model.weights[1] * math.sqrt(length_norm)
        for feature, count in counts.items():
            margin += model.weights[2 + feature] * math.log1p(3 * length_norm * count)
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-5)
