import numpy as np
import pytest

from eventpulse.llm.corpus import read_table
from eventpulse.llm.quality import LabelModel, fit_quality, score_quality
from tests.llm.support import by_id, corpus, make_edge_case_rows, generate_text, table


def test_expectation_maximization_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.8, 0.6, 0.6, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    is_good = true_labels[:, 0] > 0
    majority_accuracy = ((votes.sum(axis=1) >= 0) == is_good).mean()
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > majority_accuracy + 0.05


def test_scorer_matches_labels_on_held_out_documents(spark, large_sample):
    docs, labels = (
        read_table(spark, large_sample, name) for name in ("documents", "labels")
    )
    model = fit_quality(docs.where("doc_id % 2 = 0"), max_texts=2000)
    scored = (
        score_quality(docs.where("doc_id % 2 = 1"), model)
        .join(labels, "doc_id")
        .toPandas()
    )
    keep_rate = scored.groupby("quality")["keep"].mean()
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.1


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = corpus(spark, [generate_text(n, 27 if n % 4 else 300) for n in range(200)])
    assert score_quality(docs, fit_quality(docs)).where("NOT keep").isEmpty()


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = table(spark, make_edge_case_rows())
    empty_docs = corpus(spark, [])
    scored = score_quality(docs, fit_quality(docs))
    assert scored.where("score BETWEEN 0 AND 1").count() == len(make_edge_case_rows())
    assert by_id(scored.where("score = 0 AND NOT keep")).keys() == {1, 2, 3}
    assert score_quality(empty_docs, fit_quality(empty_docs)).isEmpty()
