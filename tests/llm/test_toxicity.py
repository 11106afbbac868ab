"""Tests for toxicity scoring. The insults and obfuscated spellings are synthetic test data."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from eventpulse.llm.corpus import read_table
from eventpulse.llm.queries import document_toxicity
from eventpulse.llm.string_kernel import KernelMachine, SubsequenceKernel, WordScorer
from eventpulse.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    sample_labelled_texts,
    score_toxicity,
)
from tests.llm.support import corpus, make_edge_case_rows, generate_text, table
from tests.support import rows

INSULTS = ["blockhead", "dimwit", "numbskull"]


def compute_feature_map(word: str, kernel: SubsequenceKernel) -> Counter:
    padded, weights = f" {word} ", []
    for size in range(kernel.shortest, kernel.longest + 1):
        for indices in combinations(range(len(padded)), size):
            if (skipped := indices[-1] - indices[0] + 1 - size) <= kernel.max_skipped:
                weights.append(
                    ("".join(padded[i] for i in indices), kernel.decay**skipped)
                )
    norm = math.hypot(*(weight for _, weight in weights))
    features = Counter()
    for subsequence, weight in weights:
        features[subsequence] += weight / norm
    return features


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    sentences = [(generate_text(n, 12), 0) for n in range(300)]
    sentences += [
        (f"{generate_text(n, 5)} {rng.choice(INSULTS)} {generate_text(-n, 3)}", 1)
        for n in range(300, 400)
    ]
    edge_cases = [(None, 1), ("", 0), ("dimwit", None)]
    return fit_toxicity(
        spark.createDataFrame(sentences + edge_cases, "text string, toxic int"),
        landmarks=128,
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    kernel = SubsequenceKernel()
    words = ["a", "dimwit", "dimxwit", "wit", "ñañaña", "𝒳dim"]
    feature_maps = [compute_feature_map(word, kernel) for word in words]
    expected = np.array(
        [[sum(a[s] * b[s] for s in a) for b in feature_maps] for a in feature_maps]
    )
    assert kernel.matrix(pa.array(words), pa.array(words)) == pytest.approx(
        expected, abs=1e-5
    )
    machine = KernelMachine(kernel, words, np.arange(6.0), bias=-1)
    assert WordScorer(machine)(pa.array(words)) == pytest.approx(
        expected @ np.arange(6) - 1, abs=1e-4
    )


def test_detects_obfuscated_insults_at_any_position(spark, model):
    obfuscated = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "blockkhead",
        "numbxskull",
        "numskull",
        "diimwit",
    ]
    toxic = [
        f"{generate_text(900, 20)} {word} {generate_text(901, 4)}"
        for word in obfuscated
    ]
    toxic.append(f"{generate_text(902, 50_000)} blockhead")
    clean = [generate_text(n, 30) for n in range(1000, 1050)] + [
        "a dim block with a head"
    ]
    scored = score_toxicity(corpus(spark, toxic + clean), model)
    assert rows(scored, "doc_id", "predicted") == list(
        enumerate([1] * len(toxic) + [0] * len(clean))
    )


def test_common_words_are_not_flagged_when_training_data_is_mostly_toxic(spark):
    def make_examples(seeds):
        return [
            (f"{generate_text(n, 8)} {INSULTS[n % 3] * (n % 5 > 0)}", int(n % 5 > 0))
            for n in seeds
        ]

    labelled = spark.createDataFrame(
        make_examples(range(300)), "text string, toxic int"
    )
    texts, labels = zip(*make_examples(range(300, 400)))
    scored = score_toxicity(corpus(spark, texts), fit_toxicity(labelled, landmarks=128))
    assert rows(scored, "doc_id", "predicted") == list(enumerate(labels))


def test_preserves_edge_case_rows(spark, model):
    docs = table(spark, make_edge_case_rows())
    assert rows(drop_toxic(docs, model)) == rows(docs)
    assert score_toxicity(docs, model).where("score BETWEEN 0 AND 0.5").count() == len(
        make_edge_case_rows()
    )


def test_scores_are_zero_without_toxic_labels(spark):
    docs = table(spark, make_edge_case_rows())
    labels = spark.createDataFrame(
        [(4, 0), (4, 0), (None, 1), (5, None)], "doc_id long, toxic int"
    )
    scored = score_toxicity(docs, fit_toxicity(sample_labelled_texts(docs, labels)))
    assert set(rows(scored, "score")) == {(0.0,)}


def test_classifies_held_out_documents_accurately(spark, large_sample):
    scored = document_toxicity(spark, large_sample).where("held_out")
    predictions = scored.join(
        read_table(spark, large_sample, "labels"), "doc_id"
    ).toPandas()
    # Some low-quality documents inherit their source text's label but contain none of its insults.
    positive_rate = (
        predictions.query("quality == 1 or toxic == 0")
        .groupby("toxic")["predicted"]
        .mean()
    )
    assert positive_rate[1] > 0.95 and positive_rate[0] < 0.01
