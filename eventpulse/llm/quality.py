"""Score text quality with weak supervision, without manual labels.

Heuristic labelling functions vote on each document and often abstain or mislabel it.
Expectation-maximization estimates each function's reliability from their agreement (Dawid and
Skene, 1979). The resulting probabilistic labels train a linear scorer on hashed features, which
also scores the documents that the functions disagree on.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.batches import mark_group_starts, expand_lengths, lengths_to_offsets
from eventpulse.llm.corpus import hash_fraction, map_text_chunks, sanitized_text
from eventpulse.llm.hashing import Hasher, Words, mix64
from eventpulse.llm.linear import LinearModel, fit_logistic, sigmoid
from eventpulse.session import materialize

LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL = range(6)
# Character class of each byte. Non-ASCII bytes are treated as lowercase letters.
_BYTE_CLASSES = np.full(256, SYMBOL, np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = LOWER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = UPPER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = DIGIT
_BYTE_CLASSES[list(b".?!")] = STOP
_BYTE_CLASSES[list(b",;:'\"()-")] = PAUSE


class QualitySignals:
    """Per-word labelling signals for a chunk of texts. Use ``share`` to average one per text."""

    def __init__(self, words: Words) -> None:
        self.words, self.counts = words, words.counts
        self.text, word_idx = expand_lengths(self.counts)
        self.lengths = words.ends - words.starts
        positions = (
            words.starts,
            (words.starts + words.ends) // 2,
            words.ends - 2,
            words.ends - 1,
        )
        first, middle, penultimate, last = (
            _BYTE_CLASSES[words.data[np.maximum(position, words.starts)]]
            for position in positions
        )
        self.shapes = (
            (first * 6 + middle).astype(np.int64) * 6 + penultimate
        ) * 6 + last

        self.unlettered = (first > UPPER) & (middle > UPPER)
        self.shouted = (first == UPPER) & (middle == UPPER) & (self.lengths > 1)
        self.decorated = (last == SYMBOL) | (last == penultimate) & (last > DIGIT)
        self.plain = ~(self.unlettered | self.shouted | self.decorated)
        self.closing = (last == STOP) & (penultimate <= DIGIT)
        self.stuttered = (words.hashes == np.roll(words.hashes, 1)) & (word_idx > 0)
        self.known = self._seen_before(words.hashes)
        trigrams = (
            words.hashes + 3 * np.roll(words.hashes, 1) + 5 * np.roll(words.hashes, 2)
        )
        self.echoed = self._seen_before(
            np.where(word_idx > 1, trigrams, mix64(word_idx))
        )

    def share(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of per-word values for each text, or 0 for a text with no words."""
        return np.diff(lengths_to_offsets(values)[self.words.bounds]) / np.maximum(
            self.counts, 1
        )

    def _seen_before(self, hashes: np.ndarray) -> np.ndarray:
        bits = len(hashes).bit_length()
        packed = np.sort(
            mix64(hashes, self.text) << bits | np.arange(len(hashes), dtype=np.uint64)
        )
        seen = np.ones(len(hashes), bool)
        seen[packed[mark_group_starts(packed >> bits)] & ((1 << bits) - 1)] = False
        return seen


# A labelling function returns one vote per text: 1 for good, -1 for bad or 0 to abstain.
LabellingFunction = Callable[[QualitySignals], np.ndarray]


def vote(good: np.ndarray | bool = False, bad: np.ndarray | bool = False) -> np.ndarray:
    return np.where(bad, -1, np.where(good, 1, 0))


# Thresholds are in the range commonly used to filter web corpora (Rae et al., 2021).
LABELLING_FUNCTIONS: dict[str, LabellingFunction] = {
    "length": lambda s: vote(s.counts >= 50, s.counts < 5),
    "word_length": lambda s: vote(
        bad=(s.share(s.lengths) < 3) | (s.share(s.lengths) > 10)
    ),
    "letters": lambda s: vote(bad=s.share(s.unlettered) > 0.2),
    "symbols": lambda s: vote(bad=s.share(s.decorated) > 0.1),
    "capitals": lambda s: vote(bad=s.share(s.shouted) > 0.3),
    "stutter": lambda s: vote(bad=s.share(s.stuttered) > 0.15),
    "echo": lambda s: vote(bad=s.share(s.echoed) > 0.4),
    "vocabulary": lambda s: vote(bad=s.share(s.known) > 0.8),
    "function_words": lambda s: vote(
        (ratio := s.share(s.plain & ~s.echoed & (s.lengths <= 3))) > 0.2, ratio < 0.1
    ),
    "sentences": lambda s: vote(
        (ratio := s.share(s.closing & ~s.echoed)) > 0.04, ratio < 0.02
    ),
    "fresh_prose": lambda s: vote(
        (ratio := s.share(s.plain & ~s.echoed)) > 0.8, ratio < 0.6
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model of the labelling functions.

    ``chances[labeller, quality, vote + 1]`` is the probability of that vote given a bad (0) or
    good (1) text.
    """

    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by EM on distinct vote patterns and their counts, starting from a majority vote."""
        one_hot_votes = (votes[:, :, None] == np.arange(-1, 2)).astype(float)
        p_good = sigmoid(2.0 * votes.sum(axis=1))
        for _ in range(200):
            weights = np.stack([1 - p_good, p_good]) * counts
            vote_counts = np.einsum("qn,nrv->rqv", weights, one_hot_votes) + 1
            model = cls(
                (weights[1].sum() + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(2, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(prev_p_good, p_good, atol=1e-7):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, given each row of votes.

        A text with no negative votes is always good. Without this constraint, a clean corpus would
        still be split into two classes, such as long and short texts.
        """
        log_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])
        prior = np.log(self.good_share / (1 - self.good_share))
        log_odds = prior + log_ratios[np.arange(len(log_ratios)), votes + 1].sum(axis=1)
        return np.where((votes < 0).any(axis=1), sigmoid(log_odds), 1.0)

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.chances * np.array([1 - self.good_share, self.good_share])[:, None]
        return (joint[:, 0, 0] + joint[:, 1, 2]) / joint[:, :, ::2].sum(axis=(1, 2))


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    scorer: LinearModel

    def score(self) -> Column:
        """Return the probability that the ``text`` column is good, or 0 if it has no words."""
        scorer = self.scorer

        def make_score_fn():
            hasher = Hasher()

            def score_texts(texts: pa.Array) -> pa.Array:
                signals = QualitySignals(hasher.words(texts))
                margins = scorer.margins(hash_features(signals, len(scorer.weights)))
                return pa.array(sigmoid(margins) * (signals.counts > 0))

            return score_texts

        return map_text_chunks(make_score_fn, "double")


def hash_features(signals: QualitySignals, num_features: int) -> np.ndarray:
    """Hash words, shapes, lengths and repetition flags into square-root frequency features."""
    repeat_flags = signals.known + 2 * signals.echoed + 4 * signals.stuttered
    features = (
        signals.words.hashes,
        signals.shapes,
        np.minimum(signals.lengths, 20),
        repeat_flags,
    )
    buckets = (
        (mix64(feature, salt) >> 32) * num_features >> 32
        for salt, feature in enumerate(features)
    )
    flat_indices = [
        signals.text * num_features + bucket.view(np.int64) for bucket in buckets
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(signals.counts) * num_features
    )
    frequencies = (
        counts.reshape(-1, num_features) / np.maximum(signals.counts, 1)[:, None]
    )
    return np.sqrt(frequencies, dtype=np.float32)


def fit_quality(
    docs: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    features: int = 1024,
    max_texts: int = 10_000,
) -> QualityModel:
    """Fit the label model on the votes for every ``text``, and the scorer on up to ``max_texts``.

    The label model collects only distinct vote patterns to the driver, at most
    ``3 ** len(labellers)`` rows.
    """
    rules = list(labellers.values())

    def compute_votes(signals: QualitySignals) -> np.ndarray:
        return np.stack([rule(signals) for rule in rules], axis=1).astype(np.int8)

    def to_binary_column(compute: Callable[[QualitySignals], np.ndarray]) -> Column:
        def make_encode_fn():
            hasher = Hasher()
            return lambda texts: pa.array(
                map(bytes, compute(QualitySignals(hasher.words(texts))))
            )

        return map_text_chunks(make_encode_fn, "binary")

    def to_matrix(rows: list, field: str, dtype: type, width: int) -> np.ndarray:
        return np.frombuffer(b"".join(row[field] for row in rows), dtype).reshape(
            -1, width
        )

    votes = to_binary_column(compute_votes).alias("votes")
    vote_counts = docs.select(votes).groupBy("votes").count().collect()
    counts = np.array([row["count"] for row in vote_counts])
    label_model = LabelModel.fit(
        to_matrix(vote_counts, "votes", np.int8, len(rules)), counts
    )

    feature_col = to_binary_column(
        lambda signals: hash_features(signals, features)
    ).alias("features")
    sample = (
        _sample_distinct_texts(docs, int(counts.sum()), max_texts)
        .select(votes, feature_col)
        .collect()
    )
    targets = label_model.posterior(to_matrix(sample, "votes", np.int8, len(rules)))
    scorer = fit_logistic(
        to_matrix(sample, "features", np.float32, features), targets, penalty=0.1
    )
    return QualityModel(label_model, scorer)


def _sample_distinct_texts(docs: DataFrame, num_rows: int, size: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes, shuffling at most about ``size`` texts."""
    text_hash = hash_fraction(F.col("text"))
    sample = materialize(
        docs.select(sanitized_text()).filter(text_hash * num_rows <= size).distinct()
    )
    cutoff = (
        sample.select(text_hash.alias("draw"))
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
    )
    return sample.filter(text_hash <= cutoff.scalar())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row's full text and return ``doc_id``, ``score`` (0 to 1) and a ``keep`` flag.

    Null or blank text scores 0.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("keep", F.col("score") >= 0.5)
