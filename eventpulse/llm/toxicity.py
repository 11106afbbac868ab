"""Score toxicity with a string-kernel support vector machine (SVM) trained on labelled texts.

Labels apply to whole sentences or documents, but toxicity usually comes from a word or two. The
SVM therefore classifies words, and a text is scored from its highest-scoring words:

1. Each toxic label is attributed to the words whose use, or whose stems' use, is most specific to
   toxic texts. The most frequently attributed words are the positive examples.
2. Negative examples are words from clean texts: the most frequent first, then hard negatives.
3. A logistic calibrator maps a text's top word margins to a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.llm.batches import (
    Batches,
    mark_group_starts,
    iter_chunks,
    expand_lengths,
)
from eventpulse.llm.corpus import (
    bounded_sample,
    deduplicate_by_key,
    map_text_chunks,
    select_texts,
    sanitized_text,
)
from eventpulse.llm.linear import LinearModel, fit_logistic, sigmoid
from eventpulse.llm.string_kernel import KernelMachine, SubsequenceKernel, WordScorer
from eventpulse.operators.joins import join_lookup
from eventpulse.session import materialize

NUM_TOP_WORDS = 3
STEM_CHARS = 6
# Longer tokens are split into overlapping windows of this many characters.
MAX_WORD_CHARS = 32

_SPELLED_OUT_PATTERN = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\w)")
_OVERLONG_PATTERN = re.compile(rf"\S{{{MAX_WORD_CHARS + 1},}}")
_NEEDS_RESPACING_PATTERN = rf"(?:^|\s)\S \S \S \S|\S{{{MAX_WORD_CHARS + 1}}}"
# Use large chunks, because each distinct word is scored once per chunk.
_CHUNK_BYTES = 1 << 21
_CLEAN_MARGIN = -1.0
_MINING_PASSES = 3


@dataclass(frozen=True)
class ToxicityModel:
    machine: KernelMachine
    link: LinearModel

    def score(self) -> Column:
        """Return the probability that the ``text`` column is toxic."""

        def make_score_fn():
            scorer = WordScorer(self.machine)
            return lambda texts: pa.array(
                sigmoid(self.link.margins(_compute_top_margins(scorer, texts)))
            )

        return map_text_chunks(make_score_fn, "double", _CHUNK_BYTES)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text and return ``doc_id``, ``score`` (0 to 1) and ``predicted``.

    Null or empty text gets the same score as text containing only clean words.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score() < threshold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int = 40_000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for at most ``max_texts`` labelled documents.

    Labels with a null ``doc_id`` or ``toxic`` are ignored. Conflicting labels resolve to toxic.
    """
    unique_labels = deduplicate_by_key(
        labels.select("doc_id", "toxic").dropna(), "doc_id"
    )
    sampled_labels = bounded_sample(unique_labels, F.col("doc_id"), max_texts)
    return (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )


def fit_toxicity(
    labelled: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 1024,
    clean_words: int = 12_000,
    link_texts: int = 40_000,
    cost: float = 4.0,
) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` columns, such as those from ``sample_labelled_texts``.

    Texts may be sentences or documents. The SVM trains on at most ``landmarks / 2`` toxic words and
    ``clean_words`` clean words, and the calibrator on the margins of at most ``link_texts`` texts.
    Texts are deduplicated and unlabelled rows are dropped. A toxic word is learned only if it or
    its stem is overrepresented in toxic texts and appears in at least four of them. If no word
    qualifies, nothing scores as toxic.
    """
    labelled = labelled.select(
        sanitized_text(), (F.col("toxic").cast("int") > 0).alias("toxic")
    )
    labelled = materialize(
        labelled.dropna().groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    vocabulary = materialize(_build_vocabulary(labelled))
    toxic_count = F.col("toxic")
    total_count = F.col("toxic") + F.col("clean")
    (base_rate,) = vocabulary.agg(
        F.zeroifnull(F.sum(toxic_count) / F.sum(total_count))
    ).first()
    # A higher base rate requires a word to be more specific to toxic texts to count as toxic.
    clean_threshold = max(0.5, 0.4 + base_rate / 2)
    toxic_candidates = _score_toxic_words(vocabulary).filter(
        F.col("evidence") > clean_threshold + 0.1
    )
    positives = _count_attributed_words(labelled, toxic_candidates, landmarks // 2)
    svm = KernelMachine(kernel, [], np.empty(0), _CLEAN_MARGIN)
    if not positives:
        return ToxicityModel(svm, LinearModel(np.zeros(NUM_TOP_WORDS), -math.inf))

    clean_vocab = vocabulary.filter(toxic_count < clean_threshold * total_count)
    words_per_pass = clean_words // (_MINING_PASSES + 1)
    negatives = dict(
        clean_vocab.orderBy(F.desc("clean"), "word")
        .select("word", "clean")
        .take(words_per_pass)
    )
    svm = _refit(svm, positives, negatives, landmarks, cost)
    for _ in range(_MINING_PASSES):
        hard_negatives = _mine_hard_negatives(clean_vocab, svm, words_per_pass)
        if hard_negatives.keys() <= negatives.keys():
            break
        negatives |= hard_negatives
        svm = _refit(svm, positives, negatives, landmarks, cost)
    return ToxicityModel(svm, _fit_calibrator(labelled, svm, link_texts))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of each token.

    Words are lowercased and stripped of non-alphanumeric characters. Spaced-out letters are joined.
    """
    needs_respacing = pc.match_substring_regex(texts, _NEEDS_RESPACING_PATTERN)
    if needs_respacing.true_count:
        respaced = [
            _normalize_spacing(text)
            for text in texts.filter(needs_respacing).to_pylist()
        ]
        texts = pc.replace_with_mask(
            texts, needs_respacing, pa.array(respaced, texts.type)
        )
    tokens = pc.utf8_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pN]+", ""
    )
    words = normalized.dictionary_encode()
    word_idx = words.indices.to_numpy()[encoded_tokens.indices.to_numpy()]
    return words.dictionary, word_idx, tokens.value_parent_indices().to_numpy()


def _normalize_spacing(text: str) -> str:
    def split_token(match: re.Match) -> str:
        token, stride = match[0], MAX_WORD_CHARS // 2
        return " ".join(
            token[i : i + MAX_WORD_CHARS] for i in range(0, len(token) - stride, stride)
        )

    return _OVERLONG_PATTERN.sub(
        split_token,
        _SPELLED_OUT_PATTERN.sub(lambda match: match[0].replace(" ", ""), text),
    )


def _uses(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize like ``_tokenize``, deduplicating words within each text."""
    words, word_idx, text_idx = _tokenize(texts)
    pairs = np.sort(text_idx.astype(np.int64) << 32 | word_idx)
    pairs = pairs[mark_group_starts(pairs)]
    return words, pairs & 0xFFFFFFFF, pairs >> 32


def _build_vocabulary(labelled: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each word."""

    def count_words(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            words, word_idx, text_idx = _uses(chunk["text"])
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_idx]
            count = partial(np.bincount, minlength=len(words))
            yield pa.record_batch(
                {
                    "word": words,
                    "toxic": count(word_idx[is_toxic]),
                    "clean": count(word_idx[~is_toxic]),
                }
            )

    partial_counts = labelled.mapInArrow(
        count_words, "word string, toxic long, clean long"
    )
    return (
        partial_counts.filter(F.col("word") != "")
        .groupBy("word")
        .agg(*_sum_label_counts())
    )


def _sum_label_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "clean")]


def _score_toxic_words(vocabulary: DataFrame) -> DataFrame:
    """Score words seen mostly in toxic texts by the highest toxic share of the word or its stems."""
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(padded) - STEM_CHARS + 1, F.lit(1))
    )
    stems = F.array_distinct(
        F.transform(starts, lambda pos: padded.substr(pos, F.lit(STEM_CHARS)))
    )
    word_stems = vocabulary.select("*", F.explode(stems).alias("stem"))

    # Smooth with two clean pseudo-counts so that rare words don't appear toxic by chance.
    toxic_share = toxic_count / (toxic_count + clean_count + 2)
    stem_shares = (
        word_stems.groupBy("stem")
        .agg(*_sum_label_counts())
        .select("stem", toxic_share.alias("stem_share"))
    )
    return (
        join_lookup(
            word_stems.filter(toxic_count > 2 * clean_count), stem_shares, ["stem"]
        )
        .groupBy("word")
        .agg(F.max(F.greatest(toxic_share, "stem_share")).alias("evidence"))
    )


def _count_attributed_words(
    labelled: DataFrame, candidates: DataFrame, max_words: int
) -> dict[str, int]:
    """Attribute each toxic text to its top candidate words and return text counts per word."""

    def explode_words(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "text"):
            words, word_idx, text_idx = _uses(chunk["text"])
            yield pa.record_batch(
                {
                    "text_id": chunk["text_id"].take(text_idx),
                    "word": words.take(word_idx),
                }
            )

    toxic_texts = labelled.filter("toxic").select(
        F.xxhash64("text").alias("text_id"), "text"
    )
    rank_window = Window.partitionBy("text_id").orderBy(F.desc("evidence"))
    word_votes = (
        join_lookup(
            toxic_texts.mapInArrow(explode_words, "text_id long, word string"),
            candidates,
            ["word"],
        )
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") <= NUM_TOP_WORDS)
        .groupBy("word")
        .agg(F.count("*").alias("votes"))
    )
    return dict(
        word_votes.orderBy(F.desc("votes"), "word")
        .select("word", "votes")
        .take(max_words)
    )


def _refit(
    svm: KernelMachine,
    positives: dict[str, int],
    negatives: dict[str, int],
    max_landmarks: int,
    cost: float,
) -> KernelMachine:
    """Refit ``svm``, using the positives and its highest-scoring negatives as landmarks."""
    margins = WordScorer(svm)(pa.array(negatives, pa.string()))
    ranked_negatives = [
        word for _, word in sorted(zip(-margins, negatives), key=lambda pair: pair[0])
    ]
    landmarks = [*positives, *ranked_negatives][:max_landmarks]
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    costs = cost * np.log2(1 + np.array([*positives.values(), *negatives.values()]))
    return KernelMachine.fit(
        svm.kernel, landmarks, [*positives, *negatives], labels, costs
    )


def _mine_hard_negatives(
    clean_vocab: DataFrame, svm: KernelMachine, max_words: int
) -> dict[str, int]:
    """Return the clean words with the highest margins above ``_CLEAN_MARGIN``."""

    def make_score_fn():
        scorer = WordScorer(svm)
        return lambda words: pa.array(scorer(words))

    words = clean_vocab.select(F.col("word").alias("text"), "clean")
    scored = words.withColumn(
        "margin", map_text_chunks(make_score_fn, "double", _CHUNK_BYTES)
    )
    hard_negatives = scored.filter(F.col("margin") > _CLEAN_MARGIN).orderBy(
        F.desc("margin"), "text"
    )
    return dict(hard_negatives.select("text", "clean").take(max_words))


def _compute_top_margins(scorer: WordScorer, texts: pa.Array) -> np.ndarray:
    """Return how far each text's top word margins exceed ``_CLEAN_MARGIN``."""
    words, word_idx, text_idx = _tokenize(texts)
    excess = (scorer(words) - _CLEAN_MARGIN)[word_idx]
    text_idx = text_idx[excess > 0]
    excess = excess[excess > 0]
    excess = excess[np.lexsort((-excess, text_idx))]
    text_idx, rank = expand_lengths(np.bincount(text_idx))
    top_margins = np.zeros((len(texts), NUM_TOP_WORDS))
    is_top = rank < NUM_TOP_WORDS
    top_margins[text_idx[is_top], rank[is_top]] = excess[is_top]
    return top_margins


def _fit_calibrator(
    labelled: DataFrame, svm: KernelMachine, max_texts: int
) -> LinearModel:
    def make_margins_fn():
        scorer = WordScorer(svm)
        return lambda texts: pa.array(_compute_top_margins(scorer, texts).tolist())

    top_margins = map_text_chunks(make_margins_fn, "array<double>", _CHUNK_BYTES).alias(
        "worst"
    )
    scored = materialize(
        labelled.select(F.xxhash64("text").alias("text_id"), "toxic", top_margins)
    )
    _, labels, margins = zip(
        *bounded_sample(scored, F.col("text_id"), max_texts).collect()
    )
    return fit_logistic(
        np.array(margins), np.array(labels, float), penalty=1 + len(labels) / 1000
    )
