"""Detect credentials using regex patterns and formats inferred from known credentials.

Patterns need identifying context, such as ``token = ...``. Their matches serve as labelled examples
from which one probabilistic automaton per kind is inferred. Every other sufficiently long token is
then scored by the log odds of a credential format versus ordinary text, which also detects
credentials that appear without context.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.automata import SYMBOLS, Automaton, infer_automaton
from eventpulse.llm.batches import Batches, iter_chunks, merge_spans, split_around_spans
from eventpulse.llm.corpus import bounded_sample, map_text_chunks, sanitized_text
from eventpulse.session import materialize

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each kind to (regex, capture group of the credential value, minimum value length).
PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f][0-9a-f]{31,}"), 0, 32),
}
# Default minimum length for a token to be scored. Lowered if a known credential is shorter.
_LONG_TOKEN_CHARS = 16
_TOKEN_PATTERN = r"\A[A-Za-z0-9+/_.=-]+\z"

_SPANS_TYPE = "array<struct<kind:string,start:long,end:long,log_odds:double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "log_odds": pa.float64(),
        }
    )
)
_EXAMPLE_SCHEMA = pa.schema(
    {"secret": pa.bool_(), "kind": pa.string(), "value": pa.string()}
)


class Span(NamedTuple):
    """A match, in code point offsets. The credential value runs from ``value_start`` to ``end``."""

    kind: str
    start: int
    end: int
    log_odds: float | None
    value_start: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each pattern, ordered by start, then kind."""
    has_assignment = ":" in text or "=" in text
    spans = [
        Span(kind, *match.span(), None, match.start(group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        if has_assignment or kind != "assign"
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span.start)


def _iter_candidate_tokens(
    text: str, pattern_spans: list[Span], min_chars: int
) -> Iterator[re.Match]:
    """Yield tokens of at least ``min_chars``, excluding padding, that overlap no pattern match."""
    token_pattern = re.compile(
        rf"(?<![\w+/-])[\w+/-][\w+/.-]{{{min_chars - 1},}}(?<!\.)=*", re.ASCII
    )
    excluded_spans = merge_spans((span.start, span.end) for span in pattern_spans)
    for match in token_pattern.finditer(text):
        idx = bisect_left(excluded_spans, (match.end(),))
        if not idx or excluded_spans[idx - 1][1] <= match.start():
            yield match


@dataclass(frozen=True)
class SecretFormats:
    """Automata for each kind of credential, and for ordinary tokens of ``min_chars`` or more."""

    credentials: dict[str, Automaton]
    ordinary: list[Automaton]
    min_log_odds: float
    min_chars: int = _LONG_TOKEN_CHARS

    def spans(self, text: str) -> list[Span]:
        """Return pattern matches, plus tokens in a learned format labelled ``like_<kind>``."""
        pattern_spans = find_pattern_spans(text)
        learned_spans = []
        for match in (
            _iter_candidate_tokens(text, pattern_spans, self.min_chars)
            if self.credentials
            else ()
        ):
            log_likelihood, kind = _find_best_format(self.credentials, match[0])
            # The format must fit the token better than a baseline of uniformly random characters.
            if log_likelihood > (
                uniform_score := -math.log(len(SYMBOLS)) * (len(match[0]) + 1)
            ):
                ordinary_score = max(
                    (model.log_likelihood(match[0]) for model in self.ordinary),
                    default=uniform_score,
                )
                if (log_odds := log_likelihood - ordinary_score) >= self.min_log_odds:
                    learned_spans.append(
                        Span(f"like_{kind}", *match.span(), log_odds, match.start())
                    )
        return sorted(pattern_spans + learned_spans, key=lambda span: span.start)


def _find_best_format(formats: dict[str, Automaton], token: str) -> tuple[float, str]:
    scored = (
        (automaton.log_likelihood(token), kind) for kind, automaton in formats.items()
    )
    return max(scored, default=(-math.inf, ""))


def learn_secret_formats(
    docs: DataFrame,
    known: DataFrame | None = None,
    max_examples: int = 2000,
    min_log_odds: float = 12.0,
) -> SecretFormats:
    """Infer formats from pattern matches in ``text`` and from ``known`` (``kind, value``).

    Each automaton is fitted on at most ``max_examples`` distinct strings of its kind, of any
    length. Rows of ``known`` with nulls or characters outside the credential alphabet are ignored.
    If there are no examples, detection falls back to the patterns alone.
    """

    def build_examples(min_chars: int) -> DataFrame:
        return docs.select(sanitized_text()).mapInArrow(
            partial(_extract_examples, min_chars=min_chars),
            "secret boolean, kind string, value string",
        )

    examples = build_examples(_LONG_TOKEN_CHARS)
    if known is not None:
        valid_known = known.filter(
            F.col("kind").isNotNull() & F.col("value").rlike(_TOKEN_PATTERN)
        )
        examples = examples.unionByName(
            valid_known.select(F.lit(True).alias("secret"), "kind", "value")
        )
    examples = materialize(examples.distinct())

    trimmed_length = F.greatest(F.length(F.btrim("value", F.lit(".="))), F.lit(1))
    min_secret_length = examples.filter("secret").agg(F.min(trimmed_length)).first()[0]
    min_chars = min(min_secret_length or _LONG_TOKEN_CHARS, _LONG_TOKEN_CHARS)
    if min_chars < _LONG_TOKEN_CHARS:
        # Model short tokens separately so they don't displace long tokens in the sample.
        short_tokens = build_examples(min_chars).filter(
            ~F.col("secret") & (trimmed_length < _LONG_TOKEN_CHARS)
        )
        short_tokens = short_tokens.withColumn(
            "kind", F.concat(F.lit("short_"), "kind")
        )
        examples = examples.unionByName(materialize(short_tokens.distinct()))

    def sample_by_kind(secret: bool) -> Iterator[tuple[str, list[str]]]:
        rows = examples.filter(F.col("secret") == secret)
        for (kind,) in sorted(rows.select("kind").distinct().collect()):
            sample = bounded_sample(
                rows.filter(F.col("kind") == kind), F.col("value"), max_examples
            )
            yield kind, [row.value for row in sample.collect()]

    credentials = {
        kind: infer_automaton(values) for kind, values in sample_by_kind(secret=True)
    }
    ordinary = [
        infer_automaton(_exclude_credentials(values, credentials))
        for _, values in sample_by_kind(False)
    ]
    return SecretFormats(credentials, ordinary, min_log_odds, min_chars)


def _extract_examples(batches: Batches, min_chars: int) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        rows = set()
        for text in chunk["text"].to_pylist():
            pattern_spans = find_pattern_spans(text)
            rows.update(
                (True, span.kind, text[span.value_start : span.end])
                for span in pattern_spans
            )
            for match in _iter_candidate_tokens(text, pattern_spans, min_chars):
                has_letters = match[0].lower() != match[0].upper()
                rows.add((False, "word" if has_letters else "number", match[0]))
        if rows:
            yield pa.record_batch(list(zip(*rows)), _EXAMPLE_SCHEMA)


def _exclude_credentials(
    tokens: list[str], credentials: dict[str, Automaton]
) -> list[str]:
    """Filter out likely credentials so that their format isn't learned as ordinary text."""
    baseline = infer_automaton(tokens, min_visits=len(tokens) + 1)
    return [
        t
        for t in tokens
        if baseline.log_likelihood(t) >= _find_best_format(credentials, t)[0]
    ]


def find_secrets(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` (``kind, start, end, log_odds``) of each row.

    Offsets are in code points, and ``end`` is exclusive. Pattern matches have null ``log_odds``,
    and those of different kinds may overlap. A null text has no spans.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans = [
            [span[:4] for span in formats.spans(text)] for text in texts.to_pylist()
        ]
        return pa.array(spans, _SPANS_ARROW_TYPE)

    return docs.select(
        "doc_id", map_text_chunks(lambda: scan, _SPANS_TYPE).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, formats: SecretFormats, mask: str = "[SECRET]"
) -> DataFrame:
    """Return all rows and columns of ``docs``, with each credential in ``text`` masked.

    In assignments, the key is preserved and only the value is masked. Null texts remain null.
    """

    def redact(texts: pa.Array) -> pa.Array:
        masked = []
        for text in texts.to_pylist():
            value_spans = merge_spans(
                (span.value_start, span.end) for span in formats.spans(text)
            )
            masked.append(mask.join(split_around_spans(text, value_spans)))
        return pa.array(masked, pa.string())

    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), map_text_chunks(lambda: redact, "string"))
    )
