"""Tests for secret detection and redaction. All credentials are randomly generated test data."""

import hashlib
import math
import random
import re
import string

import pytest

from eventpulse.llm.automata import infer_automaton
from eventpulse.llm.queries import document_secrets
from eventpulse.llm.secret_scan import (
    find_secrets,
    learn_secret_formats,
    redact_secrets,
)
from tests.llm.support import by_id, corpus, make_edge_case_rows, generate_text, table
from tests.support import sort_null_safe, rows

HEX = string.hexdigits[:16]
UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def random_strings(
    alphabet: str, length: int, count: int, prefix: str = ""
) -> list[str]:
    rng = random.Random(length * count)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def find_reference_matches(text: str) -> list[tuple]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_preserves_fixed_prefix_and_generalizes_random_suffix():
    automaton = infer_automaton(random_strings(HEX, 30, 500, prefix="key_"))
    assert 5 <= len(automaton.moves) <= 10
    for transitions in automaton.moves:
        assert sum(
            math.exp(log_prob) for _, log_prob in transitions.values()
        ) == pytest.approx(1)
    for suffix in random_strings(HEX, 30, 20):
        valid_score, invalid_score = (
            automaton.log_likelihood(prefix + suffix) for prefix in ("key_", "yek_")
        )
        assert valid_score > invalid_score + 10


def test_pattern_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        "Token",
        "api_KEY",
        "ſecret",
        "=",
        " : ",
        "'",
        "AKIA",
        "A1" * 6,
        "0f" * 8,
        "𝒳",
        "\n",
        "x",
    ]
    rng = random.Random(0)
    input_rows = [
        (n + 10, "".join(rng.choices(fragments, k=60))) for n in range(300)
    ] + make_edge_case_rows()
    table(spark, input_rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in input_rows:
        spans = find_reference_matches(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert rows(document_secrets(spark, str(tmp_path)).drop("spans")) == sort_null_safe(
        expected
    )


def test_detects_and_redacts_standalone_credentials_in_learned_formats(spark):
    numbers = enumerate(random_strings(string.digits, 16, 200))
    benign = [
        f"{generate_text(n, 8).replace(' ', '')} {number}" for n, number in numbers
    ]
    assignments = random_strings(HEX, 24, 100, prefix="password=")
    standalone = [
        f"try {token}, please"
        for token in random_strings(HEX, 26, 10)
        + random_strings(UPPER_ALPHANUMERIC, 20, 10, "demo_")
    ]
    docs = corpus(spark, [*standalone, *assignments, *benign, None])
    examples = [
        ("demo", value)
        for value in (
            *random_strings(UPPER_ALPHANUMERIC, 20, 100, "demo_"),
            None,
            "not a token",
        )
    ]
    formats = learn_secret_formats(
        docs, spark.createDataFrame(examples, "kind string, value string")
    )

    detections = by_id(find_secrets(docs, formats))
    kinds = [span["kind"] for n in range(20) for span in detections[n]["spans"]]
    assert kinds == ["like_assign"] * 10 + ["like_demo"] * 10
    redacted = redact_secrets(docs, formats)
    assert redacted.columns == docs.columns
    expected = (
        ["try [SECRET], please"] * 20 + ["password=[SECRET]"] * 100 + benign + [None]
    )
    assert rows(redacted, "doc_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize("length", [8, 300])
def test_redacts_short_and_long_standalone_credentials(spark, length):
    # Synthetic credentials: a fixed prefix followed by random uppercase letters and digits.
    assignments = random_strings(
        UPPER_ALPHANUMERIC, length - 3, 100, prefix="password=PW_"
    )
    standalone = [
        f"try {token}."
        for token in random_strings(UPPER_ALPHANUMERIC, length - 3, 10, "PW_")
    ]
    benign = [
        f"{generate_text(n, 40)} {generate_text(n, 8).replace(' ', '')}"
        for n in range(200)
    ]
    docs = corpus(spark, [*standalone, *assignments, *benign])
    redacted = redact_secrets(docs, learn_secret_formats(docs))
    expected = ["try [SECRET]."] * 10 + ["password=[SECRET]"] * 100 + benign
    assert rows(redacted, "doc_id", "text") == list(enumerate(expected))
