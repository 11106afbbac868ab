import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventpulse.llm import exact_repeats
from eventpulse.llm.exact_repeats import remove_exact_repeats
from eventpulse.llm.queries import repeated_bytes
from eventpulse.llm.run_index import RunIndex, concatenate_texts
from tests.llm.support import (
    by_id,
    corpus,
    make_edge_case_rows,
    generate_text,
    replace_words,
    table,
)
from tests.support import rows


def brute_force_repeats(texts: list[str], length: int) -> list[tuple[list, bytes]]:
    encoded_docs = [text.encode() for text in texts]
    ngram_counts = Counter(
        doc[i : i + length]
        for doc in encoded_docs
        for i in range(len(doc) - length + 1)
    )
    results = []
    for doc in encoded_docs:
        mask = bytearray(len(doc))
        for i in range(len(doc) - length + 1):
            if ngram_counts[doc[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        results.append(
            (spans, bytes(byte for byte, is_repeat in zip(doc, mask) if not is_repeat))
        )
    return results


@settings(deadline=None)
@given(st.lists(st.text("ab\0", max_size=20).map(str.encode), min_size=1, max_size=4))
def test_matching_statistics_match_brute_force(texts):
    text, _ = concatenate_texts(texts)
    suffixes = [text[i:].tolist() for i in range(len(text))]
    expected = [
        max([0, *(len(commonprefix([a, b])) for b in suffixes if b != a)])
        for a in suffixes
    ]
    assert RunIndex.build(text).matching_statistics(text).tolist() == expected


def test_duplicate_texts_add_few_index_runs():
    single_index, duplicated_index = (
        RunIndex.build(concatenate_texts([generate_text(0, 300).encode()] * n)[0])
        for n in (1, 50)
    )
    assert len(duplicated_index.symbols) < len(single_index.symbols) + 100


@pytest.mark.parametrize("length, shard_occurrences", [(13, 256), (21, 2)])
def test_repetitive_texts_match_brute_force(spark, length, shard_occurrences):
    rng = random.Random(length)
    shared_text = generate_text(0, 12)
    texts = ["".join(rng.choices("aé", k=rng.randrange(90))) for _ in range(60)]
    texts += [
        generate_text(seed, 9) + shared_text + generate_text(-seed, 4)
        for seed in range(1, 40)
    ]
    texts += [
        "c" * length,
        "d" * (length + 1),
        "efg" * 3000,
        generate_text(77, 2000),
        generate_text(77, 1500),
    ]
    texts += [shared_text[:length], shared_text[: length - 1]]
    result = by_id(
        remove_exact_repeats(corpus(spark, texts), length, shard_occurrences)
    )
    actual = [(result[i]["spans"], result[i]["kept"]) for i in sorted(result)]
    assert actual == brute_force_repeats(texts, length)


def test_each_occurrence_of_a_frequent_piece_is_marked_once(spark, monkeypatch):
    original_locate, calls = exact_repeats._locate, []

    def locate_spy(marks, pieces):
        calls.append((marks, pieces))
        return original_locate(marks, pieces)

    monkeypatch.setattr(exact_repeats, "_locate", locate_spy)
    texts = [replace_words(generate_text(0, 120), 200, first=n) for n in range(120)]
    result = by_id(remove_exact_repeats(corpus(spark, texts), shard_occurrences=2))
    assert [
        (result[i]["spans"], result[i]["kept"]) for i in sorted(result)
    ] == brute_force_repeats(texts, 200)
    marks, frequent_pieces = calls[-1]
    assert (
        0 < original_locate(marks, frequent_pieces).count() <= frequent_pieces.count()
    )
    assert marks.count() == marks.select("piece").distinct().count()


def test_sample_documents_match_brute_force(spark, small_sample):
    docs = pq.read_table(f"{small_sample}/documents.parquet").to_pydict()
    texts, expected = docs["text"], []
    for doc_id, text, (spans, deduplicated) in zip(
        docs["doc_id"], texts, brute_force_repeats(texts, 200)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append((doc_id, size, size - len(deduplicated), len(spans), digest))
    assert rows(repeated_bytes(spark, small_sample)) == sorted(expected)


def test_handles_edge_case_rows_and_empty_corpus(spark):
    result = by_id(remove_exact_repeats(table(spark, make_edge_case_rows())))
    expected = {
        i: (text or "").encode() for i, text in make_edge_case_rows() if i is not None
    } | {5: b""}
    assert {i: row["kept"] for i, row in result.items()} == expected
    assert remove_exact_repeats(corpus(spark, [])).isEmpty()
