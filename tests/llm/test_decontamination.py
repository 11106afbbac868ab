import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventpulse.llm import decontamination
from eventpulse.llm.decontamination import (
    BenchmarkMatcher,
    drop_contaminated,
    find_contamination,
)
from eventpulse.llm.queries import benchmark_leaks
from eventpulse.session import materialize
from tests.llm.support import by_id, corpus, make_edge_case_rows, generate_text, table
from tests.support import rows


def substring_distance(pattern: str, text: str) -> int:
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.minimum(row + 1, np.append(row[0] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.3])
def test_matcher_agrees_with_reference_edit_distance(error_rate):
    rng = random.Random(error_rate)

    def random_string(length):
        return "".join(rng.choices("abcá𝒳", k=length))

    def apply_random_edits(text):
        for _ in range(rng.randint(0, int(2 * error_rate * len(text)) + 1)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + random_string(rng.randint(0, 1))
                + text[pos + rng.randint(0, 1) :]
            )
        return (
            random_string(rng.choice([0, 30]))
            + text
            + random_string(rng.choice([0, 30]))
        )

    items = list(enumerate(map(random_string, [20, 63, 64, 65, 130, 210])))
    texts = [apply_random_edits(item) for _, item in items for _ in range(12)]
    result = BenchmarkMatcher(items, error_rate, min_chars=20)(
        pa.array(texts)
    ).to_pylist()
    for text, matches in zip(texts, result):
        distances = [
            (i, substring_distance(item, text), len(item)) for i, item in items
        ]
        expected = [
            (i, edits)
            for i, edits, size in distances
            if edits <= int(error_rate * size)
        ]
        assert sorted(tuple(match.values()) for match in matches) == expected
    assert any(result)


def test_memory_stays_low_when_all_items_and_documents_share_a_phrase():
    def make_question(seed):
        return f"which is it? {generate_text(seed, 40)}"[:99] + "?"

    matcher = BenchmarkMatcher(
        [(n, make_question(n)) for n in range(1000)], error_rate=0.1, min_chars=20
    )
    texts = pa.array(map(make_question, range(998, 1998)))
    tracemalloc.start()
    result = matcher(texts).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result == [[{"item_id": n, "distance": 0}] for n in (998, 999)] + [[]] * 998
    assert peak_bytes < 10_000_000


def test_matching_ignores_case_and_whitespace_in_every_block(spark):
    items = [(n, generate_text(100 + n, 30)) for n in range(4)]
    benchmark = table(
        spark, [*items, items[0], (7, None), (8, ""), (9, "x")], "item_id"
    )
    leaks = [(10 + n, "Quiz: " + text.upper().replace(" ", " \n")) for n, text in items]
    partial_items = [(20, items[0][1][:90]), (21, items[0][1][90:])]
    docs = table(spark, [*make_edge_case_rows(), *leaks, *partial_items])
    contaminated = by_id(
        find_contamination(docs, benchmark, block_chars=300).filter("contaminated")
    )
    assert {i: row["matches"] for i, row in contaminated.items()} == {
        10 + n: [{"item_id": n, "distance": 0}] for n in range(4)
    }
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert rows(decontaminated) == rows(
        table(spark, [*make_edge_case_rows(), *partial_items])
    )


def test_multi_block_benchmark_materializes_matches_not_corpus(spark, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [(n, generate_text(100 + n, 30)) for n in range(6)]
    clean_rows = [(n, generate_text(n, 20)) for n in range(50)] + make_edge_case_rows()
    leaked_text = " ".join(text for _, text in items)
    docs = table(
        spark, [*clean_rows, (0, leaked_text), (None, leaked_text), (60, leaked_text)]
    )
    decontaminated = drop_contaminated(
        docs, table(spark, items, "item_id"), block_chars=400
    )
    assert rows(decontaminated) == rows(table(spark, clean_rows))
    assert len(materialized) > 2 and max(df.count() for df in materialized) <= len(
        items
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_benchmark = table(spark, [], "item_id")
    assert drop_contaminated(
        table(spark, make_edge_case_rows()), empty_benchmark
    ).count() == len(make_edge_case_rows())
    assert find_contamination(corpus(spark, []), empty_benchmark).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, sample):
    items = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    expected_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    assert (
        by_id(benchmark_leaks(spark, sample).filter("contaminated")).keys()
        == expected_ids
        != set()
    )
