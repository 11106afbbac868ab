import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventpulse.llm import chaining, passages
from eventpulse.llm.chaining import (
    Alignment,
    PassageRules,
    align_chain,
    score_chains,
    find_collinear_chains,
    edit_distance,
    find_new_alignments,
    seed_matches,
)
from eventpulse.llm.passages import remove_shared_passages
from eventpulse.llm.shared_runs import find_shared_runs
from tests.llm.support import (
    by_id,
    corpus,
    make_edge_case_rows,
    generate_text,
    replace_words,
    table,
)


@settings(deadline=None)
@given(st.sets(st.tuples(st.integers(0, 40), st.integers(0, 40))).map(sorted))
def test_tree_based_chaining_matches_brute_force(anchors):
    expected = []
    for a, b in anchors:
        predecessors = zip(anchors, expected)
        scores = [
            score - 0.25 * (a - c + b - d)
            for (c, d), score in predecessors
            if c < a and d < b
        ]
        expected.append(6 + max([0, *scores]))
    assert score_chains([[anchor] for anchor in anchors], 6, 0.25)[0] == pytest.approx(
        expected
    )

    chains = list(find_collinear_chains(anchors, 6, max_gap=15, gap_cost=0.25))
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    steps = [
        (c - a, d - b) for chain in chains for (a, b), (c, d) in zip(chain, chain[1:])
    ]
    assert all(0 < min(step) and max(step) <= 15 for step in steps)


def test_alignment_spans_edits_and_stops_where_texts_diverge():
    source = list(range(100))
    words = [
        -1,
        -2,
        *source[10:30],
        -3,
        *source[30:50],
        *source[52:70],
        -4,
        *source[71:90],
        -5,
    ]
    assert list(align_chain(words, source, [(25, 32)], 50, 0.8)) == [
        Alignment(2, 81, 10, 90, 4)
    ]
    assert list(align_chain(words, source, [(25, 32)], 20, 1.0)) == [
        Alignment(23, 43, 30, 50, 0)
    ]


@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_edit_distance_matches_full_dp_table(words, source):
    row = list(range(len(source) + 1))
    for word in words:
        prev_row, row = row, [row[0] + 1]
        for n, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[n] + (word != source_word), prev_row[n + 1] + 1, row[n] + 1
                )
            )
    assert edit_distance(words, source) == row[-1]


def test_anchors_long_match_starting_inside_shorter_match():
    source = [n % 10 for n in range(54)]
    assert {(4, 0), (53, 49)} <= set(seed_matches([6, 7, 8, 9, *source], source, 5, 50))


def test_chain_with_too_many_edits_is_trimmed_to_similar_segment():
    source = list(range(160))
    words = [*source[:45], *[-1] * 10, *source[45:90], *[-2] * 50, *source[140:]]
    chain = [(0, 0), (55, 45), (150, 140)]
    assert list(align_chain(words, source, chain, 50, 0.8)) == [
        Alignment(0, 100, 0, 90, 10)
    ]


def test_passage_spans_inserted_deleted_or_replaced_sentence(spark):
    texts = []
    for n, (num_deleted, num_inserted) in enumerate(
        [(0, 10), (10, 0), (20, 20), (0, 30)]
    ):
        words = generate_text(n, 90 + num_deleted).split()
        edited = [
            *words[:45],
            *(f"new{n}x{k}" for k in range(num_inserted)),
            *words[-45:],
        ]
        texts += [" ".join(words), " ".join(edited)]
    actual = by_id(remove_shared_passages(corpus(spark, texts)))
    assert [actual[n]["removed_words"] for n in range(8)] == [
        0,
        100,
        0,
        90,
        0,
        110,
        0,
        0,
    ]
    assert [tuple(p.values()) for p in actual[1]["passages"]] == [
        (0, 100, 0, 0, 90, 10)
    ]


def test_removes_later_exact_and_fuzzy_duplicate_passages(spark):
    passage = generate_text(0, 120)
    words = passage.split()
    variants = [
        passage,
        passage.upper(),
        replace_words(passage, 20, first=10),
        " ".join([*words[:40], "an", "insertion", *words[40:80], *words[83:]]),
        " ".join(words[30:80]),
        " ".join(words[30:79]),
        *[passage] * 30,
    ]
    contexts = [
        (
            f"{generate_text(n + 1, 300)} before{n}",
            f"after{n} {generate_text(n + 99, 20)}",
        )
        for n in range(36)
    ]
    texts = [
        f"{head} {variant} {tail}" for variant, (head, tail) in zip(variants, contexts)
    ]
    actual = by_id(remove_shared_passages(corpus(spark, texts)))
    assert [actual[n]["removed_words"] for n in range(36)] == [
        0,
        120,
        120,
        119,
        50,
        0,
        *[120] * 30,
    ]
    assert [actual[n]["text"] for n in (0, 2, 5)] == [
        texts[0],
        " ".join(contexts[2]),
        texts[5],
    ]
    assert [tuple(p.values()) for p in actual[2]["passages"]] == [
        (301, 421, 0, 301, 421, 6)
    ]


def test_detects_all_short_passages_with_scattered_edits(spark):
    texts, expected = [], []
    for n, interval in enumerate([6, 7, 8, 10] * 15):
        length = interval * (9 + n % 2) - 1
        texts += [
            generate_text(n, length),
            replace_words(generate_text(n, length), interval, first=interval - 1),
        ]
        expected += [0, length]
    actual = by_id(remove_shared_passages(corpus(spark, texts)))
    assert [actual[n]["removed_words"] for n in range(len(texts))] == expected


def test_keeps_first_occurrence_of_composite_passage_and_tandem_repeat(spark):
    words = generate_text(0, 60).split()
    fragments = [" ".join(words[start : start + 30]) for start in range(0, 31, 10)]
    texts = [
        *fragments,
        " ".join(words),
        " ".join(["first", *words]),
        "ha ho " * 400,
        "ha ho " * 300,
    ]
    actual = by_id(remove_shared_passages(corpus(spark, texts)))
    assert [actual[n]["text"] for n in range(8)] == [*texts[:5], "first ", texts[6], ""]
    assert [tuple(p.values()) for p in actual[5]["passages"]] == [(1, 61, 4, 0, 60, 0)]


def test_edited_composite_passage_matches_source_despite_earlier_seed_matches(spark):
    texts, expected = [], {}
    for seed, decoys in enumerate([0, 20]):
        words = generate_text(seed, 60).split()
        texts += [" ".join(words[start : start + 30]) for start in range(0, 31, 10)]
        # Decoys share the passage's prefix and suffix, but differ too much in the middle to match.
        texts += [
            " ".join([*words[:20], generate_text(n + 9, 20), *words[40:]])
            for n in range(decoys)
        ]
        texts += [" ".join(words), replace_words(" ".join(words), 60, first=30)]
        expected[len(texts) - 1] = [(0, 60, len(texts) - 2, 0, 60, 1)]
    actual = by_id(
        remove_shared_passages(corpus(spark, texts)).filter("removed_words > 0")
    )
    assert {
        n: [tuple(p.values()) for p in row["passages"]] for n, row in actual.items()
    } == expected


def test_shared_header_and_footer_do_not_trigger_all_pairs_alignment(
    spark, monkeypatch
):
    fetch, range_counts = passages._source_blocks, []

    def fetch_spy(texts, ranges):
        range_counts.append(ranges.count())
        return fetch(texts, ranges)

    monkeypatch.setattr(passages, "_source_blocks", fetch_spy)
    bodies = [" ".join(f"page{n}word{k}" for k in range(50)) for n in range(60)]
    # This near-duplicate shares seeds with its source only in the header and footer.
    bodies.append(replace_words(bodies[30], 5, first=2))
    texts = [
        f"{generate_text(0, 8)} a{n} {body} z{n} {generate_text(1, 8)}"
        for n, body in enumerate(bodies)
    ]
    actual = by_id(
        remove_shared_passages(corpus(spark, texts)).filter("removed_words > 0")
    )
    assert list(actual) == [60]
    assert [tuple(p.values()) for p in actual[60]["passages"]] == [
        (0, 68, 30, 0, 68, 12)
    ]
    assert sum(range_counts) < 3 * len(texts)


@pytest.fixture
def aligned_ranges(monkeypatch) -> list[int]:
    """Record the number of ranges whose source blocks are fetched in each pass."""
    fetch, range_counts = passages._source_blocks, []

    def fetch_spy(texts, ranges):
        range_counts.append(ranges.count())
        return fetch(texts, ranges)

    monkeypatch.setattr(passages, "_source_blocks", fetch_spy)
    return range_counts


def test_repeat_covered_by_multiple_passages_is_searched_once(spark, aligned_ranges):
    # The low-quality text is synthetic test data.
    texts = ["ha ho " * 30, *("ha ho " * (100 + n) for n in range(40))]
    actual = by_id(remove_shared_passages(corpus(spark, texts)))
    assert [actual[n]["text"] for n in range(41)] == [texts[0], *[""] * 40]
    assert aligned_ranges == [40]


@pytest.mark.parametrize("decoys", [3, 100])
def test_duplicates_resolve_to_first_occurrence_despite_decoys(
    spark, aligned_ranges, decoys
):
    words = generate_text(0, 60).split()
    texts = [" ".join(words[start : start + 30]) for start in range(0, 31, 10)]
    decoy_bodies = ([f"decoy{n}word{k}" for k in range(20)] for n in range(decoys))
    texts += [" ".join([*words[:20], *body, *words[40:]]) for body in decoy_bodies]
    source_id = len(texts)
    texts += [" ".join([*words, f"copy{n}"]) for n in range(80)]
    actual = by_id(
        remove_shared_passages(corpus(spark, texts)).filter("removed_words > 0")
    )
    expected = {
        n: [(0, 60, source_id, 0, 60, 0)] for n in range(source_id + 1, len(texts))
    }
    assert {
        n: [tuple(p.values()) for p in row["passages"]] for n, row in actual.items()
    } == expected
    assert sum(aligned_ranges) < 4 * len(texts)


def test_long_repeats_after_decoy_do_not_trigger_all_pairs_alignment(
    spark, aligned_ranges
):
    # The low-quality text is synthetic test data.
    texts = [
        f"{'ha ' * 15}{generate_text(0, 20)} {'ha ' * 15}",
        *("ha " * (1100 + n) for n in range(40)),
    ]
    actual = by_id(remove_shared_passages(corpus(spark, texts)))
    assert [actual[n]["text"] for n in range(41)] == [*texts[:2], *[""] * 39]
    assert sum(aligned_ranges) < 4 * len(texts)


_REPEATS = st.lists(
    st.tuples(st.integers(0, 4), st.integers(1, 12)), min_size=1, max_size=12
).map(lambda repeats: [word for word, count in repeats for _ in range(count)])


@settings(deadline=None)
@given(_REPEATS, _REPEATS)
def test_pruning_chains_by_source_preserves_all_alignments(words, source):
    rules = PassageRules(min_words=15, seed_words=3, max_gap=8)
    expected = []
    candidate_mask = chaining._mark_candidate_words(words, source, 15, 0.8)
    for chain in find_collinear_chains(
        seed_matches(words, source, 3, 15), 3, 11, rules.gap_cost
    ):
        if candidate_mask[chain[0][0] : chain[-1][0] + 3].any():
            for alignment in align_chain(words, source, chain, 15, 0.8):
                candidate_mask[alignment.start : alignment.end] = False
                expected.append(alignment)
    assert (
        list(find_new_alignments(words, source, np.zeros(len(words), bool), rules))
        == expected
    )


def test_skips_chaining_when_source_repeats_are_too_short(monkeypatch):
    monkeypatch.setattr(chaining, "seed_matches", lambda *_: pytest.fail("chained"))
    source = [1] * 30 + [2] * 30 + [1] * 30
    assert not list(
        find_new_alignments([1] * 200, source, np.zeros(200, bool), PassageRules())
    )


def test_saturated_filter_false_positives_are_not_modified_or_duplicated(
    spark, monkeypatch
):
    monkeypatch.setattr("eventpulse.llm.corpus._FILTER_WORDS", 1)
    texts = [generate_text(n % 40, 60) for n in range(80)]
    actual = remove_shared_passages(corpus(spark, texts)).select(
        "doc_id", "text", "removed_words"
    )
    expected = [(n, texts[n], 0) for n in range(40)] + [
        (n, "", 60) for n in range(40, 80)
    ]
    assert sorted(actual.collect()) == expected


def test_line_duplicated_across_partitions_yields_one_run_per_document(spark):
    runs = find_shared_runs(
        corpus(spark, [generate_text(0, 60)] * 12).select("doc_id", "text"), 5, 60, 40
    )
    actual = runs.select("doc_id", "start", "end").collect()
    assert sorted(actual) == [(n, 0, 60) for n in range(12)]


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = by_id(remove_shared_passages(table(spark, make_edge_case_rows())))
    expected = {i: text or "" for i, text in make_edge_case_rows() if i is not None}
    assert {i: row["text"] for i, row in actual.items()} == expected
    assert remove_shared_passages(corpus(spark, [])).isEmpty()
