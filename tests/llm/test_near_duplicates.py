import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from eventpulse.llm import near_duplicates
from eventpulse.llm.components import EDGE_SCHEMA, connected_components
from eventpulse.llm.darts import compute_dart_signatures
from eventpulse.llm.hashing import mix64
from eventpulse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from eventpulse.session import scoped_conf, scratch_scope, get_shared_folder
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    generate_text,
    replace_words,
    table,
)
from tests.support import rows


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int]]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)))
        for w in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(labels, 2):
        if (
            5 * (shingles[a] & shingles[b]).total()
            >= 4 * (shingles[a] | shingles[b]).total()
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


@pytest.mark.parametrize("elements", [2, 40, 5000])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(elements):
    weights_a, weights_b = np.random.default_rng(elements).exponential(
        1.5, (2, elements)
    )
    ids = np.tile(mix64(np.arange(elements)), 2)
    offsets = np.arange(3) * elements
    sig_a, sig_b = compute_dart_signatures(
        ids, np.concatenate([weights_a, weights_b]), offsets, 4096
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (sig_a == sig_b).mean() == pytest.approx(similarity, abs=0.03)
    assert (
        compute_dart_signatures(ids[:elements], weights_a, offsets[:2], 4096)[0]
        == sig_a
    ).all()


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 400)), (7, 7)]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA).repartition(4)
    with scoped_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots = dict(rows(connected_components(edges_df)))
    assert roots == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_clusters_match_brute_force_near_threshold_with_small_tiles(spark):
    rng = random.Random(2)
    base_text = generate_text(0, 104)
    texts = [
        replace_words(
            replace_words(base_text, 200, rng.randrange(104)), 200, rng.randrange(104)
        )
        for _ in range(60)
    ]
    texts += [generate_text(seed, 30) for seed in range(10, 30)] + [
        generate_text(10, 30).upper()
    ] * 40
    texts += [
        generate_text(5, 44),
        generate_text(5, 54),
        generate_text(6, 44),
        generate_text(6, 55),
        "la " * 50,
        "la " * 55,
        "la " * 99,
    ]
    texts += [
        f"{generate_text(7, 40)} {generate_text(seed, seed % 14)}"
        for seed in range(100, 160)
    ]
    expected = brute_force_clusters(texts)
    assert 5 < len({label for _, label in expected[:60]}) < 55
    clusters = cluster_near_duplicates(corpus(spark, texts), tile_documents=8)
    assert rows(clusters, "doc_id", "class_id") == expected


def test_texts_without_candidates_are_filtered_before_shuffle(
    spark, monkeypatch, plan_of
):
    original_shingle_sets = near_duplicates._shingle_sets
    plans = []

    def shingle_sets_spy(texts, shingle_words):
        plans.append(plan_of(texts))
        return original_shingle_sets(texts, shingle_words)

    monkeypatch.setattr(near_duplicates, "_shingle_sets", shingle_sets_spy)
    texts = [generate_text(0, 100), generate_text(1, 100), generate_text(0, 101)]
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clusters = cluster_near_duplicates(corpus(spark, texts))
        assert rows(clusters, "doc_id", "class_id") == [(0, 0), (1, 1), (2, 0)]
    assert "BroadcastHashJoin LeftSemi" in plans[0]


@pytest.mark.parametrize("step", ["_leader_links", "_without_loners", "_tile_links"])
def test_step_shuffles_only_shingles_of_its_bucket_members(spark, shuffled_rows, step):
    texts = corpus(spark, [generate_text(seed, 20) for seed in range(500)]).select(
        "doc_id", "text"
    )
    shingles = near_duplicates._materialize_shingles(texts, 5)
    members = spark.range(4).selectExpr(
        "7L AS bucket", "id AS node", "16L AS weight", "0L AS leader", "id AS class_id"
    )
    if step == "_tile_links":
        members = near_duplicates._plan_comparison_tiles(members, 8)
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            max(shuffled_rows(getattr(near_duplicates, step)(members, shingles, 0.8)))
            < 100
        )


def test_join_on_node_does_not_shuffle_shingles(spark, monkeypatch, plan_of):
    plans = []

    def connected_components_spy(edges):
        plans.append(plan_of(edges))
        return connected_components(edges)

    monkeypatch.setattr(
        near_duplicates, "connected_components", connected_components_spy
    )
    texts = [f"{generate_text(0, 100)} end{n}" for n in range(90)] + [
        generate_text(1, 100),
        generate_text(1, 101),
    ]
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clusters = cluster_near_duplicates(corpus(spark, texts))
        assert rows(clusters, "doc_id", "class_id") == brute_force_clusters(texts)
    shuffles = re.findall(
        r"Input(.*)\nArguments: hashpartitioning\(node", "".join(plans)
    )
    assert shuffles and not any(" shingles#" in columns for columns in shuffles)


def test_materialized_shingles_leave_no_table_and_are_deleted_on_scope_exit(spark):
    def list_scratch_dirs():
        return set(
            Path(get_shared_folder(spark).removeprefix("file:")).glob(
                "eventpulse/step-*"
            )
        )

    dirs_before = list_scratch_dirs()
    tables_before = spark.catalog.listTables()
    with scratch_scope():
        texts = corpus(spark, ["one", "two"]).select("doc_id", "text")
        assert rows(near_duplicates._materialize_shingles(texts, 5), "node") == [
            (0,),
            (1,),
        ]
        assert spark.catalog.listTables() == tables_before
        assert list_scratch_dirs() > dirs_before
    assert list_scratch_dirs() == dirs_before


def test_singleton_bucket_members_are_not_reshuffled(spark, shuffled_rows):
    buckets_by_doc = {
        0: [-1, -2],
        1: [-1, -2],
        2: [-1, -3],
        3: [-1, -2],
        4: [-4, -5],
        5: [-4, -5],
    }
    sketches = spark.createDataFrame(
        [(n, 10 + n, buckets_by_doc.get(n, [2 * n, 2 * n + 1])) for n in range(500)],
        "doc_id long, weight long, buckets array<long>",
    )
    duplicate_ids = spark.createDataFrame([(3,), (5,)], "doc_id long")
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        members = near_duplicates._find_shared_buckets(sketches, duplicate_ids)
        assert sum(shuffled_rows(members)) < 600
    assert rows(members, "bucket", "node", "weight", "leader", "size") == [
        (-2, 0, 10, 0, 2),
        (-2, 1, 11, 0, 2),
        (-1, 0, 10, 0, 3),
        (-1, 1, 11, 0, 3),
        (-1, 2, 12, 0, 3),
    ]


def test_clusters_with_edge_case_rows_stay_exact_when_bloom_filters_saturate(
    spark, monkeypatch
):
    monkeypatch.setattr("eventpulse.llm.corpus._FILTER_WORDS", 1)
    texts = [
        generate_text(seed, num_words)
        for seed in range(30)
        for num_words in (80, 80, 81, 82)[: 1 + seed % 4]
    ]
    edge_case_rows = [(-1, None), (-2, ""), (None, texts[0]), (2, texts[2]), (3, None)]
    clusters = cluster_near_duplicates(
        table(spark, [*enumerate(texts), *edge_case_rows]), tile_documents=2
    )
    assert rows(clusters, "doc_id", "class_id") == [
        (-2, -2),
        (-1, -2),
        *brute_force_clusters(texts),
    ]
    assert cluster_near_duplicates(corpus(spark, [])).isEmpty()


def test_deduplicating_edge_case_rows_keeps_one_full_row_per_cluster(spark):
    docs = table(spark, make_edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id") == [(-(2**63),), (1,), (4,), (5,), (2**63 - 1,)]
