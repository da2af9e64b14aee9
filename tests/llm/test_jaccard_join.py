"""Tests for the Jaccard join against a brute-force reference, plus unit tests for its parts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelftime.llm import jaccard_join, lsh_forest, plans
from shelftime.llm.components import connected_components, local_connected_components
from shelftime.llm.crowds import UNCROWDED
from shelftime.llm.jaccard_join import JaccardJoin
from shelftime.llm.lsh_forest import LshForest, PrefixTries
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)


def extract_shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def find_similar_pairs(rows):
    shingle_sets = sorted((doc_id, extract_shingles(text)) for doc_id, text in rows)
    scored_pairs = (
        (
            left_id,
            right_id,
            (overlap := len(left_set & right_set))
            / (len(left_set) + len(right_set) - overlap),
        )
        for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2)
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right)
        for left, right, *_ in edges
        if component_ids[left] != component_ids[right]
    ]:
        for left, right in unmerged_edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def compute_expected_clusters(rows):
    edges = find_similar_pairs(rows)
    degrees = Counter(node for edge in edges for node in edge[:2])
    cluster_ids = find_connected_components(dict(rows), edges)
    canonical_ids = find_connected_components(
        dict(rows), [edge for edge in edges if edge[2] == 1]
    )
    return [
        (doc_id, cluster_ids[doc_id], degrees[doc_id], canonical_ids[doc_id])
        for doc_id, _ in rows
    ]


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def generate_near_duplicate_rows():
    rng, near_duplicates = random.Random(0), []
    for variant_no in range(150):
        words = split_words(generate_text("crowd", 120))
        for i in rng.sample(range(120), rng.randint(1, 2)):
            words[i] = f"edit{variant_no}"
        near_duplicates.append(" ".join(words))
    texts = [
        *near_duplicates,
        *[near_duplicates[0]] * 150,
        near_duplicates[1].upper().replace(" ", "\n "),
        *(
            make_numbered_words("chain", 10 * step, 10 * step + 100)
            for step in range(30)
        ),
        *(make_numbered_words("edge", 0, n_words) for n_words in (83, 84, 104)),
        *(
            f"{generate_text('shared passage', 60)} {generate_text(n, 4 + n)}"
            for n in range(60)
        ),
        *(
            f"{generate_text('shared passage', 60)} {generate_text(n, 5 + n)}"
            for n in range(15, 60, 5)
        ),
    ]
    return [*zip(rng.sample(range(-500, 500), len(texts)), texts)]


def test_pairs_and_clusters_match_brute_force_when_hot_buckets_span_many_blocks(spark):
    rows = generate_near_duplicate_rows()
    docs_df = create_documents_df(spark, rows)
    expected = compute_expected_clusters(rows)
    join = JaccardJoin(docs_df, block_texts=20)
    assert_same_rows(join.classes().collect(), expected)
    canonical_ids = {canonical_id for *_, canonical_id in expected}
    assert_same_rows(
        join.pairs().collect(),
        [pair for pair in find_similar_pairs(rows) if {*pair[:2]} <= canonical_ids],
    )
    cluster_ids = {cluster_id for _, cluster_id, *_ in expected}
    expected_rows = [row for row in docs_df.collect() if row.doc_id in cluster_ids]
    assert_same_rows(join.keep_one_per_class().collect(), expected_rows)


def test_near_duplicates_and_shared_passages_skip_pairwise_comparison(
    spark, monkeypatch
):
    def record_counts(members_df):
        hot_members_df = members_df.where(members_df.role != UNCROWDED)
        counts.extend([hot_members_df.count(), original_fn(hot_members_df).count()])
        return original_fn(members_df)

    counts = []
    original_fn = jaccard_join._meetings
    words = split_words(generate_text("crowd", 120))
    monkeypatch.setattr(jaccard_join, "_meetings", record_counts)
    rows = [
        (n, " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 :]]))
        for n in range(6000)
    ]
    rows += [
        (n, f"{generate_text('passage', 60)} own{n} {generate_text(n, 16)}")
        for n in range(6000, 9000)
    ]
    actual = sorted(
        JaccardJoin(create_documents_df(spark, rows), block_texts=50)
        .classes()
        .collect()
    )
    assert actual[:6000] == [(n, 0, 5999, n) for n in range(6000)]
    assert actual[6000:] == [(n, n, 0, n) for n in range(6000, 9000)]
    n_hot_members, n_comparisons = counts
    assert n_hot_members > 8900 and n_comparisons == 0


def test_join_handles_edge_case_rows(spark):
    unique_id_rows = [
        *EDGE_CASE_ROWS[:16],
        (50, "ONE"),
        (51, "one two"),
        (52, generate_text("long", 29_000)),
    ]
    join = JaccardJoin(
        create_documents_df(spark, [*unique_id_rows, *EDGE_CASE_ROWS[16:]])
    )
    expected = [
        *compute_expected_clusters(unique_id_rows + EDGE_CASE_ROWS[-2:]),
        *[(100, 100, 1, 100), (101, 101, 0, 101), (None, None, 0, None)] * 2,
    ]
    assert_same_rows(join.classes().collect(), expected)
    assert Counter(row.doc_id for row in join.keep_one_per_class().collect())[100] == 1
    assert JaccardJoin(create_documents_df(spark, [])).classes().collect() == []


def test_lsh_collision_rate_matches_jaccard_similarity():
    forest = LshForest()
    texts = [
        make_numbered_words(f"w{seed}-", 0, n_words)
        for seed in range(3000)
        for n_words in (84, 104)
    ]
    labels = forest.labels(forest.shingles(pa.array(texts)), forest.max_depth)
    prefix_matches = (labels[..., ::2] == labels[..., 1::2]).cumprod(axis=0)
    assert prefix_matches.mean(axis=(1, 2)) == pytest.approx(
        0.8 ** np.arange(1, 9), abs=0.006
    )
    assert prefix_matches[4].sum(axis=0).var() == pytest.approx(
        32 * 0.8**5 * (1 - 0.8**5), rel=0.1
    )


def test_texts_share_trie_node_iff_prefixes_match():
    labels = np.random.default_rng(0).integers(0, 2, (5, 3, 40)).astype(np.uint16)
    for depth in range(1, 6):
        nodes = PrefixTries(labels).nodes(depth)
        same_prefix = (labels[:depth, :, :, None] == labels[:depth, :, None]).all(
            axis=0
        )
        assert ((nodes[:, :, None] == nodes[:, None]) == same_prefix).all()


def test_prefix_depth_decreases_only_while_recall_is_below_target(monkeypatch):
    class RecordingTries(PrefixTries):
        def nodes(self, depth):
            depths.append(depth)
            return super().nodes(depth)

    monkeypatch.setattr(lsh_forest, "PrefixTries", RecordingTries)
    forest = LshForest(target_recall=0.9999)
    for group_size, expected in ((1, [8, 7, 6]), (10, [8, 7]), (40, [8])):
        texts = [
            f"{generate_text(group, 200)} {n}"
            for group in "ab"
            for n in range(group_size)
        ]
        depths, all_indices = [], np.arange(len(texts))
        _, similarities = forest.links(
            forest.shingles(pa.array(texts)), all_indices, all_indices
        )
        assert depths == expected and len(similarities) == group_size * (group_size - 1)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((300, n) for n in range(100, 299)),
        (301, 302),
        (299, 299),
    ]
    component_ids = find_connected_components(range(303), edges)
    assert local_connected_components(303, np.array(edges).T).tolist() == [
        *component_ids.values()
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert_same_rows(
        actual, [pair for pair in component_ids.items() if pair[0] != pair[1]]
    )


@pytest.mark.market
def test_jaccard_job_matches_brute_force(spark, market_dir):
    expected = compute_expected_clusters(read_table_rows(market_dir))
    assert_same_rows(plans.jaccard_classes(spark, market_dir).collect(), expected)
