"""Test NN-descent against brute-force pairwise cosine similarity."""

import math
from dataclasses import replace

import numpy as np
import pytest

from aulario.llm import neighbours
from aulario.llm.neighbours import NNDescentConfig, find_near_duplicate_vectors
from tests.llm.support import find_component_roots, with_clashing_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = find_component_roots(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def create_embeddings_df(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return spark.createDataFrame(rows, SCHEMA)


def generate_clusters(rng, sizes, spread):
    centres = np.repeat(rng.standard_normal((len(sizes), 32)), sizes, axis=0)
    return centres + spread * rng.standard_normal(centres.shape)


def test_edges_and_components_match_brute_force(spark, unmerged):
    rng = np.random.default_rng(0)
    angles = np.arange(12) * 0.3
    arc = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    small = [
        rng.standard_normal((600, 32)),
        generate_clusters(rng, [2] * 40 + [5, 20], 0.15),
        arc,
    ]
    # A dense cluster, a loose cluster in which only some pairs match, and exact duplicates.
    large = [
        generate_clusters(rng, [150], 0.05),
        generate_clusters(rng, [150], 0.22),
        generate_clusters(rng, [90, 3], 0),
    ]
    vectors = np.concatenate([*small, *large, small[1][:30]])
    labels = (np.arange(len(vectors)) >= len(vectors) - 10).astype(int)
    order = rng.permutation(len(vectors))
    vectors, labels = vectors[order], labels[order]
    config = NNDescentConfig(doublings=2, bucket_size=64, block_size=64)
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors, labels), config
    )
    assert_same_rows(result_df.drop("audit_recall"), brute_force(vectors, labels))


def test_descent_improves_poor_seeds_and_audit_reports_recall(spark):
    vectors = generate_clusters(np.random.default_rng(1), [4] * 200, 0.2)
    labels = np.zeros(len(vectors), int)
    true_degrees = {row[0]: row[1] for row in brute_force(vectors, labels) if row[1]}

    def measure_recall(**overrides):
        config = NNDescentConfig(
            tables=2, bucket_size=8, required_recall=0, **overrides
        )
        results = find_near_duplicate_vectors(
            create_embeddings_df(spark, vectors, labels), config
        ).collect()
        recalls = [
            row.n_links / true_degrees[row.vec_id] for row in results if row.n_links
        ]
        assert max(recalls) <= 1
        assert results[0].audit_recall == pytest.approx(
            sum(recalls) / len(true_degrees)
        )
        return results[0].audit_recall

    seed_recall = measure_recall(max_rounds=0, max_passes=1)
    descent_recall = measure_recall(max_passes=1)
    assert seed_recall < 0.85 and descent_recall > 0.98
    assert measure_recall(max_rounds=0, min_recall=0.9) >= 0.9


def test_finds_sparse_edges_out_of_dense_clusters(spark):
    def make_unit_vectors(*angles):
        return np.pad(
            np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30))
        )

    # Two dense clusters joined by one edge, plus a chain attached to one member of the first.
    noise = 0.002 * np.random.default_rng(2).standard_normal((300, 32))
    clusters = np.repeat(make_unit_vectors(0, 0.77), 150, axis=0) + noise
    vectors = np.concatenate(
        [make_unit_vectors(-0.94, -0.57, -0.2, 0.2, 0.57), clusters]
    )
    labels = np.zeros(len(vectors), int)
    config = NNDescentConfig(
        doublings=1, tables=1, bucket_size=1, block_size=32, max_rounds=0, max_passes=1
    )
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors, labels), config
    )
    assert_same_rows(result_df.drop("audit_recall"), brute_force(vectors, labels))


def test_finds_pairs_in_bucket_spanning_many_blocks(spark):
    vectors = generate_clusters(np.random.default_rng(3), [2] * 100, 0.1)
    labels = np.zeros(len(vectors), int)
    config = NNDescentConfig(block_size=32, max_rounds=0, max_passes=1)
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors, labels), config
    )
    assert_same_rows(result_df.drop("audit_recall"), brute_force(vectors, labels))


def test_dense_cluster_does_not_inflate_audit_recall(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate(
        [generate_clusters(rng, [2] * 50, 0.15), generate_clusters(rng, [400], 0.001)]
    )
    labels = np.zeros(len(vectors), int)
    assert [row[1] for row in brute_force(vectors, labels)] == [1] * 100 + [399] * 400
    config = NNDescentConfig(tables=1, bucket_size=2, max_rounds=0, max_passes=1)
    embeddings_df = create_embeddings_df(spark, vectors, labels)
    with pytest.raises(RuntimeError, match="recall is still"):
        find_near_duplicate_vectors(embeddings_df.filter("vec_id < 100"), config)
    results = find_near_duplicate_vectors(
        embeddings_df, replace(config, required_recall=0)
    ).collect()
    pair_recall = sum(row.n_links for row in results if row.vec_id < 100) / 100
    assert pair_recall < 0.9 and results[0].audit_recall == pytest.approx(pair_recall)


def test_anisotropic_vectors_get_small_buckets_and_high_recall(spark, monkeypatch):
    rng = np.random.default_rng(5)
    bucket_sizes = []
    seed_buckets = neighbours._seed_buckets

    def spy_seed_buckets(*args):
        buckets_df = seed_buckets(*args)
        bucket_sizes.append(
            [row["count"] for row in buckets_df.groupBy("group").count().collect()]
        )
        return buckets_df

    monkeypatch.setattr(neighbours, "_seed_buckets", spy_seed_buckets)
    vectors = rng.standard_normal((4096, 64)) + math.sqrt(0.7 / 0.3)
    vectors[:100] = vectors[100:200] + 0.4 * rng.standard_normal((100, 64))
    embeddings_df = create_embeddings_df(spark, vectors, np.zeros(len(vectors), int))
    results = find_near_duplicate_vectors(
        embeddings_df, NNDescentConfig(audit_size=512)
    ).collect()
    assert (
        sum(size**2 for size in bucket_sizes[0]) / sum(bucket_sizes[0])
        < 1.5 * NNDescentConfig.bucket_size
    )
    assert sum(row.component_id == row.vec_id - 100 for row in results) >= 95
    assert results[0].audit_recall >= 0.99


def test_recall_is_null_without_edges(spark):
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, np.eye(3), np.zeros(3, int))
    )
    assert_same_rows(result_df, [(n, 0, n, True, None) for n in range(3)])


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (None, [1.0, 1.0], 0)]
    rows += [(22, [1.0, 1.0, 0.0], 0), (23, [1.0, 1.0], 1)]
    matching_rows = [
        (31, [1e300, 1e300], 0),
        (30, [1e-300, 1e-300], 0),
        *[(32, [1.0, 1.1], 0)] * 2,
    ]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(rows + matching_rows, SCHEMA)
    )
    result_df = find_near_duplicate_vectors(embeddings_df).drop("audit_recall")
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    expected = [(row[0], 0, row[0], True) for row in rows]
    assert_same_rows(
        result_df, expected + [(row[0], 3, 30, row[0] == 30) for row in matching_rows]
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
