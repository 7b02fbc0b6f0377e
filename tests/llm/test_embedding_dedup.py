import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.llm.embedding_dedup import group_similar_embeddings
from closebell.llm.neighbour_graph import NNDescentConfig, build_neighbour_graph
from tests.llm.graphs import min_reachable_ids

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def pairwise_cosines(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))


def make_vector_with_cosine(rng, vector, cosine):
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_pairs_chains_duplicates_and_clusters_match_brute_force(spark, small_tasks):
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((500, 24)))
    vectors += [
        make_vector_with_cosine(rng, vectors[i], 0.9301 if i % 2 else 0.9299)
        for i in range(80)
    ]
    for _ in range(12):
        vectors.append(make_vector_with_cosine(rng, vectors[-1], 0.95))
    # Add a dense cluster, a loose cluster where only some pairs match, and duplicates from both.
    vectors += [make_vector_with_cosine(rng, vectors[100], 0.998) for _ in range(150)]
    vectors += [
        make_vector_with_cosine(rng, vectors[101], rng.uniform(0.94, 0.999))
        for _ in range(200)
    ]
    vectors += (
        [vectors[100]] * 60 + [vectors[-1]] * 3 + [vectors[1]] * 2 + [vectors[3] * 4]
    )
    vectors = np.array(vectors + vectors[:20], np.float32)
    labels = (np.arange(len(vectors)) >= len(vectors) - 20).astype(int)
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = spark.createDataFrame(
        zip(ids, vectors.tolist(), labels.tolist(), strict=True), EMBEDDING_SCHEMA
    )

    rows = group_similar_embeddings(
        embeddings_df, settings=NNDescentConfig(leaf_size=64), tile_size=50
    ).collect()

    adjacency = (pairwise_cosines(vectors) >= 0.93) & (labels[:, None] == labels)
    components = min_reachable_ids(ids, adjacency)
    degrees = zip(ids, adjacency.sum(axis=1).tolist(), strict=True)
    assert sorted(rows) == sorted(
        (i, n, components[i], components[i] == i, 1.0) for i, n in degrees
    )


@pytest.fixture(scope="module")
def cloud(spark):
    vectors = np.random.default_rng(1).standard_normal((1200, 4))
    rows = [(i, 0, vector) for i, vector in enumerate(vectors.tolist())]
    return vectors, spark.createDataFrame(
        rows, "node long, scope int, vector array<double>"
    )


def test_nn_descent_recovers_from_poor_seeding_and_grows_saturated_lists(cloud):
    vectors, nodes_df = cloud
    low_recall_options = {
        "leaf_size": 4,
        "seed_recall": 0.5,
        "max_attempts": 1,
        "min_recall": 0,
    }
    assert (
        build_neighbour_graph(
            nodes_df, 0.93, NNDescentConfig(max_iterations=0, **low_recall_options)
        ).recall
        < 0.7
    )
    graph = build_neighbour_graph(nodes_df, 0.93, NNDescentConfig(**low_recall_options))
    actual = set(graph.lists.filter("cosine >= 0.93").select("node", "other").collect())
    expected = set(map(tuple, np.argwhere(pairwise_cosines(vectors) >= 0.93).tolist()))
    assert (
        actual <= expected
        and len(actual) >= 0.99 * len(expected) > 1200 * NNDescentConfig.neighbours
    )
    assert graph.recall == pytest.approx(len(actual) / len(expected), abs=0.005)


def make_nodes_df(spark, vectors):
    rows = [(i, 0, vector) for i, vector in enumerate(np.array(vectors).tolist())]
    return spark.createDataFrame(rows, "node long, scope int, vector array<double>")


def test_compares_all_pairs_in_large_leaf_when_vectors_share_direction(spark):
    rng = np.random.default_rng(2)
    base_vector = rng.standard_normal(64)
    vectors = [make_vector_with_cosine(rng, base_vector, 0.92) for _ in range(1000)]
    vectors += [make_vector_with_cosine(rng, vector, 0.97) for vector in vectors[:200]]
    seed_only_config = NNDescentConfig(
        leaf_size=8, max_iterations=0, max_attempts=1, min_recall=0
    )
    graph = build_neighbour_graph(make_nodes_df(spark, vectors), 0.93, seed_only_config)
    expected = set(
        map(tuple, np.argwhere(pairwise_cosines(np.array(vectors)) >= 0.93).tolist())
    )
    actual = set(graph.lists.filter("cosine >= 0.93").select("node", "other").collect())
    assert len(actual) == len(expected) >= 400 and actual == expected
    assert set(graph.spanning.collect()) == {
        (node, other) for node, other in expected if other < node
    }


@pytest.mark.parametrize("crowd, audit_size", [(0, 2), (300, 1024)])
def test_recall_audit_detects_missed_pairs_when_rare_or_alongside_dense_cluster(
    spark, crowd, audit_size
):
    rng = np.random.default_rng(3)
    vectors = list(rng.standard_normal((600, 32)))
    vectors += [make_vector_with_cosine(rng, vector, 0.935) for vector in vectors[:20]]
    vectors += [
        make_vector_with_cosine(rng, vectors[20], 0.99999) for _ in range(crowd)
    ]
    low_recall_options = {
        "leaf_size": 16,
        "seed_recall": 0.1,
        "max_iterations": 0,
        "min_recall": 0,
    }
    graph = build_neighbour_graph(
        make_nodes_df(spark, vectors),
        0.93,
        NNDescentConfig(audit_size=audit_size, **low_recall_options),
    )
    n_found = graph.lists.filter("cosine >= 0.93 AND node < 20").count()
    assert graph.recall == n_found / 20 < 0.9


def test_recall_is_null_when_only_exact_duplicates_match(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.0, 1.0], 1)]
    groups_df = group_similar_embeddings(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    assert dict(groups_df.dtypes)["audited_recall"] == "double"
    assert [row.audited_recall for row in groups_df.collect()] == [None] * 3


def test_raises_when_recall_audit_fails(cloud):
    low_recall_config = NNDescentConfig(
        leaf_size=4, seed_recall=0.1, max_iterations=0, max_attempts=2
    )
    with pytest.raises(RuntimeError, match="audited recall"):
        build_neighbour_graph(cloud[1], 0.93, low_recall_config)


def test_handles_edge_case_and_duplicate_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2, 10)]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
        (8, [1.0, 0.0], 2),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, 1e37], 1),
        (None, [1.0, 0.0], 1),
    ]
    embeddings_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        {"node": F.lit(0), "kept": F.lit("x")}
    )
    actual = sorted(
        row[:4] for row in group_similar_embeddings(embeddings_df).collect()
    )
    assert actual == [(1, 1, 1, True), (2, 1, 1, False), *sorted(singletons)]


def test_empty_input_returns_no_rows(spark):
    assert (
        group_similar_embeddings(spark.createDataFrame([], EMBEDDING_SCHEMA)).collect()
        == []
    )
