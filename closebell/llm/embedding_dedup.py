"""Find near-duplicate embeddings using an NN-descent graph and its connected components.

Exact duplicates are collapsed into one node before the search. If a node's links overflow its
neighbour list, they are recounted exactly within its component, so list size does not cap the count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.neighbour_graph import NNDescentConfig, build_neighbour_graph
from closebell.llm.tiles import salted_join, build_join_tiles
from closebell.llm.vectors import field, is_valid_vector, normalise_rows
from closebell.operators.components import connected_components
from closebell.sources.scratch import materialize

COSINE_THRESHOLD = 0.93
TILE_SIZE = 2048


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    settings: NNDescentConfig = NNDescentConfig(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Link vectors with the same ``label`` and a double-precision cosine of at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links``, the number of directly linked vectors;
    ``component_id``, the smallest ID in its component; ``kept``, whether it has that ID; and the
    search's ``audited_recall``, which is null if only exact duplicates link (nothing to recall).

    Rows with a null label, or an ``embedding`` that is null, empty, zero or has non-finite values,
    have no links. Vectors of different dimensions never link. Rows with a null ID are dropped, and
    repeated IDs are deduplicated by keeping the greatest valid label and vector. Other columns are
    ignored, and empty input gives an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    deduplicated = materialize(_deduplicate_by_id(embeddings))
    valid_vectors = deduplicated.filter(F.col("digest").isNotNull())
    nodes = materialize(
        valid_vectors.groupBy("digest").agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("scope").alias("scope"),
            F.first("vector").alias("vector"),
        )
    )
    graph = build_neighbour_graph(nodes, threshold, settings)
    parents = connected_components(graph.spanning, [])
    links = graph.lists.filter(F.col("cosine") >= threshold)
    counts = _count_node_links(nodes, links, parents, threshold, tile_size)
    node_results = (
        nodes.join(counts, "node", "left")
        .join(parents, "node", "left")
        .select(
            "digest",
            (F.coalesce("count", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("parent", "node").alias("component_id"),
        )
    )
    valid_results = salted_join(valid_vectors, node_results, ["digest"], "vec_id")
    invalid_results = deduplicated.filter(F.col("digest").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return (
        valid_results.select("vec_id", "n_links", "component_id")
        .union(invalid_results)
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
        .withColumn("audited_recall", F.lit(graph.recall).cast("double"))
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one row per ID with a 128-bit content ``digest``, null if the row cannot be linked."""
    scope = F.struct("label", F.size("embedding").alias("dimension"))
    content = F.struct(scope.alias("scope"), F.col("embedding").alias("vector"))
    is_valid = F.col("label").isNotNull() & is_valid_vector("embedding")
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "content").alias(half) for half in ("high", "low"))
    )
    return (
        embeddings.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.when(is_valid, content)).alias("content"))
        .select(
            "vec_id",
            F.when(F.col("content").isNotNull(), digest).alias("digest"),
            "content.*",
        )
    )


def _count_node_links(
    nodes: DataFrame,
    links: DataFrame,
    parents: DataFrame,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Count the vectors in other nodes linked to each ``node``. Unlinked nodes are omitted."""
    edges = links.filter("NOT crowded").select("node", "other")
    edges = edges.union(edges.select("other", "node")).distinct()
    copy_counts = nodes.select(
        F.col("node").alias("other"), F.col("copies").alias("count")
    )
    overflow_nodes = links.filter("crowded").select("node").distinct()
    if links.filter("crowded").isEmpty():
        counts = edges.join(copy_counts, "other").select("node", "count")
    else:
        members = materialize(
            _get_dense_component_members(nodes, overflow_nodes, parents, threshold)
        )
        dense_nodes = members.filter("item.dense").select("item.node")
        sparse_edges = edges.join(dense_nodes, "node", "left_anti")
        sparse_edges = sparse_edges.join(
            dense_nodes.toDF("other"), "other", "left_anti"
        )
        exact_counts = _count_core_links(members).union(
            _count_non_core_links(members, threshold, tile_size)
        )
        counts = (
            sparse_edges.join(copy_counts, "other")
            .select("node", "count")
            .union(exact_counts)
        )
    return counts.groupBy("node").agg(F.sum("count").alias("count"))


def _get_dense_component_members(
    nodes: DataFrame, overflow_nodes: DataFrame, parents: DataFrame, threshold: float
) -> DataFrame:
    """Return the members of each ``component`` in which a node's neighbour list overflowed.

    One such (``crowded``) node is the centre. ``core`` nodes lie within half the threshold angle of
    it, so every pair of them is linked. Core and overflow nodes are flagged ``dense``: their links
    are counted exactly instead of being read from the neighbour lists.
    """
    overflow_flags = overflow_nodes.withColumn("crowded", F.lit(True))
    assigned_nodes = (
        nodes.join(parents, "node", "left")
        .join(overflow_flags, "node", "left")
        .fillna(False)
    )
    assigned_nodes = materialize(
        assigned_nodes.withColumn("component", F.coalesce("parent", "node"))
    )
    centre = F.min_by("vector", F.xxhash64("node"))
    centres = (
        assigned_nodes.filter("crowded")
        .groupBy("component")
        .agg(centre.alias("centre"))
    )
    core_threshold = math.cos(math.acos(threshold) / 2) + 1e-9
    in_core = _cosine(F.col("vector"), F.col("centre")).between(
        core_threshold, 1 + 1e-9
    )
    members = salted_join(assigned_nodes, centres, ["component"], "node")
    members = members.withColumn("core", F.coalesce(in_core, F.lit(False)))
    is_dense = F.col("core") | F.col("crowded")
    item = F.struct("node", "copies", "vector", "core", is_dense.alias("dense"))
    return members.select("component", item.alias("item"))


def _cosine(first: Column, second: Column) -> Column:
    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(
            left, right, lambda a, b: a.cast("double") * b.cast("double")
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return F.try_divide(
        dot(first, second), F.sqrt(dot(first, first)) * F.sqrt(dot(second, second))
    )


def _count_core_links(members: DataFrame) -> DataFrame:
    """Count the links within each core from its size, avoiding pairwise comparisons."""
    core = members.filter("item.core").select("component", "item.node", "item.copies")
    totals = core.groupBy("component").agg(F.sum("copies").alias("total"))
    with_totals = salted_join(core, totals, ["component"], "node")
    return with_totals.select("node", F.col("total") - F.col("copies"))


def _count_non_core_links(
    members: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Count the links between dense nodes and non-core nodes, once per endpoint."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                dense, non_core = left.values, right.values
                cosines = (
                    normalise_rows(dense.field("vector"))
                    @ normalise_rows(non_core.field("vector")).T
                )
                not_self = field(dense, "node")[:, None] != field(non_core, "node")
                linked = (cosines >= threshold) & not_self
                # Pairs of non-core overflow nodes appear in both orders, so avoid double counting.
                appears_once = field(dense, "core")[:, None] | ~field(non_core, "dense")
                counts = [
                    (linked & appears_once) @ field(non_core, "copies"),
                    field(dense, "copies") @ linked,
                ]
                nodes = [field(dense, "node"), field(non_core, "node")]
                yield pa.record_batch(
                    [np.concatenate(nodes), np.concatenate(counts)], ["node", "count"]
                )

    join_sides = members.filter("item.dense"), members.filter("NOT item.core")
    tiles = build_join_tiles(*join_sides, ["component"], tile_size)
    tiles = tiles.filter((F.size("left") > 0) & (F.size("right") > 0))
    return tiles.mapInArrow(count_links, "node long, count long")
