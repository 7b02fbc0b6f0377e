"""Approximate cosine k-NN graph construction with NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialised from the leaves of a few random projection trees. Each iteration
then runs a local join over every node's forward and reverse neighbours and keeps the top candidates
per node. A *link* is a neighbour with similarity at or above the threshold. A list containing only
links is saturated and doubles in capacity. A recall audit against brute force decides when the
search stops.

The input is a materialized table of distinct ``node`` ids, each with a ``vector`` and a ``scope``.
Nodes are only compared within a scope, and all vectors in a scope have the same dimension.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.tiles import salted_join, build_self_join_tiles
from closebell.llm.vectors import as_matrix, field, normalise_rows
from closebell.operators.components import find_local_roots
from closebell.sources.scratch import materialize

_ROWS_PER_AUDIT_STEP = 2048
_PROBES_PER_FURTHER_DRAW = 8192


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    Neighbour lists grow from ``neighbours`` to ``max_neighbours`` entries. Leaves hold about
    ``leaf_size`` nodes, and the number of trees is chosen so that two vectors at the threshold
    share a leaf with probability ``seed_recall``. The audit compares ``audit_size`` nodes against
    all others, then keeps sampling until it has seen ``audit_links`` links of non-crowded nodes or
    runs out of nodes. If recall is below ``min_recall`` for either crowded or non-crowded nodes,
    the search continues with new trees, and fails after ``max_attempts``.
    """

    neighbours: int = 8
    max_neighbours: int = 32
    leaf_size: int = 384
    seed_recall: float = 0.999
    max_iterations: int = 8
    audit_size: int = 1024
    min_recall: float = 0.99
    max_attempts: int = 5
    audit_links: int = 1000


@dataclass(frozen=True)
class NeighbourGraph:
    """Result of an NN-descent search.

    ``lists`` contains ``node``, ``other``, their ``cosine``, and the node's count of listed
    ``links``. A node with ``max_neighbours`` links is ``crowded``: its list may be truncated.
    ``spanning`` contains edges from a ``node`` to a smaller ``parent`` and preserves the
    connectivity of all links found, including those that did not fit in a list. ``recall`` is the
    audited recall, or None if there are no links.
    """

    lists: DataFrame
    spanning: DataFrame
    recall: float | None


def build_neighbour_graph(
    nodes: DataFrame, threshold: float, settings: NNDescentConfig
) -> NeighbourGraph:
    """Run NN-descent until the graph passes the recall audit."""
    search = _NNDescentSearch(nodes, threshold, settings)
    for attempt in range(settings.max_attempts):
        search.absorb(search.leaves(attempt))
        for _ in range(settings.max_iterations):
            search.absorb(search.neighbourhoods())
            if search.lists.filter(
                F.col("fresh") & (F.col("cosine") >= threshold)
            ).isEmpty():
                break
        if (recall := search.audit(attempt)) is None or recall >= settings.min_recall:
            return NeighbourGraph(search.lists, search.spanning, recall)
    raise RuntimeError(
        f"The audited recall stayed below {settings.min_recall}; raise seed_recall"
    )


class _NNDescentSearch:
    def __init__(self, nodes: DataFrame, threshold: float, settings: NNDescentConfig):
        self.nodes = nodes
        self.threshold = threshold
        self.settings = settings
        self.lists: DataFrame | None = None
        self.spanning: DataFrame | None = None

    def leaves(self, seed: int) -> DataFrame:
        """Group nodes by random projection tree leaf. A small scope forms a single leaf.

        Oversized leaves are split into blocks. Each block is paired with itself and with every
        other block (``facing``), because the tree count assumes all pairs in a leaf are compared.
        """
        leaf_size = self.settings.leaf_size
        depth = F.ceil(F.log2(F.count("*") / leaf_size)).cast("int")
        depths = (
            self.nodes.groupBy("scope").agg(depth.alias("depth")).filter("depth > 0")
        )
        nodes = salted_join(self.nodes, depths, ["scope"], "node", "left").fillna(
            0, "depth"
        )
        paths = _tree_paths(self.threshold, self.settings.seed_recall, seed)
        with_paths = materialize(
            nodes.select("scope", "node", "vector", paths.alias("paths"))
        )
        member = _build_member_struct(fresh=F.lit(True), bar=F.lit(-math.inf))
        leaf_members = with_paths.select(
            "scope", F.posexplode("paths").alias("tree", "leaf"), member
        )
        tiles = build_self_join_tiles(
            leaf_members, ["scope", "tree", "leaf"], 4 * leaf_size
        )
        other_block = F.when(
            ~F.arrays_overlap("left.node", "right.node"), F.col("right")
        )
        return tiles.select(F.col("left").alias("items"), other_block.alias("facing"))

    def neighbourhoods(self) -> DataFrame:
        """Group each node's forward and nearest reverse neighbours, if any of them is new."""
        forward = self.lists.select(
            F.col("node").alias("pivot"), "other", "cosine", "fresh"
        )
        reverse = self.lists.filter("NOT crowded").select(
            "other", "node", "cosine", "fresh"
        )
        pivot_window = Window.partitionBy("pivot")
        members = (
            forward.union(reverse)
            .withColumn(
                "place",
                F.row_number().over(pivot_window.orderBy(F.desc("cosine"), "other")),
            )
            .filter(F.col("place") <= 2 * self.settings.max_neighbours)
            .groupBy("pivot", F.col("other").alias("node"))
            .agg(F.bool_or("fresh").alias("fresh"))
            .withColumn("has_news", F.bool_or("fresh").over(pivot_window))
            .filter("has_news")
        )
        cutoffs = self.lists.groupBy("node").agg(F.min("bar").alias("bar"))
        node_attributes = self.nodes.select("node", "vector").join(cutoffs, "node")
        enriched = salted_join(materialize(members), node_attributes, ["node"], "pivot")
        enriched = enriched.select(
            "pivot", _build_member_struct(F.col("fresh"), F.col("bar"))
        ).repartition("pivot")
        groups = enriched.groupBy("pivot").agg(F.collect_list("item").alias("items"))
        return groups.withColumn(
            "facing", F.lit(None).cast(groups.schema["items"].dataType)
        )

    def absorb(self, groups: DataFrame) -> None:
        """Compare each group's members and update the neighbour lists and spanning edges."""
        edges = materialize(
            _compare_group_members(groups, self.threshold, self.settings)
        )
        spanning = edges.filter("cosine IS NULL").select(
            "node", F.col("other").alias("parent")
        )
        candidates = edges.filter("cosine IS NOT NULL").withColumn("fresh", F.lit(True))
        if self.lists is not None:
            spanning = spanning.union(self.spanning)
            candidates = candidates.union(
                self.lists.select("node", "other", "cosine", F.lit(False))
            )
        self.spanning, self.lists = spanning, materialize(self._best_of(candidates))

    def audit(self, seed: int) -> float | None:
        """Estimate link recall on a sample, capping each node's true count at ``max_neighbours``.

        Crowded nodes fill their lists easily and would mask misses on sparse nodes, so recall is
        computed per stratum and the lower value is returned. Return None if there are no links.
        """
        max_neighbours = self.settings.max_neighbours
        nodes = self.nodes.select("node", F.xxhash64("scope").alias("scope"), "vector")
        listed_counts = (
            self.lists.filter("links > 0").select("node", "links").distinct()
        )
        expected_links = F.least(F.sum("count"), F.lit(max_neighbours)).alias("due")
        found, expected = Counter(), Counter()
        for probes in _iter_random_batches(nodes, self.settings.audit_size, seed):
            true_counts = _count_links(nodes, probes, self.threshold)
            joined = (
                true_counts.groupBy("node")
                .agg(expected_links)
                .join(listed_counts, "node", "left")
                .fillna(0)
            )
            strata = joined.groupBy(
                F.when(F.col("due") < max_neighbours, "sparse").otherwise("crowded")
            )
            totals = strata.agg(F.sum(F.least("links", "due")), F.sum("due"))
            for stratum, n_found, n_expected in totals.collect():
                found[stratum] += n_found
                expected[stratum] += n_expected
            if expected["sparse"] >= self.settings.audit_links:
                break
        return min(
            (found[stratum] / expected[stratum] for stratum in expected), default=None
        )

    def _best_of(self, candidates: DataFrame) -> DataFrame:
        """Keep the top candidates per node. ``bar`` is the cosine a new candidate must exceed."""
        min_neighbours = self.settings.neighbours
        max_neighbours = self.settings.max_neighbours
        rank_window = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
        node_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        doublings = F.ceil(
            F.log2(F.greatest((F.col("links") + 1) / min_neighbours, F.lit(1)))
        )
        capacity = F.least(min_neighbours * F.pow(2, doublings), F.lit(max_neighbours))
        is_crowded = F.col("links") >= max_neighbours
        is_full = F.count("*").over(node_window) >= capacity
        cutoff = (
            F.when(is_crowded, math.inf)
            .when(is_full, F.min("cosine").over(node_window))
            .otherwise(-math.inf)
        )
        return (
            candidates.groupBy("node", "other")
            .agg(F.max("cosine").alias("cosine"), F.bool_and("fresh").alias("fresh"))
            .withColumn("place", F.row_number().over(rank_window))
            .filter(F.col("place") <= max_neighbours)
            .withColumn(
                "links", F.count_if(F.col("cosine") >= self.threshold).over(node_window)
            )
            .filter(F.col("place") <= capacity)
            .withColumns(
                {
                    "crowded": is_crowded,
                    "fresh": F.col("fresh") & ~is_crowded,
                    "bar": cutoff,
                }
            )
            .drop("place")
        )


class _Members(NamedTuple):
    ids: np.ndarray
    fresh: np.ndarray
    bars: np.ndarray
    units: np.ndarray


def _build_member_struct(fresh: Column, bar: Column) -> Column:
    return F.struct("node", "vector", fresh.alias("fresh"), bar.alias("bar")).alias(
        "item"
    )


def _tree_paths(threshold: float, recall: float, seed: int) -> Column:
    """Return the leaf id of ``vector`` in each tree, one sign bit per hyperplane up to ``depth``."""
    same_side_prob = 1 - math.acos(threshold) / math.pi

    def compute_paths(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        shapes = np.column_stack([vectors.value_lengths(), depths])
        order, parts = [], []
        for dimension, depth in np.unique(shapes, axis=0).tolist():
            same_leaf_prob = same_side_prob**depth
            n_trees = (
                math.ceil(math.log1p(-recall) / math.log1p(-same_leaf_prob))
                if same_leaf_prob < 1
                else 1
            )
            rows = np.flatnonzero((shapes == (dimension, depth)).all(axis=1))
            matrix = as_matrix(vectors.take(rows))
            planes = np.random.default_rng(seed).standard_normal(
                (n_trees, dimension, depth)
            )
            leaves = np.column_stack(
                [(matrix @ tree > 0) @ 2 ** np.arange(depth) for tree in planes]
            )
            order.append(rows)
            parts.append(pa.array(list(leaves), pa.list_(pa.int64())))
        return pa.concat_arrays(parts).take(np.argsort(np.concatenate(order)))

    return F.arrow_udf(compute_paths, "array<long>")("vector", "depth")


def _compare_group_members(
    groups: DataFrame, threshold: float, settings: NNDescentConfig
) -> DataFrame:
    """Return each member's top candidates, plus the links' spanning edges with a null cosine.

    ``items`` are compared against ``facing``, or against each other when ``facing`` is null.
    """

    def unpack_members(items: pa.StructArray) -> _Members:
        order = np.argsort(field(items, "node"))
        ids, fresh, cutoffs = (
            field(items, name)[order] for name in ("node", "fresh", "bar")
        )
        return _Members(
            ids, fresh, cutoffs, normalise_rows(items.field("vector"))[order]
        )

    def select_candidates(
        source: _Members, target: _Members, cosines: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        k = min(settings.max_neighbours, len(target.ids))
        top_indices = np.argpartition(cosines, -k, axis=1)[:, -k:]
        top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
        min_cosines = np.minimum(
            np.sort(top_cosines)[:, -min(settings.neighbours, k)], threshold
        )
        is_new = source.fresh[:, None] | target.fresh[top_indices]
        selected = (
            is_new
            & (top_cosines >= min_cosines[:, None])
            & (top_cosines > source.bars[:, None])
        )
        return (
            source.ids[np.nonzero(selected)[0]],
            target.ids[top_indices[selected]],
            top_cosines[selected],
        )

    def local_join(
        items: pa.ListScalar, other_items: pa.ListScalar
    ) -> Iterator[tuple[np.ndarray, ...]]:
        left = unpack_members(items.values)
        right = unpack_members(other_items.values) if other_items.is_valid else left
        cosines = left.units @ right.units.T
        if other_items.is_valid:
            linked = cosines >= threshold
            yield select_candidates(right, left, cosines.T)
        else:
            np.fill_diagonal(cosines, -np.inf)
            linked = np.triu(cosines >= threshold)
        yield select_candidates(left, right, cosines)
        if linked.any():
            ids, (rows, columns) = np.union1d(left.ids, right.ids), np.nonzero(linked)
            endpoints = (
                ids.searchsorted(left.ids)[rows],
                ids.searchsorted(right.ids)[columns],
            )
            roots = ids[find_local_roots(len(ids), *endpoints)]
            non_root = roots != ids
            yield ids[non_root], roots[non_root], np.full(non_root.sum(), np.nan)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_pairs = zip(batch["items"], batch["facing"], strict=True)
            edges = [
                part
                for items, other_items in block_pairs
                for part in local_join(items, other_items)
            ]
            nodes, neighbours, cosines = map(np.concatenate, zip(*edges, strict=True))
            cosines = pa.array(cosines, mask=np.isnan(cosines))
            yield pa.RecordBatch.from_pydict(
                {"node": nodes, "other": neighbours, "cosine": cosines}
            )

    n_candidates = F.coalesce(F.array_size("facing"), F.size("items") - 1)
    groups = groups.select("items", "facing").filter(
        (F.size("items") > 0) & (n_candidates > 0)
    )
    return groups.mapInArrow(compare_partition, "node long, other long, cosine double")


def _iter_random_batches(
    nodes: DataFrame, batch_size: int, seed: int
) -> Iterator[pa.Table]:
    """Yield all nodes in random order as bounded batches, starting with ``batch_size`` rows."""
    sort_key = F.xxhash64("node", F.lit(seed))
    remaining = nodes
    while len(
        batch := remaining.withColumn("turn", sort_key)
        .orderBy("turn", "node")
        .limit(batch_size)
        .toArrow()
    ):
        yield batch
        if len(batch) < batch_size:
            return
        last_key = batch["turn"][-1].as_py()
        last_node = batch["node"][-1].as_py()
        remaining = nodes.filter(
            (sort_key > last_key)
            | ((sort_key == last_key) & (F.col("node") > last_node))
        )
        batch_size = _PROBES_PER_FURTHER_DRAW


def _count_links(nodes: DataFrame, probes: pa.Table, threshold: float) -> DataFrame:
    """Count each probe's links by brute force, returning partial (``node``, ``count``) rows to sum."""
    # Exclude pairs within rounding error of the threshold, since they may fall on either side.
    strict_threshold = threshold + 1e-12

    def split_by_scope(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        scopes = table["scope"].to_numpy()
        for scope in np.intersect1d(scopes, probes["scope"].to_numpy()):
            scope_rows = table.filter(scopes == scope)
            yield scope, scope_rows["node"].to_numpy(), normalise_rows(
                scope_rows["vector"].combine_chunks()
            )

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probes_by_scope = {
            scope: (ids, vectors, np.zeros_like(ids))
            for scope, ids, vectors in split_by_scope(probes)
        }
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_ROWS_PER_AUDIT_STEP):
                for scope, other_ids, other_vectors in split_by_scope(pa.table(chunk)):
                    ids, vectors, counts = probes_by_scope[scope]
                    for start in range(0, len(ids), _ROWS_PER_AUDIT_STEP):
                        rows = slice(start, start + _ROWS_PER_AUDIT_STEP)
                        linked = (
                            vectors[rows] @ other_vectors.T >= strict_threshold
                        ) & (ids[rows, None] != other_ids)
                        counts[rows] += linked.sum(axis=1)
        for ids, _, counts in probes_by_scope.values():
            yield pa.RecordBatch.from_pydict({"node": ids, "count": counts}).filter(
                counts > 0
            )

    return nodes.mapInArrow(count_partition_links, "node long, count long")
