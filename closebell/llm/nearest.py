"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Multiplying two quantised tiles approximates their pairwise distances, with the error of each pair
bounded by the quantisation errors of its two vectors. Only pairs that could still be in a query's
top k are rescored with the original vectors and merged into its heap. The bound is strict, so no
neighbour is missed.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.tiles import build_join_tiles
from closebell.llm.vectors import as_matrix, field, is_valid_vector

# Broadcast the queries if their vector components plus result slots total at most this many cells.
MAX_BROADCAST_CELLS = 2 << 20

# Vector components per side of a shuffled block, and rows per side of a matrix multiplication.
BLOCK_CELLS = 1 << 20
_QUERY_TILE, _CORPUS_TILE = 256, 2048
_CELLS_PER_RECOMPUTATION = 1 << 20

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    max_broadcast_cells: int = MAX_BROADCAST_CELLS,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return the ``k`` nearest corpus rows for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need
    ``vec_id`` and ``embedding``; other columns are ignored. The score is the Euclidean distance in
    double precision, with ties broken by the smaller id. A query never matches its own id or a
    vector of a different dimension, and gets fewer rows (or none) if there are too few candidates.
    Rows with a null id, or whose vector is null, empty, zero or has a non-finite component, are
    excluded. Duplicate rows count once.

    Small query sets are broadcast, so the corpus is scanned without a shuffle. Otherwise both sides
    are partitioned into blocks and every pair of blocks is compared.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _prepare_vector_items(queries)
    corpus = _prepare_vector_items(corpus)
    query_cells, max_dim = queries.agg(
        F.sum(F.col("dimension") + k), F.max("dimension")
    ).first()
    schema = "query_id long, vec_id long, score double"

    if not query_cells or query_cells <= max_broadcast_cells:
        query_table = queries.toArrow()

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searches = {
                dim: TopKSearch(items, k)
                for dim, items in _group_by_dimension(query_table)
            }
            for batch in batches:
                for dim, items in _group_by_dimension(pa.table(batch)):
                    if dim in searches:
                        searches[dim].scan(items)
            yield from (search.found() for search in searches.values())

        candidates = corpus.mapInArrow(scan_partition, schema)
    else:

        def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for left, right in zip(batch["left"], batch["right"], strict=True):
                    search = TopKSearch(left.values, k)
                    search.scan(right.values)
                    yield search.found()

        block_size = max(block_cells // (max_dim + k), 1)
        candidates = build_join_tiles(
            queries.distinct(), corpus.distinct(), ["dimension"], block_size
        )
        candidates = candidates.mapInArrow(scan_blocks, schema)

    # Spark keeps the top k ranks per query before the shuffle. Duplicates share a rank and are
    # removed afterwards.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


@dataclass(frozen=True)
class Tile:
    """A block of vectors and their int8-quantised ``codes``.

    ``errors`` bounds the distance between each vector and its reconstruction, ``codes * scales``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Tile":
        scales = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        squared_norms = np.square(dequantised).sum(axis=1)
        # The second term allows for floating-point error in the distance formula itself.
        errors = np.linalg.norm(vectors - dequantised, axis=1) + 1e-6 * np.sqrt(
            squared_norms
        )
        return cls(ids, vectors, codes, scales, squared_norms, errors)

    def distance_bounds(self, other: "Tile") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise distances to another tile's vectors."""
        # BLAS has no integer matmul, but floats are exact as long as the sums fit in the mantissa.
        dtype = np.float32 if 127 * 127 * self.codes.shape[1] < 1 << 24 else np.float64
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        squared_distances = dot_products * np.outer(-2 * self.scales, other.scales)
        squared_distances += np.add.outer(self.squares, other.squares)
        distances = np.sqrt(np.maximum(squared_distances, 0))
        error_bounds = np.add.outer(self.errors, other.errors)
        return distances - error_bounds, distances + error_bounds


class TopKSearch:
    """Incremental top-k search that keeps a max-heap of the nearest neighbours for each query."""

    def __init__(self, queries: pa.StructArray, k: int):
        self.k = k
        blocks = _iter_blocks(queries, _QUERY_TILE)
        self.parts = [
            (Tile.of(ids, vectors), [[] for _ in ids]) for ids, vectors in blocks
        ]

    def scan(self, corpus: pa.StructArray) -> None:
        for ids, vectors in _iter_blocks(corpus, _CORPUS_TILE):
            # Keep k + 1 duplicates: ties go to the smallest ids, and one may be the query's own.
            row_indices = _limit_duplicate_vectors(ids, vectors, self.k + 1)
            candidates = Tile.of(ids[row_indices], vectors[row_indices])
            for queries, heaps in self.parts:
                rows, columns = self._survivors(queries, heaps, candidates)
                distances = _distances(
                    queries.vectors, rows, candidates.vectors, columns
                )
                self._merge(heaps, rows, candidates.ids[columns], distances)

    def found(self) -> pa.RecordBatch:
        rows = [
            {"query_id": query_id, "vec_id": -neg_vec_id, "score": abs(neg_distance)}
            for queries, heaps in self.parts
            for query_id, heap in zip(queries.ids.tolist(), heaps, strict=True)
            for neg_distance, neg_vec_id in heap
        ]
        return pa.RecordBatch.from_pylist(rows, _NEIGHBOURS_SCHEMA)

    def _survivors(
        self, queries: Tile, heaps: list, candidates: Tile
    ) -> tuple[np.ndarray, ...]:
        lower, upper = queries.distance_bounds(candidates)
        is_self_match = queries.ids[:, None] == candidates.ids
        upper[is_self_match] = np.inf
        cutoffs = np.array(
            [-heap[0][0] if len(heap) == self.k else np.inf for heap in heaps]
        )
        if len(candidates.ids) >= self.k:
            cutoffs = np.minimum(
                cutoffs, np.partition(upper, self.k - 1, axis=1)[:, self.k - 1]
            )
        return np.nonzero(~(lower > cutoffs[:, None]) & ~is_self_match)

    def _merge(
        self, heaps: list, rows: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        order = np.lexsort((ids, distances, rows))
        top_k = order[_positions_within_runs(rows) < self.k]
        candidates = zip(
            rows[top_k].tolist(),
            distances[top_k].tolist(),
            ids[top_k].tolist(),
            strict=True,
        )
        for row, distance, vec_id in candidates:
            heap, entry = heaps[row], (-distance, -vec_id)
            if entry not in heap:
                (heapq.heappush if len(heap) < self.k else heapq.heappushpop)(
                    heap, entry
                )


def _prepare_vector_items(df: DataFrame) -> DataFrame:
    item = F.struct(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return valid_df.select(F.size("embedding").alias("dimension"), item.alias("item"))


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.StructArray]]:
    dimensions = table["dimension"].to_numpy()
    for dimension in np.unique(dimensions):
        yield dimension, table["item"].filter(dimensions == dimension).combine_chunks()


def _iter_blocks(
    items: pa.StructArray, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(items), block_size):
        block = items[start : start + block_size]
        yield field(block, "id"), as_matrix(block.field("vector"))


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, limit: int
) -> np.ndarray:
    """For each distinct vector, return one row index for each of its ``limit`` smallest ids."""
    _, group_ids = np.unique(
        (vectors + 0.0).view(f"V{vectors[0].nbytes}"), return_inverse=True
    )
    pairs, row_indices = np.unique(
        np.column_stack([group_ids, ids]), axis=0, return_index=True
    )
    return row_indices[_positions_within_runs(pairs[:, 0]) < limit]


def _positions_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _distances(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(rows))
    batch_size = max(_CELLS_PER_RECOMPUTATION // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.sqrt(
            np.square(left[rows[batch]] - right[columns[batch]]).sum(axis=1)
        )
    return distances
