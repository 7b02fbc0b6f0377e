"""Near-duplicate detection with SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance d differ in at most d blocks of any split, so joining on
every combination of all but d blocks finds every close pair. Texts are read once and never
shuffled. Later steps use only distinct fingerprints, so exact duplicates add no comparison cost.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.texts import (
    lengths_to_offsets,
    map_chunks,
    get_bytes_and_offsets,
    sanitise_text,
)
from closebell.llm.tiles import salted_join, build_self_join_tiles
from closebell.operators.components import connected_components, find_local_roots
from closebell.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_SIZE = 2048

# Broadcast up to this many 8-byte ids to avoid shuffling the texts; above that, use a regular join.
MAX_BROADCAST_IDS = 2_000_000

_TARGET_BUCKET_SIZE = 256
_PAIRS_PER_STEP = 1 << 20
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
    words is hashed with XXH64, including duplicates, and a bit is set if over half of the hashes
    have it set. A shorter text forms one shingle. Null text or text with no words returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_simhash(texts: pa.Array) -> pa.Array:
        return pa.array(_majority_bits(*_hash_shingles(texts, shingle_words)))

    return map_chunks(sanitise_text(text), lambda: compute_simhash, "long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Only ``doc_id`` and ``text`` are read; see ``group_fingerprints`` for the output. Null and
    empty texts share the fingerprint 0, which is matched like any other.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add ``component_id`` and ``kept`` to each materialized (``doc_id``, ``fingerprint``) row.

    ``component_id`` is the smallest id in the group, and is null only if all its ids are null.
    ``kept`` marks the document with that id, with ties broken by the smallest fingerprint.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    roots = connected_components(
        _find_near_duplicate_edges(distinct, max_distance, tile_size), []
    )
    components = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = materialize(
        components.withColumn("parent", F.coalesce("parent", "fingerprint"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "fingerprint")
    leaders = components.groupBy("parent").agg(F.min(sort_key).alias("leader"))
    leader_lookup = salted_join(components, leaders, ["parent"], "fingerprint").select(
        "fingerprint", "leader"
    )
    return salted_join(fingerprints, leader_lookup, ["fingerprint"], "doc_id").select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        sort_key.eqNullSafe(F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest ``doc_id`` in each group.

    Exactly one row per group is kept, even with duplicate rows or null or duplicate ids. A row with
    a null id is kept only if all ids in its group are null.
    """
    groups = materialize(group_near_duplicates(docs, shingle_words, max_distance))
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or("kept").alias("kept")
    )
    # Null or duplicate ids do not identify a single row, so their rows are resolved separately below.
    excluded = materialize(id_stats.filter("NOT kept OR rows > 1 OR doc_id IS NULL"))
    n_excluded, n_ambiguous = excluded.agg(F.count("*"), F.count_if("kept")).first()
    excluded_ids = excluded.select(F.col("doc_id").alias("listed_id"))
    excluded_ids = (
        F.broadcast(excluded_ids) if n_excluded <= MAX_BROADCAST_IDS else excluded_ids
    )
    docs_with_id = docs.filter(docs["doc_id"].isNotNull())
    deduplicated = docs_with_id.join(
        excluded_ids, docs["doc_id"] == excluded_ids["listed_id"], "left_anti"
    )
    if not n_ambiguous:
        return deduplicated
    leader_keys = _filter_by_ids(groups.filter("kept"), excluded.filter("kept"))
    leader_keys = leader_keys.select(
        F.struct("doc_id", "fingerprint").alias("key")
    ).distinct()
    join_key = F.struct(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    candidates = (
        _filter_by_ids(docs, excluded.filter("kept"))
        .select(join_key, F.struct("*"))
        .toDF("key", "row")
    )
    resolved = candidates.dropDuplicates(["key"]).join(leader_keys, "key", "left_semi")
    return deduplicated.union(resolved.select("row.*"))


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs use more blocks per join key to limit accidental bucket collisions. This affects
    only the cost, never the result.
    """
    blocks_per_key = 1
    while blocks_per_key < min(max_distance + 2, 64 - max_distance):
        if (
            n_fingerprints
            / 2 ** (64 * blocks_per_key / (blocks_per_key + max_distance))
            <= _TARGET_BUCKET_SIZE
        ):
            break
        blocks_per_key += 1
    n_blocks = blocks_per_key + max_distance
    bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [
        (1 << bounds[block + 1]) - (1 << bounds[block]) for block in range(n_blocks)
    ]
    masks = [
        sum(combination) for combination in combinations(block_masks, blocks_per_key)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    ids = ids.select(F.col("doc_id").alias("wanted_id"))
    return df.join(ids, df["doc_id"].eqNullSafe(ids["wanted_id"]), "left_semi")


def _find_near_duplicate_edges(
    distinct: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return spanning edges of the near-duplicate graph, without emitting every matching pair."""
    masks = F.array(
        *(
            F.lit(m).cast("long")
            for m in build_block_masks(distinct.count(), max_distance)
        )
    )
    masked = distinct.select(
        F.col("fingerprint").alias("item"), F.explode(masks).alias("mask")
    )
    # Hash collisions between buckets only add candidate pairs, which are verified anyway.
    bucket = F.xxhash64("mask", F.col("item").bitwiseAND(F.col("mask")))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in _iter_candidate_pairs(batch["left"], batch["right"]):
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield _spanning_edges(left[is_match], right[is_match])

    tiles = build_self_join_tiles(
        masked.select(bucket.alias("bucket"), "item"), ["bucket"], tile_size
    )
    tiles = tiles.filter((F.size("left") > 1) | (F.col("left") != F.col("right")))
    return tiles.mapInArrow(verify_candidates, "node long, parent long")


def _iter_candidate_pairs(
    left: pa.Array, right: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cross product of each tile as aligned arrays, in batches of bounded size."""
    left_values = left.flatten().to_numpy()
    right_values = right.flatten().to_numpy()
    left_sizes = left.value_lengths().to_numpy()
    right_sizes = right.value_lengths().to_numpy()
    pair_counts = np.repeat(right_sizes, left_sizes)
    right_starts = np.repeat(lengths_to_offsets(right_sizes)[:-1], left_sizes)
    batch_ids = np.cumsum(pair_counts, dtype=np.int64) // _PAIRS_PER_STEP
    for rows in np.split(
        np.arange(len(left_values)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        counts = pair_counts[rows]
        yield np.repeat(left_values[rows], counts), right_values[
            _ranges(right_starts[rows], counts)
        ]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def _spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = nodes[find_local_roots(len(nodes), *np.split(indices, 2))]
    non_root = parents != nodes
    return pa.RecordBatch.from_pydict(
        {"node": nodes[non_root], "parent": parents[non_root]}
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order, and the shingle count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    text_offsets = lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
    # Append one space to each word so that every shingle is a slice of the same buffer.
    buffer, word_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(words.filter(non_empty), "", " ")
    )
    shingle_sizes = np.minimum(np.diff(text_offsets), shingle_words)
    counts = np.where(shingle_sizes > 0, np.diff(text_offsets) - shingle_sizes + 1, 0)
    first_words = _ranges(text_offsets[:-1], counts)
    ends = word_offsets[first_words + np.repeat(shingle_sizes, counts)] - 1
    shingles = map(
        buffer.tobytes().__getitem__,
        map(slice, word_offsets[first_words].data, ends.data),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8", len(first_words)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
