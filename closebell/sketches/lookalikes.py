"""Find listings with different symbols but similar returns: likely duplicates, aliases or trackers.

Random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) assigns each return vector to one
bucket per band. The band count gives a pair at the similarity threshold a 99.5% chance of sharing a
bucket. Each band shuffles a 64-byte signature instead of the full vector. Signatures determine each
listing's top candidate, which is then verified against the vectors. Listings that fail
verification, or have no candidate in their block of an oversized bucket, are compared by signature
across all blocks of their buckets. Exact cosine similarity is computed only for listings on either
side of a signature match.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from closebell.functions.prices import RETURN_CLIP
from closebell.operators.skew import Groups
from closebell.operators.vectors import (
    BLOCK_SIZE,
    MIN_RETURNS,
    collect_day_axis,
    local_day_axis,
    dense,
    split_batches,
    build_return_vectors,
    with_blocks,
)
from closebell.sources.scratch import materialize
from closebell.tables import LISTING

_MISS_RATE = 0.005
_MIN_BITS = 2
_SEED = 20_221_003
_SIGNATURE_BITS = 512
# Tolerance in standard deviations. A pair at the threshold exceeds it in 3 of 100,000 cases.
_SIGNATURE_SLACK = 4
# Block size multiplier for signature comparisons, as signatures are much smaller than vectors.
_SIGNATURE_BLOCKS = 16
_MATCH_SCHEMA = (
    "se string, symbol string, match_se string, match_symbol string, similarity double"
)


def approx_similar_listings(
    history: DataFrame, min_similarity: float = 0.9, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return at most one match per listing, from any exchange, with its exact cosine similarity."""
    is_nonzero = F.exists("returns", lambda value: value != 0)
    vectors = materialize(
        build_return_vectors(history).filter(
            (F.size("days") >= MIN_RETURNS) & is_nonzero
        )
    )
    hashed = materialize(_compute_signatures(vectors, min_similarity, block_size // 2))
    entries = hashed.withColumn("bucket", F.explode("buckets")).drop("buckets")
    candidates = materialize(
        _find_candidates(with_blocks(entries, ["bucket"], block_size), min_similarity)
    )
    verified_matches = materialize(
        _verify_top_candidates(candidates, vectors, min_similarity)
    )

    bucket_members = candidates.select("bucket", *LISTING)
    unmatched = materialize(bucket_members.join(verified_matches, LISTING, "left_anti"))
    if unmatched.isEmpty():
        return verified_matches
    fallback_candidates = materialize(
        _filter_cross_block_candidates(
            unmatched, bucket_members, hashed, min_similarity, block_size
        )
    )
    if fallback_candidates.isEmpty():
        return verified_matches
    probes = fallback_candidates.filter("is_probe")
    targets = fallback_candidates.filter("NOT is_probe")
    fallback_matches = _match_across(
        probes, targets, vectors, min_similarity, block_size
    )
    return verified_matches.union(_best_of(fallback_matches))


def choose_lsh_params(
    listings: int, min_similarity: float, bucket_size: int
) -> tuple[int, int]:
    """Return the band count and bits per band for the target bucket size and false negative rate."""
    bits = max(math.ceil(math.log2(max(listings, 1) / bucket_size)), _MIN_BITS)
    collision_prob = (1 - math.acos(min_similarity) / math.pi) ** bits
    return (
        math.ceil(math.log(_MISS_RATE) / math.log(max(1 - collision_prob, _MISS_RATE))),
        bits,
    )


def _compute_signatures(
    vectors: DataFrame, min_similarity: float, bucket_size: int
) -> DataFrame:
    """Compute each listing's ``signature`` and ``buckets`` from independent sets of hyperplanes."""
    axis = collect_day_axis(vectors)
    bands, bits = choose_lsh_params(vectors.count(), min_similarity, bucket_size)

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (len(axis), _SIGNATURE_BITS + bands * bits)
        planes = np.random.default_rng(_SEED).standard_normal(shape)
        for block in split_batches(batches):
            signature_bits, band_bits = np.hsplit(
                _to_normalized_matrix(block, axis) @ planes > 0, [_SIGNATURE_BITS]
            )
            signatures = pa.array(
                map(bytes, np.packbits(signature_bits, axis=1)), pa.binary()
            )
            band_hashes = band_bits.reshape(-1, bands, bits) @ (1 << np.arange(bits))
            buckets = pa.array(
                list(band_hashes + (np.arange(bands) << bits)), pa.list_(pa.int64())
            )
            columns = [*block.select(LISTING).columns, signatures, buckets]
            yield pa.record_batch(columns, [*LISTING, "signature", "buckets"])

    return vectors.mapInArrow(
        hash_vectors, "se string, symbol string, signature binary, buckets array<long>"
    )


def _unpack_signatures(entries: pa.Table) -> np.ndarray:
    """Unpack binary signatures into a matrix of 1 and -1, with one row per entry."""
    packed = np.frombuffer(b"".join(entries["signature"].to_pylist()), np.uint8)
    return 2 * np.unpackbits(packed).reshape(-1, _SIGNATURE_BITS).astype(np.float32) - 1


def _min_signature_agreement(min_similarity: float) -> float:
    """Return the minimum normalized dot product of two signatures for a candidate match."""
    mismatch_prob = math.acos(min_similarity) / math.pi
    return 1 - 2 * (
        mismatch_prob
        + _SIGNATURE_SLACK
        * math.sqrt(mismatch_prob * (1 - mismatch_prob) / _SIGNATURE_BITS)
    )


def _find_candidates(blocked: DataFrame, min_similarity: float) -> DataFrame:
    """Return entries that may match within their bucket, with the top candidate in their block."""

    def filter_block(block: pa.Table) -> pa.Table:
        signs = _unpack_signatures(block)
        nearest = _nearest_of_other_symbols(
            block, block, signs @ signs.T / _SIGNATURE_BITS
        )
        is_near = nearest["similarity"].to_numpy() >= _min_signature_agreement(
            min_similarity
        )
        with_bucket = nearest.append_column("bucket", block["bucket"])
        flagged = with_bucket.append_column("is_near", [is_near])
        return flagged.filter(is_near | (block["blocks"].to_numpy() > 1))

    # Repartition explicitly, or the join on bucket would leave all of a bucket's blocks in one task.
    grouped = blocked.repartition("bucket", "block").groupBy("bucket", "block")
    return grouped.applyInArrow(
        filter_block, f"{_MATCH_SCHEMA}, bucket long, is_near boolean"
    )


def _verify_top_candidates(
    candidates: DataFrame, vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep each listing's top candidate if its exact cosine similarity meets the threshold."""
    match_key = ["match_se", "match_symbol"]
    top_candidates = materialize(
        _best_of(candidates.filter("is_near")).drop("similarity")
    )
    match_vectors = vectors.toDF(*match_key, "match_days", "match_returns")
    pairs = Groups.measure(top_candidates, match_key, MIN_RETURNS).join(
        top_candidates, match_vectors, LISTING
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            match_block = pa.table(
                {"days": block["match_days"], "returns": block["match_returns"]}
            )
            axis = local_day_axis(block, match_block)
            cosines = np.minimum(
                (
                    _to_normalized_matrix(block, axis)
                    * _to_normalized_matrix(match_block, axis)
                ).sum(axis=1),
                1,
            )
            scored = block.select([*LISTING, *match_key]).append_column(
                "similarity", cosines
            )
            yield scored.filter(cosines >= min_similarity)

    return pairs.join(vectors, LISTING).mapInArrow(verify_pairs, _MATCH_SCHEMA)


def _filter_cross_block_candidates(
    probes: DataFrame,
    targets: DataFrame,
    hashed: DataFrame,
    min_similarity: float,
    block_size: int,
) -> DataFrame:
    """Return the probes and targets that share a bucket and have similar signatures."""
    min_dot_product = _min_signature_agreement(min_similarity) * _SIGNATURE_BITS

    def filter_block_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        left_symbols, right_symbols = _encode_symbols(left, right)
        right_signs = _unpack_signatures(right).T
        left_mask = np.zeros(left.num_rows, bool)
        right_mask = np.zeros(right.num_rows, bool)
        for start in range(0, left.num_rows, block_size):
            chunk = slice(start, start + block_size)
            is_near = _unpack_signatures(left[chunk]) @ right_signs >= min_dot_product
            is_near &= np.not_equal.outer(left_symbols[chunk], right_symbols)
            left_mask[chunk] = is_near.any(axis=1)
            right_mask |= is_near.any(axis=0)
        candidates = pa.concat_tables(
            [left.filter(left_mask), right.filter(right_mask)]
        )
        is_probe = np.arange(candidates.num_rows) < left_mask.sum()
        return candidates.select(["bucket", *LISTING]).append_column(
            "is_probe", [is_probe]
        )

    signatures = hashed.select(*LISTING, "signature")
    schema = "bucket long, se string, symbol string, is_probe boolean"
    signature_block_size = block_size * _SIGNATURE_BLOCKS
    return _compare_block_pairs(
        probes, targets, signatures, signature_block_size, filter_block_pair, schema
    ).distinct()


def _match_across(
    probes: DataFrame,
    targets: DataFrame,
    vectors: DataFrame,
    min_similarity: float,
    block_size: int,
) -> DataFrame:
    """Find each probe's best match per target block in its bucket, by exact cosine similarity."""

    def match_block_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        return _find_best_matches(left, right, min_similarity)

    return _compare_block_pairs(
        probes, targets, vectors, block_size, match_block_pair, _MATCH_SCHEMA
    )


def _compare_block_pairs(
    probes: DataFrame,
    targets: DataFrame,
    features: DataFrame,
    block_size: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each probe with every target in its bucket, one block pair per task.

    Blocks are assigned using only the keys, and ``features`` are joined last. A symbol with enough
    listings to span multiple blocks gets dedicated blocks. These are never compared with each
    other, because listings with the same symbol cannot match.
    """
    probes, targets = (
        _assign_blocks_by_symbol(df.select("bucket", *LISTING), block_size)
        for df in (probes, targets)
    )
    probe, target = F.col("probe"), F.col("target")
    probes = probes.withColumnRenamed("part", "probe")
    targets = targets.withColumnRenamed("part", "target")
    block_pairs = materialize(
        probes.select("bucket", probe)
        .distinct()
        .join(targets.select("bucket", target).distinct(), "bucket")
        .filter((probe["camp"] != target["camp"]) | (probe["camp"] == ""))
    )

    def group_by_block_pair(entries: DataFrame, side: str) -> GroupedData:
        paired = entries.join(block_pairs, ["bucket", side]).select(
            *block_pairs.columns, *LISTING
        )
        with_features = paired.join(features, LISTING)
        # Re-alias the columns to avoid ambiguous references, as both sides join the same features.
        return with_features.toDF(*with_features.columns).groupBy(*block_pairs.columns)

    left = group_by_block_pair(probes, "probe")
    right = group_by_block_pair(targets, "target")
    return left.cogroup(right).applyInArrow(compare, schema)


def _assign_blocks_by_symbol(entries: DataFrame, block_size: int) -> DataFrame:
    """Add a ``part`` struct with each entry's symbol group (``camp``) and block in that group.

    A symbol that spans multiple blocks gets its own group; all other symbols share one.
    """
    symbol_group = F.when(F.col("blocks") > 1, F.col("symbol")).otherwise("")
    by_symbol = with_blocks(entries, ["bucket", "symbol"], block_size)
    with_group = by_symbol.select(*entries.columns, symbol_group.alias("camp"))
    blocked = with_blocks(with_group, ["bucket", "camp"], block_size)
    return materialize(
        blocked.select(*entries.columns, F.struct("camp", "block").alias("part"))
    )


def _best_of(matches: DataFrame) -> DataFrame:
    best = F.max(F.struct("similarity", "match_se", "match_symbol")).alias("best")
    best_matches = matches.groupBy(*LISTING).agg(best)
    return best_matches.select(
        *LISTING, "best.match_se", "best.match_symbol", "best.similarity"
    )


def _find_best_matches(
    probes: pa.Table, targets: pa.Table, min_similarity: float
) -> pa.Table:
    axis = local_day_axis(probes, targets)
    cosines = (
        _to_normalized_matrix(probes, axis) @ _to_normalized_matrix(targets, axis).T
    )
    nearest = _nearest_of_other_symbols(probes, targets, cosines)
    return nearest.filter(nearest["similarity"].to_numpy() >= min_similarity)


def _encode_symbols(
    probes: pa.Table, targets: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    symbols = pa.chunked_array([*probes["symbol"].chunks, *targets["symbol"].chunks])
    codes = symbols.combine_chunks().dictionary_encode().indices.to_numpy()
    return codes[: probes.num_rows], codes[probes.num_rows :]


def _nearest_of_other_symbols(
    probes: pa.Table, targets: pa.Table, scores: np.ndarray
) -> pa.Table:
    scores[np.equal.outer(*_encode_symbols(probes, targets))] = -np.inf
    similarity = np.minimum(scores.max(axis=1), 1).astype(float)
    matches = targets.select(LISTING).take(scores.argmax(axis=1))
    columns = [*probes.select(LISTING).columns, *matches.columns, similarity]
    return pa.table(columns, names=[*LISTING, "match_se", "match_symbol", "similarity"])


def _to_normalized_matrix(
    vectors: pa.Table | pa.RecordBatch, axis: np.ndarray
) -> np.ndarray:
    matrix = np.clip(dense(vectors, axis), -RETURN_CLIP, RETURN_CLIP)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
