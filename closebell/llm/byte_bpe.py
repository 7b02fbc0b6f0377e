"""Byte-level BPE encoding and decoding on padded numpy matrices.

The distinct pieces in a chunk of texts are bucketed by length, and each bucket becomes one padded
matrix of token IDs. At each step, every row merges its leftmost lowest-ranked pair, using a hash
table of pair ranks. Remaining tokens then shift left, and finished rows are removed from the matrix.
"""

import heapq
import sys
from collections.abc import Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.texts import (
    Kernel,
    Words,
    binary_array,
    lengths_to_offsets,
    prevent_recomputation,
    concatenate_runs,
    map_chunks,
    get_bytes_and_offsets,
    sanitise_text,
)
from closebell.llm.vocabularies import SPLIT_PATTERN, TOKEN_ID_DTYPE, read_ranks

# Matrix merging is quadratic in row width, so pieces longer than the last width use a heap.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

# Sentinel used as the padding ID and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def encode_texts(
    docs: DataFrame, tokenizer: "ByteBpe", text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each full text, matching tiktoken's ``encode_ordinary``.

    Null and empty texts produce no tokens. Ties between pairs merge leftmost first. All rows,
    including duplicates, and all other columns are preserved. Does not shuffle.
    """
    ids = map_chunks(sanitise_text(text_col), tokenizer.encoder, "binary")
    n_tokens = (F.octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return docs.withColumn("token_ids", prevent_recomputation(ids)).withColumn(
        "n_tokens", n_tokens
    )


def decode_tokens(
    df: DataFrame, tokenizer: "ByteBpe", ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from the token IDs. Null gives empty bytes.

    The result is binary because a token sequence may end mid-character. An out-of-vocabulary ID
    raises an error.
    """
    ids = F.coalesce(ids_col, F.lit(b""))
    return df.withColumn("decoded", map_chunks(ids, lambda: tokenizer.decode, "binary"))


class PairRankTable:
    """A vectorised linear-probing hash table mapping ID pairs to the rank of their merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self.bits = (3 * len(ranks) + 1).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self.keys[slots] < 0
            self.keys[slots[is_free]] = keys[is_free]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left.ravel(), right.ravel())
        collisions = np.flatnonzero(self._taken_by_others(slots, keys))
        while len(collisions):
            slots[collisions] = self._next(slots[collisions])
            collisions = collisions[
                self._taken_by_others(slots[collisions], keys[collisions])
            ]
        return self.ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * _GOLDEN_RATIO >> 64 - self.bits).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self.keys) - 1)

    def _taken_by_others(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self.keys[slots]
        return (stored_keys != keys) & (stored_keys >= 0)


class ByteBpe:
    """A byte-level BPE tokenizer that splits text with a regex and uses ranks as token IDs.

    To match tiktoken, letters and digits newer than its Unicode tables are treated as symbols.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self.pattern = regex.compile(pattern)
        self.too_new = _find_characters_unknown_to_tiktoken()
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = PairRankTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        return cls(read_ranks(path), pattern)

    def encoder(self) -> Kernel:
        return self.encode

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = Words.of(pa.array(self.split(texts), pa.list_(pa.string())))
        return pieces.spell(self._encode_pieces(pieces.distinct.cast(pa.binary())))

    def split(self, texts: pa.Array) -> list[list[str]]:
        """Split each text into the pieces matched by the pattern."""
        unknown_pattern = f"[{self.too_new}]"
        if not (
            self.too_new and pc.match_substring_regex(texts, unknown_pattern).true_count
        ):
            return [self.pattern.findall(text) for text in texts.to_pylist()]
        masked_texts = pc.replace_substring_regex(
            texts, unknown_pattern, "\N{REPLACEMENT CHARACTER}"
        )
        return [
            [
                text[match.start() : match.end()]
                for match in self.pattern.finditer(masked)
            ]
            for text, masked in zip(
                texts.to_pylist(), masked_texts.to_pylist(), strict=True
            )
        ]

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("Token ids must be whole 32-bit integers")
        ids = data.view(TOKEN_ID_DTYPE)
        if (
            ids.max(initial=0) >= len(self.tokens)
            or (tokens := self.tokens.take(ids)).null_count
        ):
            raise ValueError("A token id is not in the vocabulary")
        return concatenate_runs(tokens, offsets // TOKEN_ID_DTYPE.itemsize)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. An exact vocabulary match is one token, even if no merges produce it."""
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        known_indices = np.flatnonzero(vocab_ids >= 0)
        order = [known_indices]
        encoded = [
            binary_array(
                vocab_ids[known_indices].astype(TOKEN_ID_DTYPE),
                np.arange(len(known_indices) + 1),
            )
        ]
        buckets = np.searchsorted(BUCKET_WIDTHS, pc.binary_length(pieces).to_numpy())
        for bucket in np.unique(buckets[vocab_ids < 0]):
            piece_indices = np.flatnonzero((buckets == bucket) & (vocab_ids < 0))
            merge = (
                self._merge_in_matrix
                if bucket < len(BUCKET_WIDTHS)
                else self._merge_singly
            )
            order.append(piece_indices)
            encoded.append(merge(pieces.take(piece_indices)))
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(order)))

    def _merge_in_matrix(self, pieces: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(pieces)
        lengths = np.diff(offsets)
        # The last column is always padding, so it also serves as the left neighbour of the first.
        ids = np.full((len(pieces), lengths.max() + 1), _NO_RANK, np.int32)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self.byte_ids[data]
        ranks = self.pairs.lookup(ids, np.roll(ids, -1, axis=1))
        output_ids = np.full_like(ids, _NO_RANK)
        piece_indices = np.arange(len(ids))
        while len(piece_indices):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            if not (active := merged_ids != _NO_RANK).all():
                output_ids[piece_indices[~active], : ids.shape[1]] = ids[~active]
                ids = ids[active]
                ranks = ranks[active]
                piece_indices = piece_indices[active]
                merge_pos = merge_pos[active]
                merged_ids = merged_ids[active]
            prefix_mask = np.arange(ids.shape[1] - 1) <= merge_pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask, ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(merge_pos))
            ids[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos] = self.pairs.lookup(
                merged_ids, ids[rows, merge_pos + 1]
            )
            ranks[rows, merge_pos - 1] = self.pairs.lookup(
                ids[rows, merge_pos - 1], merged_ids
            )
        is_token = output_ids != _NO_RANK
        return binary_array(
            output_ids[is_token].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(is_token.sum(axis=1)),
        )

    def _merge_singly(self, pieces: pa.Array) -> pa.Array:
        ranks = {token: rank for rank, token in enumerate(self.tokens.to_pylist())}
        encoded = (_merge_from_heap(piece, ranks) for piece in pieces.to_pylist())
        return pa.array(
            [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in encoded], pa.binary()
        )


@cache
def _find_characters_unknown_to_tiktoken() -> str:
    """Return the letters and digits recognised by ``regex`` but not by the installed tiktoken."""
    pattern = r"[\p{L}\p{N}]"
    regex_chars = regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    ranks = {bytes([byte]): byte for byte in range(256)}
    # A tiktoken encoding drops any characters that its pattern does not match.
    encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    tiktoken_chars = encoding.decode(encoding.encode_ordinary("".join(regex_chars)))
    return "".join(sorted(set(regex_chars).difference(tiktoken_chars)))


def _merge_from_heap(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one long piece in O(n log n), with the same merge order as the matrix version."""
    size = len(piece)
    # Linked list indexed by start offset: each token's end (0 once merged away) and its predecessor.
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int, end: int) -> None:
        if (rank := ranks.get(piece[start:end])) is not None:
            heapq.heappush(heap, (rank, start, end))

    for start in range(size - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if 0 < middle < size and ends[middle] == end:
            ends[start], ends[middle], previous[end] = end, 0, start
            if start:
                push_candidate(previous[start], end)
            if end < size:
                push_candidate(start, ends[end])
    return [
        ranks[piece[start:end]] for start, end in pairwise([0, *filter(None, ends)])
    ]
