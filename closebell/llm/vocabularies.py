"""Pretrained tokenizer vocabularies, loaded on the driver and serialized with each task.

Token ids are packed into binary values of little-endian unsigned 32-bit integers, the format that
training data loaders memory-map.
"""

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from closebell.llm.texts import Kernel, Words, binary_array, lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization pattern that GPT-2 style tokenizers apply before byte-pair merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REMEMBERED_BYTES = 24 << 20
_TRAILING_PUNCTUATION = ".,;:!?"
_COMMON_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


class Tokenizer(Protocol):
    def encoder(self) -> Kernel:
        """Return a function that encodes non-null texts as token ids, for use within one task."""


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Resolve a file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file as a mapping from token to rank, which is also the token id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


@dataclass(frozen=True)
class WordTokenizer:
    """Wrapper for a ``tokenizers`` model that discards whitespace and encodes words independently.

    A word's ids do not depend on adjacent words or trailing punctuation, so each task can encode a
    word once and cache the result. Special token strings in the text are encoded as those special
    tokens, matching the library's behaviour.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> "WordTokenizer":
        """Load a ``tokenizer.json``, rejecting it if per-word encoding would change the ids."""
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        sample = "".join(
            f"{_COMMON_LETTERS}{mark} \tWord{mark}\n" for mark in _TRAILING_PUNCTUATION
        )
        expected = _pack_token_ids(
            [tokenizer.encode(sample, add_special_tokens=False).ids]
        )
        if (
            not tokenizer.pre_tokenizer
            or _WordEncoder(tokenizer)(pa.array([sample])) != expected
        ):
            raise ValueError(
                f"{path} does not encode words independently of white space"
            )
        return cls(tokenizer.to_str())

    def encoder(self) -> Kernel:
        return _WordEncoder(tokenizers.Tokenizer.from_str(self.definition))


class _WordEncoder:
    """Encoder with a bounded word cache. It never evicts, as frequent words tend to come early."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self.tokenizer = tokenizer
        self.spellings = {
            ord(letter): self._as_the_model_sees(letter) for letter in _COMMON_LETTERS
        }
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_split_whitespace(texts.cast(pa.string())))
        ends_in_punct = pc.match_substring_regex(
            words.distinct, f"[{_COMMON_LETTERS}][{_TRAILING_PUNCTUATION}]$"
        )
        spaced = pc.binary_replace_slice(words.distinct, -1, -1, " ")
        parts = Words.of(
            pc.ascii_split_whitespace(pc.if_else(ends_in_punct, spaced, words.distinct))
        )
        return words.spell(parts.spell(self._recall(parts.distinct)))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids for distinct words, encoding only the cache misses."""
        indices = np.full(len(words), -1)
        matches = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(indices < 0)
        is_alpha = np.array(
            pc.match_substring_regex(words.take(misses), f"^[{_COMMON_LETTERS}]+$")
        )
        alpha = words.take(misses[is_alpha])
        others = words.take(misses[~is_alpha])
        indices[np.append(misses[is_alpha], misses[~is_alpha])] = len(
            self.words
        ) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self.ids, self._encode_letters(alpha), self._encode_any(others)]
        )
        if self.words.nbytes + words.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
            self.words, self.ids = pa.concat_arrays([self.words, alpha, others]), ids
        return ids.take(indices)

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        """Encode words of common letters, skipping pre-tokenization (two thirds of encode time)."""
        tokenize = self.tokenizer.model.tokenize
        normalised = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self.spellings)
            .split()
        )
        return _pack_token_ids(
            [[token.id for token in tokenize(word)] for word in normalised]
        )

    def _encode_any(self, words: pa.Array) -> pa.Array:
        encode = self.tokenizer.encode
        return _pack_token_ids(
            [encode(word, add_special_tokens=False).ids for word in words.to_pylist()]
        )

    def _as_the_model_sees(self, letter: str) -> str:
        if self.tokenizer.normalizer:
            letter = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(
            part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )


def _pack_token_ids(ids: Sequence[Sequence[int]]) -> pa.Array:
    lengths = np.fromiter(map(len, ids), np.int64)
    return binary_array(
        np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
        lengths_to_offsets(lengths),
    )
