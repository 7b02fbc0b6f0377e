"""Detect and redact secrets, using regexes for known formats and token efficiency for the rest.

A BPE vocabulary has long tokens for natural text but not for random strings. Words and names
average about three or more characters per token, while keys and passwords average fewer than two.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.texts import Kernel, prevent_recomputation, map_chunks, sanitise_text
from closebell.llm.vocabularies import SPLIT_PATTERN, read_ranks

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
PLACEHOLDER = "[REDACTED]"

_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""(?ai:{_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{14,}")
_HEX_RUN_PATTERN = re.compile("[0-9a-f]{16,}")
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"

# Digests and identifiers that may look random but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64}
         | [0-9a-f]{96} | [0-9a-f]{128} )                               # MD5, SHA-1 and SHA-2
    | (?: md5 | sha1 | sha256 | sha384 | sha512 ) - .+                  # subresource integrity
    | (?i: (?: [a-z0-9/_-]* [/_-] )? [0-9a-f]{8} (?: -[0-9a-f]{4} ){3} -[0-9a-f]{12} )  # UUID
    | [0-7] [0-9A-HJKMNP-TV-Z]{25}                                      # ULID
    | Qm [1-9A-HJ-NP-Za-km-z]{44}                                       # IPFS content id
    """,
    re.VERBOSE,
)
# Matches word-like strings: words, names and paths.
_WORDS_PATTERN = re.compile(
    r"[+/_-]*+(?:(?:[A-Z]{0,2}[a-z]++|[A-Z]*+)[0-9]*+(?:[+/_-]++|\Z))*+"
)
# Every candidate that is not word-like contains one of these character transitions.
_MIXED_CHARACTERS_PATTERN = re.compile("[a-z][A-Z]|[0-9][A-Za-z]|[A-Z]{3}[a-z]")
_DIGEST_LABEL_PATTERN = re.compile(
    r"(?i)\b(?:md5|sha-?\d+|blake\w+|checksum|digest|hash|etag|commit|integrity|base64)\W{1,5}\Z"
)
_LABEL_LOOKBEHIND_CHARS = 20

# Tokenize longer strings in windows, because BPE merging slows down on long runs.
_WINDOW_SIZE = 1024


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class EfficiencyTest:
    """Vocabulary and characters-per-token thresholds for classifying a string as random.

    Strings of at least ``min_length`` characters are random below ``max_ratio``. Stricter
    thresholds apply where ordinary words score closer to that limit: ``short_ratio`` covers lengths
    from ``short_length`` up to ``min_length``, and word-like strings are tested only on single-case
    runs of at least ``min_length`` letters, against ``letters_ratio``.
    """

    ranks: Mapping[bytes, int]
    min_length: int = 20
    max_ratio: float = 2.0
    short_length: int = 12
    short_ratio: float = 1.6
    letters_ratio: float = 1.9

    @classmethod
    def from_file(cls, path: str | Path, **thresholds) -> "EfficiencyTest":
        return cls(read_ranks(path), **thresholds)


def find_secrets(
    docs: DataFrame, efficiency_test: EfficiencyTest, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in a text.

    ``assign`` is a key name with a value of at least 12 characters, ``access`` is a cloud access
    key id, and ``hex`` is a run of at least 16 hex digits. These spans may overlap. ``random`` is a
    string that they do not fully cover, is not a known digest or identifier, and fails the token
    efficiency test. Offsets are in code points, end exclusive. Spans are sorted by start, then by
    kind in the order listed here.

    Null and empty texts have no secrets. All rows are preserved, including duplicates. No shuffle.
    """

    def make_kernel() -> Kernel:
        scanner = SecretScanner(efficiency_test)
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return lambda texts: pa.array(scanner.scan(texts), pa.list_(span_type))

    result_type = "array<struct<kind string, start long, end long>>"
    secrets = map_chunks(sanitise_text(text_col), make_kernel, result_type)
    return docs.withColumn("secrets", prevent_recomputation(secrets))


def redact_secrets(
    docs: DataFrame, efficiency_test: EfficiencyTest, text_col: str = "text"
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``PLACEHOLDER``, merging overlaps.

    Texts without secrets (including null and empty texts) and all other columns are unchanged.
    """

    def make_kernel() -> Kernel:
        scanner = SecretScanner(efficiency_test)

        def redact(texts: pa.Array) -> pa.Array:
            scanned = zip(texts, scanner.scan(texts), strict=True)
            redacted = [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in scanned
            ]
            return pa.array(redacted, pa.string())

        return redact

    redacted = map_chunks(sanitise_text(text_col), make_kernel, "string")
    return docs.withColumn(text_col, F.coalesce(redacted, text_col))


class SecretScanner:
    """Per-task scanner holding the compiled patterns and tokenizer."""

    def __init__(self, efficiency_test: EfficiencyTest):
        self.test = efficiency_test
        min_candidate_length = min(
            efficiency_test.short_length, efficiency_test.min_length
        )
        self.candidates = re.compile(
            f"{_KEY_CHARACTER}{{{min_candidate_length},}}={{0,2}}"
        )
        self.letter_runs = re.compile(
            f"[a-z]{{{efficiency_test.min_length},}}|[A-Z]{{{efficiency_test.min_length},}}"
        )
        self.encoding = tiktoken.Encoding(
            "secret-scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=efficiency_test.ranks,
            special_tokens={},
        )

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's secret spans. A single-pass regex prefilter rules out most texts."""
        patterns = (
            _ACCESS_KEY_PATTERN,
            _HEX_RUN_PATTERN,
            _MIXED_CHARACTERS_PATTERN,
            self.letter_runs,
        )
        prefilter = "|".join(
            [f"(?i:{_KEYWORDS})", *(pattern.pattern for pattern in patterns)]
        )
        texts_with_flags = zip(
            texts, pc.match_substring_regex(texts, prefilter).to_pylist(), strict=True
        )
        return [
            self.spans(text.as_py()) if needs_scan else []
            for text, needs_scan in texts_with_flags
        ]

    def spans(self, text: str) -> list[Span]:
        spans = list(_find_pattern_spans(text))
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        for match in self.candidates.finditer(text):
            if 0 in covered[match.start() : match.end()] and self._is_random(match):
                spans.append(Span(RANDOM_KIND, *match.span()))
        return sorted(spans, key=lambda span: span.start)

    def _is_random(self, match: re.Match) -> bool:
        value, start = match[0].rstrip("="), match.start()
        digest_label = _DIGEST_LABEL_PATTERN.search(
            match.string, max(start - _LABEL_LOOKBEHIND_CHARS, 0), start
        )
        if digest_label or _ALLOWLIST_PATTERN.fullmatch(value):
            return False
        efficiency_test = self.test
        if _WORDS_PATTERN.fullmatch(value):
            # Lowercase and skip sorted runs: capitals, alphabets and repeats all inflate token counts.
            runs = (run.lower() for run in self.letter_runs.findall(value))
            unsorted_runs = (run for run in runs if list(run) != sorted(run))
            return any(
                self._is_below(run, efficiency_test.letters_ratio)
                for run in unsorted_runs
            )
        is_short = len(value) < efficiency_test.min_length
        return self._is_below(
            value,
            efficiency_test.short_ratio if is_short else efficiency_test.max_ratio,
        )

    def _is_below(self, value: str, ratio: float) -> bool:
        windows = (
            value[start : start + _WINDOW_SIZE]
            for start in range(0, len(value), _WINDOW_SIZE)
        )
        n_tokens = sum(len(self.encoding.encode_ordinary(window)) for window in windows)
        return len(value) < min(ratio, self.test.max_ratio) * n_tokens


def _find_pattern_spans(text: str) -> Iterator[Span]:
    assignments = (
        m for m in _ASSIGNMENT_PATTERN.finditer(text) if len(m[1]) >= _MIN_VALUE_LENGTH
    )
    matches_by_kind = (
        assignments,
        _ACCESS_KEY_PATTERN.finditer(text),
        _HEX_RUN_PATTERN.finditer(text),
    )
    for kind, matches in zip(PATTERN_KINDS, matches_by_kind, strict=True):
        yield from (Span(kind, *match.span()) for match in matches)


def _redact_spans(text: str, spans: list[Span]) -> str:
    segments, position = [], 0
    for _, start, end in spans:
        if start >= position:
            segments.append(text[position:start])
        position = max(position, end)
    return PLACEHOLDER.join([*segments, text[position:]])
