"""Detect licence texts and notices by matching word bigrams to templates with the Dice coefficient.

A licence is usually a small part of its document, so templates are compared with spans that start
and end with a template bigram. Sets of sizes a and b have a coefficient of at most
2 min(a, b) / (a + b), so most templates can be pruned for a given text by size alone.
"""

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from itertools import compress, count, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from closebell.llm.license_templates import Template, common_templates
from closebell.llm.texts import prevent_recomputation, map_chunks, sanitise_text

DICE_THRESHOLD = 0.8

_WORD_PATTERN = re.compile(r"[^\W_]+")

# Spelling variants treated as equivalent when matching licences.
_SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "https": "http",
    "noderivs": "noderivatives",
    "&": " and ",
}

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "dice": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)

Bigram = tuple[str, str]


class Match(NamedTuple):
    license: str
    dice: float
    start: int
    end: int


class _CandidateMatch(NamedTuple):
    """A match against the template at index ``number``. Candidates sort best first."""

    rank: tuple[float, int, str]
    number: int
    match: Match


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[Template] | None = None,
    threshold: float = DICE_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``matches`` in each full text, plus the ``license`` and ``dice`` of the best match.

    A match is a span of the normalised text, from word ``start`` to word ``end`` (exclusive), whose
    Dice coefficient with a template is at least ``threshold``. Matches do not overlap. Those with a
    higher evidence score take precedence and are listed first, so a full licence text outranks a
    notice it contains. Ties are broken by start position, then by identifier. ``templates`` are
    (identifier, text) pairs and default to ``common_templates()``.

    Null and empty texts get no matches, a null licence and a null coefficient. All rows are
    preserved, including duplicates, as are all columns except those with these three names. Does
    not shuffle.
    """
    matcher = LicenseMatcher(
        common_templates() if templates is None else templates, threshold
    )

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.matches(text) for text in texts.to_pylist()], _MATCHES_TYPE
        )

    matches = map_chunks(
        sanitise_text(text_col),
        lambda: scan,
        from_arrow_type(_MATCHES_TYPE).simpleString(),
    )
    best_match = F.get("matches", 0)
    return docs.withColumn("matches", prevent_recomputation(matches)).withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )


def normalised_words(text: str) -> list[str]:
    """Split text into alphanumeric tokens, normalising Unicode, case and spelling variants."""
    text = unicodedata.normalize("NFKC", text).lower()
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = text.replace(variant, canonical)
    return _WORD_PATTERN.findall(text)


class LicenseMatcher:
    """Match texts against size-sorted templates using an inverted index of bigrams."""

    def __init__(self, templates: Iterable[Template], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        counts = (
            (name, Counter(pairwise(normalised_words(text))))
            for name, text in templates
        )
        self.templates = sorted(
            (pair for pair in counts if pair[1]), key=lambda pair: len(pair[1])
        )
        self.threshold = threshold
        # Size bound: the minimum bigram overlap with each template needed to reach the threshold.
        min_overlap_ratio = threshold / (2 - threshold)
        self.needed = [
            min_overlap_ratio * len(bigrams) - 1e-9 for _, bigrams in self.templates
        ]
        # Maximum number of non-template bigrams in a span, even if it contains the whole template.
        max_extra_ratio = 2 * (1 - threshold) / threshold
        self.spare = [
            max_extra_ratio * len(bigrams) + 1e-9 for _, bigrams in self.templates
        ]
        inverted_index = defaultdict(list)
        for template_idx, (_, bigrams) in enumerate(self.templates):
            for bigram in bigrams:
                inverted_index[bigram].append(template_idx)
        self.holders = dict(inverted_index)

    def matches(self, text: str) -> list[Match]:
        words = normalised_words(text)
        positions = self._places(words)
        heap = [
            candidate
            for template_idx in self.candidates(set(positions))
            for start, limit in self._ranges(positions, template_idx)
            if (candidate := self._strongest(words, template_idx, start, limit))
        ]
        heapify(heap)
        covered, accepted = bytearray(len(words)), []
        while heap:
            _, template_idx, match = heappop(heap)
            if (overlap_start := covered.find(1, match.start, match.end)) < 0:
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                accepted.append(match)
            elif truncated := self._strongest(
                words, template_idx, match.start, overlap_start
            ):
                heappush(heap, truncated)
        return accepted

    def candidates(self, bigrams: set[Bigram]) -> list[int]:
        """Return the indices of templates that meet the size bound and minimum bigram overlap."""
        max_idx = bisect_right(self.needed, len(bigrams)) - 1
        postings = map(self.holders.__getitem__, bigrams)
        eligible = [
            idx
            for indices in postings
            for idx in indices[: bisect_right(indices, max_idx)]
        ]
        if not eligible:
            return []
        return [
            idx
            for idx, n_shared in Counter(eligible).items()
            if n_shared >= self.needed[idx]
        ]

    def _places(self, words: Sequence[str]) -> dict[Bigram, list[int]]:
        """Map each bigram that occurs in any template to its positions in ``words``."""
        positions = defaultdict(list)
        for pos in compress(count(), map(self.holders.__contains__, pairwise(words))):
            positions[words[pos], words[pos + 1]].append(pos)
        return positions

    def _ranges(
        self, positions: dict[Bigram, list[int]], template_idx: int
    ) -> list[tuple[int, int]]:
        """Return the (start, limit) word offsets of each possible match with a template."""
        _, template = self.templates[template_idx]
        hits = sorted(pos for bigram in template for pos in positions.get(bigram, ()))
        starts = hits[: len(hits) - math.ceil(self.needed[template_idx]) + 1]
        return [(start, hits[-1] + 2) for start in starts]

    def _strongest(
        self, words: Sequence[str], template_idx: int, start: int, limit: int
    ) -> _CandidateMatch | None:
        """Return the highest-scoring match that starts at word ``start`` and ends by ``limit``.

        The search stops once no longer span can reach the threshold, or once the first bigram
        occurs more often than in the template. A later start is then at least as good, and the
        runtime stays linear in the length of the text.
        """
        name, template = self.templates[template_idx]
        first_bigram = (words[start], words[start + 1])
        max_extra = self.spare[template_idx]
        seen = {}
        n_shared = 0
        best_score = -math.inf
        best_match = None
        for pos in range(start, limit - 1):
            bigram = words[pos], words[pos + 1]
            seen[bigram] = occurrences = seen.get(bigram, 0) + 1
            if occurrences <= template.get(bigram, 0):
                n_shared += occurrences == 1
                total = len(seen) + len(template)
                score = 2 * n_shared - self.threshold * total
                if (
                    score >= best_score
                    and (dice := 2 * n_shared / total) >= self.threshold
                ):
                    best_score = score
                    best_match = Match(name, dice, start, pos + 2)
            elif bigram == first_bigram or len(seen) - n_shared > max_extra:
                break
        return (
            _CandidateMatch((-best_score, start, name), template_idx, best_match)
            if best_match
            else None
        )
