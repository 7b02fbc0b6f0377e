"""Language identification with error-correcting output codes.

Each language has a binary codeword, and one logistic classifier over hashed character n-grams
predicts each bit. A text is assigned the language with the nearest codeword under loss-weighted
decoding (Escalera, Pujol and Radeva, 2010): each bit's loss is weighted by its classifier's
accuracy on that language.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.llm.texts import (
    Words,
    chunks,
    prevent_recomputation,
    map_chunks,
    sanitise_text,
    expand_struct,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_MAX_NGRAM_LENGTH = 4
_MAX_WORD_LENGTH = 10_000
_WORD_PATTERN = re.compile(rf"\S{{1,{_MAX_WORD_LENGTH}}}", re.ASCII)
# Sized so that a chunk's n-grams fit in the CPU cache.
_CACHE_CHUNK_BYTES = 8 << 10
_FEATURE_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Training excerpt lengths in characters, kept short so the model performs well on short texts.
_EXCERPT_LENGTHS = range(12, 120)
_VALIDATION_SHARE = 8
_DESCENT_STEPS = 30
_LEARNING_RATE = 0.5

# Cap the evidence at this many n-grams to avoid overconfidence on long texts in unknown languages.
_MAX_EVIDENCE_NGRAMS = 400


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` (+1/-1) and ``trust`` (decoding weights) have one row per language. ``weights``
    has one row per bit.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array, min_score_gap: float) -> pa.Array:
        margins, has_letters = self._margins(texts)
        scorable = has_letters & bool(self.languages)
        lang_indices = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        gap = np.zeros(len(texts))
        if scorable.any():
            probs = self.decode(margins[scorable])
            lang_indices[scorable] = probs.argmax(axis=1)
            ranked = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
            score[scorable], gap[scorable] = (
                ranked[:, -1],
                ranked[:, -1] - ranked[:, -2],
            )
        langs = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        cols = {
            "lang_pred": langs,
            "score": score,
            "ambiguous": ~scorable | (gap < min_score_gap),
        }
        return pa.RecordBatch.from_pydict(cols).to_struct_array()

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert bit margins to language probabilities using each codeword's weighted loss."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.codewords > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.codewords < 0)).T
        # Normalise by code distance: the bits in which two codewords differ are redundant evidence.
        losses *= len(self.weights) / max(code_distance(self.codewords), 1)
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def _margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-bit margins and a mask of the texts that contain a letter.

        N-grams never span words, so each distinct word is scored once. Words are weighted by the
        square root of their term frequency so that a heavily repeated phrase does not dominate.
        """
        words = _split_words(texts)
        word_chunks = chunks(words.distinct, _CACHE_CHUNK_BYTES)
        word_sums = np.hstack(
            [self._word_sums(chunk.to_pylist()) for chunk in word_chunks]
        )
        token_text_ids = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        pair_keys, counts = np.unique(
            token_text_ids << 32 | words.indices, return_counts=True
        )
        (text_ids, word_ids), sqrt_tf = np.divmod(pair_keys, 1 << 32), np.sqrt(counts)
        sums = np.array(
            [np.bincount(text_ids, row.take(word_ids) * sqrt_tf) for row in word_sums]
        )
        return (sums[1:] * _evidence_scale(sums[0])).T, sums[0] > 0

    def _word_sums(self, words: Sequence[str]) -> np.ndarray:
        """Return per-word totals: a row of n-gram counts, then a row of summed weights per bit."""
        features, word_ids = hash_ngrams(words)
        bit_sums = (
            np.bincount(word_ids, row.take(features), len(words))
            for row in self.weights
        )
        return np.array([np.bincount(word_ids, minlength=len(words)), *bit_sums])


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_size: int = 12_000,
) -> LanguageModel:
    """Train a model on the labelled rows that contain a letter, using one Spark task per bit.

    ``sample_size`` caps the number of training excerpts. It is split evenly across languages, so
    allow at least a thousand for each. Excerpts are sampled by hash from any position in the texts,
    so the model is independent of row order and duplicates. If no rows qualify, the model has no
    languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.select(
        F.col(label_col).cast("string").alias("lang"),
        sanitise_text(text_col).alias("text"),
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample = _sample_excerpts(labelled, sample_size)
    languages = sorted({lang for lang, _ in sample})
    lang_to_index = {lang: index for index, lang in enumerate(languages)}
    classes = np.array([lang_to_index[lang] for lang, _ in sample], np.int64)
    codewords = design_codewords(len(languages))
    excerpts = [excerpt for _, excerpt in sample]
    weights, accuracy = _train_bit_classifiers(
        docs.sparkSession, excerpts, classes, codewords
    )
    decoding_weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(languages, codewords, decoding_weights, weights)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score_gap: float = 0.2,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1) and ``ambiguous``, based only on the full text.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``, e.g. for an
    even mix of languages, a word shared between languages or an unknown script. Ties are broken
    alphabetically. Null texts and texts without letters are labelled ``und``, marked ambiguous and
    scored 0, as are all texts if the model has no languages. All rows are preserved, including
    duplicates, as are all columns except those with these three names. Does not shuffle.
    """
    result_type = "struct<lang_pred string, score double, ambiguous boolean>"

    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts, min_score_gap)

    prediction = map_chunks(sanitise_text(text_col), lambda: predict, result_type)
    return expand_struct(docs, prevent_recomputation(prediction))


def design_codewords(n_langs: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or pick the best of 32 dense random codes."""
    if n_langs < 2:
        return np.ones((n_langs, 0), np.int64)
    n_bits = math.ceil(10 * math.log2(n_langs))
    if 2 ** (n_langs - 1) <= n_bits:
        return 1 - 2 * (
            np.arange(1, 2 ** (n_langs - 1)) >> np.arange(n_langs)[:, None] & 1
        )
    balanced_code = np.tile(np.resize([1, -1], n_langs)[:, None], n_bits)
    rng = np.random.default_rng(n_langs)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(32)), key=code_distance
    )


def code_distance(codewords: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    n_langs, n_bits = codewords.shape
    agreement = codewords.astype(float) @ codewords.T
    return (
        int(n_bits - agreement[np.triu_indices(n_langs, 1)].max(initial=-n_bits)) // 2
    )


def hash_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature index and the source text index of each n-gram.

    N-grams are extracted from each run of letters, lower-cased and padded with a space at each end.
    """
    codepoints = np.frombuffer(
        "".join([f" {text} " for text in texts]).encode("utf-32-le"), np.uint32
    )
    text_ids = np.repeat(
        np.arange(len(texts)), np.fromiter(map(len, texts), np.int64) + 2
    )
    lowercase_map = np.bincount(codepoints).astype(np.uint32)
    for cp in np.flatnonzero(lowercase_map):
        lowercase_map[cp] = ord(chr(cp).lower()[0]) if chr(cp).isalpha() else 0
    symbols = lowercase_map[codepoints]
    is_letter = symbols > 0
    hashes = (symbols + 1) * _HASH_MULTIPLIER
    mask = is_letter
    features = [hashes[mask]]
    source_ids = [text_ids[mask]]
    for n in range(2, _MAX_NGRAM_LENGTH + 1):
        hashes = ((hashes ^ hashes >> 15)[:-1] + symbols[n - 1 :]) * _HASH_MULTIPLIER
        # A bigram needs at least one letter; longer n-grams allow non-letters only at their ends.
        mask = (
            is_letter[:-1] | is_letter[1:]
            if n == 2
            else mask[:-1] & is_letter[n - 2 : -1]
        )
        features.append(hashes[mask])
        source_ids.append(text_ids[: len(mask)][mask])
    return (np.concatenate(features) >> 32 - _FEATURE_BITS).astype(
        np.intp
    ), np.concatenate(source_ids)


def _split_words(texts: pa.Array) -> Words:
    """Tokenise on whitespace, splitting very long tokens (e.g. unspaced scripts) to cap memory."""
    tokens = pc.ascii_split_whitespace(texts)
    if pc.max(pc.binary_length(tokens.flatten())).as_py() >= _MAX_WORD_LENGTH:
        bounded_tokens = (
            _WORD_PATTERN.findall(text) or [""] for text in texts.to_pylist()
        )
        tokens = pa.array(bounded_tokens, pa.list_(pa.string()))
    return Words.of(tokens)


def _evidence_scale(ngram_counts: np.ndarray) -> np.ndarray:
    return np.sqrt(np.minimum(ngram_counts, _MAX_EVIDENCE_NGRAMS)) / np.maximum(
        ngram_counts, 1
    )


def _sample_excerpts(labelled: DataFrame, sample_size: int) -> list[tuple[str, str]]:
    counts_df = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = counts_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > min(MAX_LANGUAGES, sample_size):
        raise ValueError(
            "There are more labels than MAX_LANGUAGES or sample_size allow"
        )
    if not counts:
        return []
    quota = sample_size // len(counts)
    rates = F.create_map(
        *(F.lit(item) for lang, count in counts for item in (lang, quota / count))
    )
    # Excerpts per text: the language's sampling rate, rounded up or down based on the text's hash.
    n_draws = F.floor(rates[F.col("lang")] + F.pmod("seed", F.lit(1 << 40)) / (1 << 40))
    sampled = labelled.withColumn("seed", F.xxhash64("text")).filter(n_draws > 0)
    sampled = sampled.withColumn("draw", F.explode(F.sequence(F.lit(1), n_draws)))
    draw_hash = F.xxhash64("seed", "draw")
    length = _EXCERPT_LENGTHS.start + F.pmod(
        F.hash(draw_hash), F.lit(len(_EXCERPT_LENGTHS))
    )
    start = (
        F.pmod(draw_hash, F.greatest(F.length("text") - length, F.lit(0)) + 1).cast(
            "int"
        )
        + 1
    )
    excerpts = sampled.select(
        "lang", draw_hash.alias("luck"), F.substring("text", start, length)
    )
    row_num = F.row_number().over(Window.partitionBy("lang").orderBy("luck"))
    selected = (
        excerpts.distinct().withColumn("place", row_num).filter(F.col("place") <= quota)
    )
    return [(lang, excerpt) for lang, _, excerpt, _ in sorted(selected.collect())]


def _train_bit_classifiers(
    spark: SparkSession,
    excerpts: Sequence[str],
    classes: np.ndarray,
    codewords: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Train one classifier per bit and return the weights and per-language holdout accuracies."""
    n_langs, n_bits = codewords.shape
    if not n_bits:
        return np.zeros((0, 1 << _FEATURE_BITS), np.float32), np.ones((n_langs, 0))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, text_ids = hash_ngrams(excerpts)
        rank_in_class = np.arange(len(classes)) - np.searchsorted(classes, classes) + 1
        is_holdout = rank_in_class % _VALIDATION_SHARE == 0
        for bit in (bit for batch in batches for bit in batch["id"].to_pylist()):
            targets = codewords[classes, bit]
            weights, margins = _fit_logistic(
                features, text_ids, np.where(is_holdout, 0, targets)
            )
            n_correct = np.bincount(
                classes, is_holdout & (margins * targets > 0), n_langs
            )
            accuracy = (n_correct + 1) / (np.bincount(classes, is_holdout, n_langs) + 2)
            row = {"bit": bit, "weights": weights.tobytes(), "accuracy": accuracy}
            yield pa.RecordBatch.from_pylist([row])

    schema = "bit long, weights binary, accuracy array<double>"
    fitted = sorted(
        spark.range(0, n_bits, 1, n_bits).mapInArrow(train_partition, schema).collect()
    )
    weights = np.stack([np.frombuffer(row.weights, np.float32) for row in fitted])
    return weights, np.array([row.accuracy for row in fitted]).T


def _fit_logistic(
    features: np.ndarray, text_ids: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression by AdaGrad. Examples with target 0 are scored but not trained on."""
    scale = _evidence_scale(np.bincount(text_ids, minlength=len(targets)))
    weights = np.zeros(1 << _FEATURE_BITS)
    margins = np.zeros(len(targets))
    squared_grad_sum = np.full(len(weights), 1e-2)
    for _ in range(_DESCENT_STEPS):
        scaled_residuals = targets * scale * np.exp(-np.logaddexp(0, targets * margins))
        neg_grad = np.bincount(features, scaled_residuals[text_ids], len(weights))
        squared_grad_sum += neg_grad**2
        weights += _LEARNING_RATE * neg_grad / np.sqrt(squared_grad_sum)
        margins = scale * np.bincount(text_ids, weights[features], len(targets))
    return weights.astype(np.float32), margins
