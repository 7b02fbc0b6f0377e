"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece longer than 1/(k+1) of a sequence and at most 1/k of it belongs to size class k, and a
sequence of that class holds exactly k pieces. No sorting, coordination or shuffle is needed: each
task packs its own documents as it reads them, with one open sequence per class.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebell.llm.texts import chunks, sanitise_text, use_small_batches
from closebell.llm.vocabularies import TOKEN_ID_DTYPE, Tokenizer

_BYTES_PER_TOKEN = TOKEN_ID_DTYPE.itemsize
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``classes`` is the number of size classes; the last packs all shorter pieces using next-fit.
    ``max_slack`` is the fraction of its slot that a piece may leave unused. Above that, the piece
    is split so that its prefix exactly fills a slot of the next class. With ``max_slack=1``, only
    documents longer than a sequence are split, at the cost of about one sixth padding.
    """

    capacity: int = 4096
    classes: int = 32
    max_slack: float = 1 / 32
    end_id: int = 2
    pad_id: int = 0

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1 or not 0 <= self.max_slack <= 1:
            raise ValueError(
                "capacity and classes must be positive, and max_slack a share"
            )

    def class_of(self, length: int) -> int:
        return min(self.capacity // length, self.classes)

    def next_length(self, remaining: int) -> int:
        """Return the length of a document's next piece, given its remaining token count."""
        if remaining >= self.capacity:
            return self.capacity
        size_class = self.class_of(remaining)
        if size_class == self.classes or remaining >= (1 - self.max_slack) * (
            self.capacity // size_class
        ):
            return remaining
        return self.capacity // (size_class + 1)

    def cut(self, doc_id: int | None, token_ids: bytes) -> Iterator[Piece]:
        token_ids += np.array(self.end_id, TOKEN_ID_DTYPE).tobytes()
        start = 0
        total = len(token_ids) // _BYTES_PER_TOKEN
        while start < total:
            end = start + self.next_length(total - start)
            yield Piece(
                doc_id,
                start,
                end - start,
                total,
                token_ids[start * _BYTES_PER_TOKEN : end * _BYTES_PER_TOKEN],
            )
            start = end

    def padding(self, n_tokens: int) -> bytes:
        """Return padding up to capacity. Power-of-two lengths batch well and are left unpadded."""
        pad_length = 0 if n_tokens.bit_count() == 1 else self.capacity - n_tokens
        return np.full(pad_length, self.pad_id, TOKEN_ID_DTYPE).tobytes()


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each ``text``, append ``config.end_id`` and pack the tokens into sequences.

    Return one row per sequence: ``sequence_id`` (unique, not consecutive), ``n_tokens`` before
    padding, the padded ``token_ids``, and ``pieces`` mapping them to their source documents. Every
    token belongs to exactly one piece. Each sequence is a single row from a single task, so a task
    retry cannot leave a partial sequence.

    Null or empty text produces only the end token, and long text spans multiple sequences.
    Duplicate rows are packed separately, a null ``doc_id`` stays null and other columns are
    ignored. Pieces of the same class are placed in input order. Empty input produces no sequences.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        bins = HarmonicBins(config)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in chunks(batch["text"]):
                encoded = encode(texts).to_pylist()
                pieces = (
                    piece
                    for token_ids in encoded
                    for piece in config.cut(next(doc_ids), token_ids)
                )
                yield _bins_to_record_batch(bins.fill(pieces), sequence_ids, config)
        yield _bins_to_record_batch(bins.drain(), sequence_ids, config)

    use_small_batches()
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA))


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's ``token_ids`` and their checksum.

    ``start`` is the piece's token offset in its document, and ``offset`` is that in its sequence.
    """
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    byte_start = F.col("offset") * _BYTES_PER_TOKEN + 1
    byte_length = F.col("length") * _BYTES_PER_TOKEN
    piece_tokens = F.substring(
        "token_ids", byte_start.cast("int"), byte_length.cast("int")
    )
    return pieces.withColumn("token_ids", piece_tokens).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


class Bin:
    """A sequence that is being filled."""

    def __init__(self):
        self.pieces: list[Piece] = []
        self.offsets: list[int] = []
        self.used = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.offsets.append(self.used)
        self.used += piece.length


class HarmonicBins:
    """Per-task packing state, with at most one open bin per size class."""

    def __init__(self, config: PackingConfig):
        self.layout = config
        self.open: dict[int, Bin] = defaultdict(Bin)

    def fill(self, pieces: Iterable[Piece]) -> Iterator[Bin]:
        """Assign pieces to bins by size class, yielding each bin as soon as it is full."""
        for piece in pieces:
            size_class = self.layout.class_of(piece.length)
            if self.open[size_class].used + piece.length > self.layout.capacity:
                yield self.open.pop(size_class)
            self.open[size_class].add(piece)
            if len(self.open[size_class].pieces) == size_class < self.layout.classes:
                yield self.open.pop(size_class)

    def drain(self) -> list[Bin]:
        """Flush the open bins, repacking their few remaining pieces with first-fit decreasing."""
        remaining = [
            piece for open_bin in self.open.values() for piece in open_bin.pieces
        ]
        self.open.clear()
        bins: list[Bin] = []
        for piece in sorted(remaining, key=lambda piece: -piece.length):
            max_used = self.layout.capacity - piece.length
            if not any(candidate.used <= max_used for candidate in bins):
                bins.append(Bin())
            next(candidate for candidate in bins if candidate.used <= max_used).add(
                piece
            )
        return bins


def _bins_to_record_batch(
    bins: Iterable[Bin], sequence_ids: Iterator[int], config: PackingConfig
) -> pa.RecordBatch:
    rows = [
        {
            "sequence_id": next(sequence_ids),
            "n_tokens": sequence.used,
            "token_ids": b"".join(
                [*(p.token_ids for p in sequence.pieces), config.padding(sequence.used)]
            ),
            "pieces": [
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
                for piece, offset in zip(sequence.pieces, sequence.offsets, strict=True)
            ],
        }
        for sequence in bins
    ]
    return pa.RecordBatch.from_pylist(rows, _SEQUENCES_SCHEMA)
