import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebell.llm import queries, vocabularies
from closebell.llm.byte_bpe import ByteBpe
from closebell.llm.packing import (
    HarmonicBins,
    PackingConfig,
    pack_documents,
    explode_sequence_pieces,
)
from closebell.llm.vocabularies import WordTokenizer, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan, prose

VOCABULARY_PATH = vocabulary_path(queries.PACKING_VOCABULARY)
TOKENIZER = WordTokenizer.from_file(VOCABULARY_PATH)
ENCODE = TOKENIZER.encoder()
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(str(VOCABULARY_PATH))


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_valid_packing(pieces, texts_by_id, capacity=4096):
    """Assert each token is in exactly one piece and sequences have no gaps; return their lengths."""
    pieces_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
        pieces_by_doc[piece.doc_id].append(piece)
    assert (
        set(pieces_by_doc) == set(texts_by_id)
        and max(sequence_lengths.values()) <= capacity
    )
    for doc_id, text in texts_by_id.items():
        ids = np.array([*library_ids(text), 2], "<u4")
        position = 0
        for piece in sorted(pieces_by_doc[doc_id], key=lambda piece: piece.start):
            assert (piece.start, piece.doc_tokens) == (position, len(ids))
            position += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : position])
        assert position == len(ids)
    return list(sequence_lengths.values())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text() | st.text("aJsİé÷\u030c'.,!1 \n"), max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    encoded = ENCODE(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(library_ids, texts)
    )


def test_full_word_cache_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_BYTES", 8000)
    encode = TOKENIZER.encoder()
    for text in map(prose, range(6)):
        (ids,) = encode(pa.array([text])).to_pylist()
        assert np.frombuffer(ids, "<u4").tolist() == library_ids(text)


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("max_slack", [0, 1 / 32, 1])
def test_sequence_of_size_class_k_has_exactly_k_pieces(max_slack):
    config = PackingConfig(max_slack=max_slack)
    rng = random.Random(3)
    lengths = [int(rng.lognormvariate(6, 1.3)) for _ in range(3000)]
    pieces = [
        piece for i, n in enumerate(lengths) for piece in config.cut(i, bytes(4 * n))
    ]
    bins = HarmonicBins(config)
    full_sequences = list(bins.fill(pieces))
    for sequence in full_sequences:
        (size_class,) = {config.class_of(piece.length) for piece in sequence.pieces}
        assert len(sequence.pieces) == size_class or size_class == config.classes
        assert 4096 * (1 - max(max_slack, 1 / 32)) - 32 <= sequence.used <= 4096
    assert sum(
        len(sequence.pieces) for sequence in full_sequences + bins.drain()
    ) == len(pieces)
    if max_slack == 1:
        assert len(pieces) == sum(n // 4096 + 1 for n in lengths)


def test_packs_edge_case_and_long_texts_without_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        "x " * 4095,
        "x " * 4096,
        *map(prose, range(40)),
    ]
    docs = documents(spark, texts).withColumns(
        {"pieces": F.lit(1), "offset": F.lit("clash")}
    )
    pieces_df = explode_sequence_pieces(pack_documents(docs, TOKENIZER))
    assert_valid_packing(pieces_df.collect(), dict(enumerate(texts)))
    assert "Exchange" not in get_executed_plan(pieces_df)


@pytest.mark.parametrize(
    ("text", "ids"), [("abc", [97, 98, 99, 300]), ("ab", [97, 98, 300] + [9] * 5)]
)
def test_pads_sequences_unless_length_is_power_of_two(spark, text, ids):
    byte_tokenizer = ByteBpe({bytes([byte]): byte for byte in range(256)})
    config = PackingConfig(capacity=8, end_id=300, pad_id=9)
    (sequence,) = pack_documents(
        documents(spark, [text]), byte_tokenizer, config
    ).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == ids
    assert sequence.n_tokens == len(text) + 1


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string"
    )
    pieces = explode_sequence_pieces(pack_documents(docs, TOKENIZER)).collect()
    assert sorted((piece.doc_id or 0, piece.length) for piece in pieces) == [
        (0, 2),
        (1, 2),
        (1, 2),
    ]
    assert pack_documents(documents(spark, []), TOKENIZER).collect() == []


def test_padding_overhead_is_low_on_sample_data(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    docs = pq.read_table(f"{sf_dir}/documents.parquet").to_pylist()
    pieces = queries.packed_pieces(spark, sf_dir).collect()
    lengths = assert_valid_packing(pieces, {doc["doc_id"]: doc["text"] for doc in docs})
    assert sum(lengths) > 0.96 * 4096 * len(lengths)
