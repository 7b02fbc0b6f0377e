import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebell.llm import queries
from closebell.llm.byte_bpe import BUCKET_WIDTHS, ByteBpe, decode_tokens, encode_texts
from closebell.llm.vocabularies import SPLIT_PATTERN, read_ranks, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan, prose

RANKS = read_ranks(vocabulary_path(queries.MULTILINGUAL_VOCABULARY))
VOCABULARY = ByteBpe(RANKS)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


REFERENCE_ENCODING = make_reference_encoding(RANKS)


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def encode(texts, vocabulary=VOCABULARY):
    return [
        unpack_token_ids(ids)
        for ids in vocabulary.encode(pa.array(texts, pa.string())).to_pylist()
    ]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])), max_size=5))
def test_token_ids_match_tiktoken(texts):
    assert encode(texts) == [REFERENCE_ENCODING.encode_ordinary(text) for text in texts]


def test_splitting_matches_tiktoken_for_every_code_point():
    # Only a letter or digit is split from the apostrophe, allowing the "'s" merge.
    ranks = BYTE_RANKS | {b"'s": 256}
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = [
        "'s".join(map(chr, code_points[i : i + 4096]))
        for i in range(0, len(code_points), 4096)
    ]
    assert encode(texts, ByteBpe(ranks)) == list(
        map(make_reference_encoding(ranks).encode_ordinary, texts)
    )


def test_encoding_matches_tiktoken_at_bucket_boundaries():
    rng = random.Random(1)
    lengths = [width + delta for width in BUCKET_WIDTHS for delta in (-1, 0, 1)] + [
        20_000
    ]
    texts = [
        "".join(rng.choices(chars, k=n))
        for n in lengths
        for chars in ("a", "eat", "=-")
    ]
    assert encode(texts) == [REFERENCE_ENCODING.encode_ordinary(text) for text in texts]


def test_equal_rank_pairs_merge_leftmost_first():
    assert encode(["aaa", "aaaaa"], ByteBpe(BYTE_RANKS | {b"aa": 256})) == [
        [256, 97],
        [256, 256, 97],
    ]


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = BYTE_RANKS | {b"xyz": 256}
    texts = ["xyz", "xyzx"]
    assert encode(texts, ByteBpe(ranks)) == [
        make_reference_encoding(ranks).encode_ordinary(t) for t in texts
    ]


def test_rejects_incomplete_vocabulary_and_unknown_ids():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
    with pytest.raises(ValueError, match="not in the vocabulary"):
        VOCABULARY.decode(pa.array([np.array([60_000], "<u4").tobytes()]))


def test_edge_case_long_and_duplicate_rows_round_trip_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 400_000), "tail"]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id < 3")).withColumn("token_ids", F.lit("clash"))
    result_df = decode_tokens(
        encode_texts(docs.withColumn("a.b", F.lit(7)), VOCABULARY), VOCABULARY
    )
    rows = result_df.collect()
    assert len(rows) == len(texts) + 3 and "Exchange" not in get_executed_plan(
        result_df
    )
    for row in rows:
        expected = REFERENCE_ENCODING.encode_ordinary(row.text or "")
        assert (unpack_token_ids(row.token_ids), row.n_tokens) == (
            expected,
            len(expected),
        )
        assert (row.decoded, row["a.b"]) == ((row.text or "").encode(), 7)


def test_handles_invalid_utf8_null_ids_and_empty_input(spark):
    invalid_utf8_df = spark.sql(
        "SELECT CAST(NULL AS LONG) AS doc_id, CAST(X'61FF' AS STRING) AS text"
    )
    (row,) = decode_tokens(
        encode_texts(invalid_utf8_df, VOCABULARY), VOCABULARY
    ).collect()
    assert row.decoded == "a\ufffd".encode()
    null_tokens_df = spark.sql("SELECT CAST(NULL AS BINARY) AS token_ids")
    assert decode_tokens(null_tokens_df, VOCABULARY).first().decoded == b""
    assert encode_texts(documents(spark, []), VOCABULARY).collect() == []


def test_round_trip_digests_match_reference_on_sample_data(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    expected = set()
    for doc in pq.read_table(f"{sf_dir}/documents.parquet").to_pylist():
        ids = np.array(REFERENCE_ENCODING.encode_ordinary(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        expected.add((doc["doc_id"], len(ids), *digests))
    assert set(queries.token_round_trip(spark, sf_dir).collect()) == expected
