import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebell.llm import queries
from closebell.llm.language import (
    LanguageModel,
    code_distance,
    design_codewords,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    get_executed_plan,
    prose,
)


def make_labelled_df(spark, languages):
    rows = [(prose(seed, 60, lang), lang) for lang in languages for seed in range(40)]
    edge_case_rows = [(None, "aa"), ("123 !", "digits"), ("no label", None)]
    return spark.createDataFrame(rows + edge_case_rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_df(spark, SYLLABLES), sample_size=2000)


def predict(model, *texts):
    return model.predict(pa.array(texts), 0.2).to_pylist()


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (3, 2), (4, 4), (5, 8), (12, 12), (100, 18)]
)
def test_codewords_meet_minimum_hamming_distance(count, distance):
    assert code_distance(design_codewords(count)) >= distance


def test_decoding_corrects_single_bit_error_and_weights_bits_by_reliability():
    codewords = design_codewords(4)
    uniform_model = LanguageModel(
        list("abcd"), codewords, np.full((4, 7), 1 / 7), np.zeros((7, 1))
    )
    flipped = 3.0 * codewords[2] * (1 - 2 * np.eye(7))
    assert (uniform_model.decode(flipped).argmax(axis=1) == 2).all()

    # Of two equidistant codewords, decoding prefers the one whose mismatched bits are less reliable.
    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    midpoint = 3.0 * codewords[1:2]
    reliability = uniform_model.trust.copy()
    midpoint[0, flipped_bits] *= -1
    reliability[1, flipped_bits] /= 2
    reliability /= reliability.sum(axis=1, keepdims=True)
    assert uniform_model.decode(midpoint)[0, 0] == pytest.approx(
        uniform_model.decode(midpoint)[0, 1]
    )
    assert (
        LanguageModel(list("abcd"), codewords, reliability, uniform_model.weights)
        .decode(midpoint)
        .argmax()
        == 1
    )


def test_identifies_short_unseen_texts(model):
    assert model.languages == list(SYLLABLES)
    for lang in SYLLABLES:
        predictions = predict(
            model, *(prose(seed, 4, lang).upper() for seed in range(100, 200))
        )
        assert (
            sum(
                row["lang_pred"] == lang and not row["ambiguous"] for row in predictions
            )
            >= 98
        )


def test_prediction_uses_full_text(model):
    (prediction,) = predict(model, prose(1, 3000, "aa") + " " + prose(1, 300_000, "cc"))
    assert prediction["lang_pred"] == "cc" and prediction["score"] > 0.9


def test_very_long_word_does_not_affect_other_texts_in_batch(model):
    long_word_prediction, *other_predictions = predict(
        model, "eauoiment" * 400_000, prose(1, 9, "bb"), ""
    )
    assert long_word_prediction["lang_pred"] == "cc"
    assert other_predictions == [
        pytest.approx(row) for row in predict(model, prose(1, 9, "bb"), "")
    ]


def test_evenly_mixed_languages_and_unknown_scripts_are_ambiguous(model):
    mixed_texts = [
        prose(1, n, "aa") + " " + prose(1, 400 - n, "cc") for n in range(0, 401, 2)
    ]
    is_ambiguous = [row["ambiguous"] for row in predict(model, *mixed_texts)]
    assert any(is_ambiguous[60:140]) and not any(is_ambiguous[:40] + is_ambiguous[-40:])
    (cyrillic_prediction,) = predict(model, "совсем другой язык и другие буквы " * 500)
    assert (
        cyrillic_prediction["ambiguous"]
        and cyrillic_prediction["lang_pred"] in SYLLABLES
    )


def test_handles_edge_case_and_duplicate_rows_without_shuffle(spark, model):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "Ⅷ ½ 12 \u0301"]).withColumn(
        "score", F.lit("clash")
    )
    result_df = identify_languages(docs.union(docs), model)
    rows = result_df.collect()
    assert len(rows) == 2 * docs.count() and "Exchange" not in get_executed_plan(
        result_df
    )
    assert (
        get_executed_plan(result_df.filter("NOT ambiguous")).count("ArrowEvalPython")
        == 1
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)
    assert identify_languages(documents(spark, []), model).collect() == []
    assert (
        identify_languages(documents(spark, [None]), model).first().lang_pred == "und"
    )


def test_training_ignores_row_order_and_duplicates(spark, model):
    labelled_df = make_labelled_df(spark, SYLLABLES)
    retrained = train_language_model(
        labelled_df.union(labelled_df.limit(30)).repartition(5), sample_size=2000
    )
    assert np.array_equal(retrained.weights, model.weights)


@pytest.mark.parametrize(
    ("languages", "expected"), [([], "und"), (["cc"], "cc"), (["aa", "cc"], "aa")]
)
def test_trains_on_zero_one_or_two_languages(spark, languages, expected):
    small_model = train_language_model(
        make_labelled_df(spark, languages), sample_size=200
    )
    assert predict(small_model, prose(99, 20, "aa"))[0]["lang_pred"] == expected


def test_held_out_accuracy_on_sample_data(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    labels = {
        d["doc_id"]: d["lang"]
        for d in pq.read_table(f"{sf_dir}/documents.parquet").to_pylist()
    }
    rows = queries.document_languages(spark, sf_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
