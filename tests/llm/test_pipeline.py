"""Tests for the corpus pipeline. All documents and the embedded secret are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from closebell.sources.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, get_executed_plan, prose
from tests.llm.test_packing import assert_valid_packing

CLEAN_DOCS = {
    i: (prose(i, 150, lang), lang) for i, lang in enumerate(["aa", "cc"] * 15)
}
LONG_TEXT = prose(77, 20_000, "aa")
EDGE_CASE_DOCS = {
    40: (None, "aa"),
    41: ("", None),
    42: ("1234 ?!", "cc"),
    43: (CLEAN_DOCS[3][0], "cc"),
    44: (LONG_TEXT, "aa"),
    45: (LONG_TEXT + " kama", "aa"),
    46: (prose(46, 80, "cc") + ' password = "hunter2hunter2"', "cc"),
    47: (prose(47, 80, "cc"), None),
}
ROWS = [
    (i, text, lang, None, text and len(text) or 0)
    for i, (text, lang) in (CLEAN_DOCS | EDGE_CASE_DOCS).items()
]
REDACTED_TEXT = prose(46, 80, "cc") + ' [REDACTED]"'
EXPECTED_TEXTS = {i: text for i, (text, _) in CLEAN_DOCS.items()} | {
    44: LONG_TEXT,
    46: REDACTED_TEXT,
    47: EDGE_CASE_DOCS[47][0],
}


def test_each_stage_transforms_documents_and_preserves_other_columns(spark):
    extra_columns = {
        name: F.lit(name)
        for name in ("score", "ambiguous", "doc", "fingerprint", "secrets")
    }
    docs_df = spark.createDataFrame(ROWS + ROWS[:2], DOCUMENT_SCHEMA).withColumns(
        extra_columns
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = stage(spark, docs_df, "unused")
        assert get_executed_plan(stage_df).count("ArrowEvalPython") == 1
        result_df = materialize(stage_df)
        assert result_df.dtypes == docs_df.dtypes
        stage_outputs.append(
            sorted((docs_df := result_df).collect(), key=lambda row: row.doc_id)
        )
    identified, deduplicated, redacted = stage_outputs
    assert [row.doc_id for row in identified] == sorted(
        [0, 1, *CLEAN_DOCS, 43, 44, 45, 46, 47]
    )
    assert identified[-1].lang == "cc"
    assert [row.doc_id for row in deduplicated] == list(EXPECTED_TEXTS)
    assert [row[:5] for row in redacted[:30]] == ROWS[:30]
    assert (redacted[-2].text, redacted[-2].n_chars) == (
        REDACTED_TEXT,
        len(REDACTED_TEXT),
    )
    assert all(row[name] == name for row in redacted for name in extra_columns)


def test_run_packs_exactly_the_retained_documents(spark, tmp_path):
    spark.createDataFrame(ROWS, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_valid_packing(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), EXPECTED_TEXTS
    )


def test_run_returns_no_rows_for_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    spark.createDataFrame(ROWS[:4], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, stage

    def run_stages(second_condition):
        stages = [
            make_filter_stage("first", "doc_id > 0"),
            make_filter_stage("second", second_condition),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.write_stages(spark, str(tmp_path), f"{tmp_path}/out")

    with pytest.raises(Exception, match="stopped on purpose"):
        run_stages("assert_true(doc_id < 3, 'stopped on purpose') IS NULL")
    paths = run_stages("doc_id < 3")
    assert sorted(
        row.doc_id for row in spark.read.parquet(paths["second"]).collect()
    ) == [1, 2]
    assert run_stages("doc_id < 3") == paths and started_stages == [
        "first",
        "second",
        "second",
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input_and_null_rows(spark, name, stage):
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENT_SCHEMA), "unused").collect()
        == []
    )
    nulls_df = spark.createDataFrame(
        [(None,) * 5, (None, "word", None, None, None)], DOCUMENT_SCHEMA
    )
    assert len(stage(spark, nulls_df, "unused").collect()) == (
        1 if name == "language_id" else 2
    )
