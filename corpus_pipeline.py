"""Turn raw documents into packed training sequences.

    language ID -> SimHash near-dedup -> secret redaction -> packing

Each stage takes the Spark session, the previous stage's output, and the data directory. Its output
is checkpointed to shared storage as Parquet, so losing an executor only reruns that executor's
tasks. Every stage except the last preserves its input columns, and empty input produces empty
output.

    spark-submit corpus_pipeline.py /data/corpus /data/prepared
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.language import identify_languages, train_language_model
from closebell.llm.packing import pack_documents, explode_sequence_pieces
from closebell.llm.queries import PACKING_VOCABULARY, SECRET_SCAN_VOCABULARY, read_table
from closebell.llm.secret_scan import EfficiencyTest, redact_secrets
from closebell.llm.simhash import drop_near_duplicates
from closebell.llm.vocabularies import WordTokenizer, vocabulary_path
from closebell.session import build_session
from closebell.sources.files import Folder
from closebell.sources.scratch import scratch_path, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and set ``lang`` to the prediction.

    The model is trained on documents with a ``lang`` label. If there are none, only documents with
    no letters (including null and empty text) are dropped. Duplicate rows get the same result.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(_nest_original_row(docs), model).filter(
        ~F.col("ambiguous")
    )
    labelled_doc = F.col("doc").withField("lang", F.col("lang_pred"))
    return identified_df.select(labelled_doc.alias("doc")).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per group with the smallest ``doc_id``."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Rows with no secrets or null text are unchanged."""
    efficiency_test = EfficiencyTest.from_file(vocabulary_path(SECRET_SCAN_VOCABULARY))
    text, doc = F.col("text"), F.col("doc")
    n_chars = F.when(text != doc["text"], F.length(text)).otherwise(doc["n_chars"])
    redacted_doc = doc.withField("text", text).withField("n_chars", n_chars)
    return (
        redact_secrets(_nest_original_row(docs), efficiency_test)
        .select(redacted_doc.alias("doc"))
        .select("doc.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its tokens and position in a 4,096-token sequence.

    Null or empty text yields one piece holding only the end token. Duplicate rows are all packed.
    """
    tokenizer = WordTokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    return explode_sequence_pieces(pack_documents(docs, tokenizer))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    *_, packed_path = write_stages(spark, sf_dir, scratch_path(spark)).values()
    return spark.read.parquet(packed_path)


def write_stages(spark: SparkSession, sf_dir: str, out_dir: str) -> dict[str, str]:
    """Write each stage's output under ``out_dir`` and return the paths keyed by stage name.

    An interrupted run resumes after its last completed stage, so each corpus needs its own
    ``out_dir``. Partial output from an interrupted stage is left in place and never read.
    """
    docs = read_table(spark, sf_dir, "documents")
    paths = {}
    resuming = True
    for name, stage in STAGES:
        stage_dir = Folder(spark, f"{out_dir}/{name}")
        last_attempt = max(
            map(int, filter(str.isdecimal, stage_dir.names())), default=0
        )
        resuming = resuming and stage_dir.holds(f"{last_attempt}/_SUCCESS")
        paths[name] = (
            f"{stage_dir.uri}/{last_attempt if resuming else last_attempt + 1}"
        )
        if not resuming:
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(paths[name])
        docs = spark.read.parquet(paths[name])
    return paths


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out_dir", help="where the stages' results go; give it again to resume"
    )
    args = parser.parse_args()
    spark = build_session()
    for name, path in write_stages(spark, args.data_dir, args.out_dir).items():
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in ``doc`` so added columns cannot overwrite it."""
    return docs.select("text", F.struct("*").alias("doc"))


if __name__ == "__main__":
    main()
