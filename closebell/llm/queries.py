"""Queries that apply each corpus operator to a full table in a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm import byte_bpe, language, packing, secret_scan, simhash, url_filter
from closebell.llm.embedding_dedup import group_similar_embeddings
from closebell.llm.license_scan import scan_licenses
from closebell.llm.nearest import find_nearest_neighbours
from closebell.llm.url_filter import ALLOW, BLOCK, Rule
from closebell.llm.vocabularies import WordTokenizer, vocabulary_path

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SECRET_SCAN_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"

# Site-specific rules take precedence over the general patterns.
SITE_PRIORITY = 1
SITE_RULES = (
    Rule(ALLOW, "org/", SITE_PRIORITY),
    Rule(BLOCK, "example.org/es/", SITE_PRIORITY),
    Rule(BLOCK, "example.org/en/1", SITE_PRIORITY),
    Rule(ALLOW, "com/fr/", SITE_PRIORITY),
    Rule(BLOCK, "com/de/", SITE_PRIORITY),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_sql_statement(query_name: str) -> str:
    """Load a query's independent DuckDB reference SQL. Not every query has one."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text()


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings into connected components at cosine similarity >= 0.93."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.ByteBpe.from_file(vocabulary_path(MULTILINGUAL_VOCABULARY))
    encoded = byte_bpe.encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return byte_bpe.decode_tokens(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter ``held_out`` from training as a test set."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets as ``kind:start:end``, without exposing their values.

    ``base_sha256`` is the digest of that list, excluding spans detected only by the token
    efficiency test.
    """
    efficiency_test = secret_scan.EfficiencyTest.from_file(
        vocabulary_path(SECRET_SCAN_VOCABULARY)
    )
    scanned = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), efficiency_test
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return scanned.select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERN_KINDS),
        F.sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the location of each piece."""
    tokenizer = WordTokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    sequences = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer
    )
    return packing.explode_sequence_pieces(sequences).drop("token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its site ``rule``, falling back to a low-value URL ``pattern``."""
    rules = url_filter.create_rules_df(
        spark, [*SITE_RULES, *url_filter.LOW_VALUE_RULES]
    )
    classified = url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)
    site_rule = F.when(F.col("priority") == SITE_PRIORITY, F.col("pattern"))
    return classified.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by 4-word shingle SimHash, at Hamming distance <= 4."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 100 == 0), embeddings, k=10
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence, if any, and return all passages that match a licence."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "dice", "matches")
