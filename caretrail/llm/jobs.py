"""Corpus jobs, each of which applies one operator to a full table in an input directory.

The tables are `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`, `quality`), `benchmark`
(`item_id`, `text`), `pages` (`page_id`, `url`, `html`) and `embeddings` (`vec_id`, `embedding`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.frames import create_local_df
from caretrail.llm.bpe import encode_documents
from caretrail.llm.decontamination import ContainmentConfig, build_contamination_report
from caretrail.llm.language import identify_languages, train_language_model
from caretrail.llm.licenses import scan_licenses
from caretrail.llm.near_duplicates import (
    NearDuplicateConfig,
    find_near_duplicate_groups,
)
from caretrail.llm.neighbours import LSHForestConfig, find_nearest_neighbours
from caretrail.llm.passages import MIN_WORDS, deduplicate_passages
from caretrail.llm.quality import (
    QualityTrainingConfig,
    score_quality,
    train_quality_model,
)
from caretrail.llm.tables import read_table
from caretrail.llm.token_store import read_token_store, write_token_store
from caretrail.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_pages
from caretrail.sources.workspace import new_temp_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def _is_held_out(folds: int, holdout_fold: int) -> Column:
    """Flag documents in the holdout fold. A null id yields null, which also excludes the row from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds == holdout_fold).alias(
        "held_out"
    )


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the licences declared in each document and their most restrictive category."""
    return scan_licenses(read_table(spark, input_dir, "documents"))


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and predict the language of all documents."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _is_held_out(5, 0)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def quality_scores(
    spark: SparkSession,
    input_dir: str,
    threshold: float = 0.7,
    settings: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Train a quality classifier on the labels of 75% of the documents and score all documents.

    The only metadata feature is the text length bucket. Source and language are deliberately excluded
    so that the model does not filter out an entire site or language.
    """
    docs = read_table(spark, input_dir, "documents")
    held_out = _is_held_out(4, 2)
    labels = (
        read_table(spark, input_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    metadata = {"length_class": F.expr("floor(log2(1 + coalesce(length(text), 0)))")}
    scored = score_quality(
        docs, train_quality_model(docs, labels, metadata, settings), metadata
    )
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def url_verdicts(
    spark: SparkSession,
    input_dir: str,
    rules: str | None = None,
    redirects: str | None = None,
) -> DataFrame:
    """Allow or block each page by URL, and propagate blocks to its aliases.

    `rules` is a CSV file with a `host`, `path`, `action` header that replaces the built-in rules.
    `redirects` is a Parquet table with the `url` and `target` of each redirect the crawler followed.
    """
    if rules:
        rules_df = spark.read.csv(rules, RULE_SCHEMA, header=True, enforceSchema=False)
    else:
        rules_df = create_local_df(spark, URL_RULES, RULE_SCHEMA)
    redirects_df = spark.read.parquet(redirects) if redirects else None
    return classify_pages(read_table(spark, input_dir, "pages"), rules_df, redirects_df)


def benchmark_leaks(
    spark: SparkSession,
    input_dir: str,
    settings: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Check each document for benchmark contamination and report the item with the highest containment."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark, settings)


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, input_dir, "documents"), tokenizer_file, with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_export(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    tokenizer_file: str = BYTE_TOKENIZER,
) -> DataFrame:
    """Write the corpus to a compressed token store and read back each document's location, size and checksum."""
    store_dir = store_dir or new_temp_path(spark, "tokens")
    write_token_store(
        read_table(spark, input_dir, "documents"), tokenizer_file, store_dir
    )
    return read_token_store(spark, store_dir, with_ids=False)


def near_duplicates(
    spark: SparkSession,
    input_dir: str,
    settings: NearDuplicateConfig = NearDuplicateConfig(),
) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, input_dir, "documents"), settings
    )


def vector_search(
    spark: SparkSession,
    input_dir: str,
    count: int = 5,
    query_every: int = 50,
    settings: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each vector whose id is divisible by `query_every`."""
    vectors = read_table(spark, input_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % query_every == 0), count, settings
    )


def repeated_passages(
    spark: SparkSession, input_dir: str, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove long passages that already appear in an earlier document, and report what was removed."""
    return deduplicate_passages(read_table(spark, input_dir, "documents"), min_words)
