"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output and the input folder. All stages but the last
preserve the input columns, regardless of their names, and all return an empty result for an empty corpus.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.bpe import encode_documents
from caretrail.llm.decontamination import drop_contaminated
from caretrail.llm.jobs import WORD_TOKENIZER
from caretrail.llm.language import filter_by_language, train_language_model
from caretrail.llm.near_duplicates import drop_near_duplicates
from caretrail.llm.passages import remove_repeated_passages
from caretrail.llm.tables import load_or_build_table, read_table, materialize
from caretrail.sources.outputs import OutputFolder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labeled rows, and keep the rows identified as a known language.

    Drops texts that are null, contain no letters or reach a probability of 0.5 for no language. A null ID or
    `lang` does not exclude a row, but the result is empty if no row in the corpus has a `lang`.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of exact and near duplicates.

    Rows with a null ID or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller ID, and update `n_chars`.

    Rows that have all their words removed are dropped. Rows without an ID or text pass through unchanged.
    """
    return remove_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text contains an item from the folder's `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and `decoded` text for each input row. Null texts yield no tokens."""
    encoded_df = encode_documents(docs, WORD_TOKENIZER, with_decoded=True)
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "decoded",
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the folder's `documents` table, materializing each stage's output as Parquet.

    These tables are deleted on application exit unless `output_dir` is set. A rerun with the same
    `output_dir` resumes after the last completed stage, so use a new directory when the input changes.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = OutputFolder(spark, output_dir, "corpus_pipeline") if output_dir else None
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        docs = (
            load_or_build_table(output, name, sf_dir, run_stage)
            if output
            else materialize(run_stage())
        )
    return docs
