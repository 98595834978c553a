"""End-to-end tests of the jobs and the pipeline on sample and empty tables."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from caretrail.llm import definitions, jobs
from tests.helpers import assert_same_rows, run_sql
from tests.llm.test_passages import brute_force_remaining_words
from tests.llm.test_url_filter import brute_force_rule_match, ruling_of
from tests.llm.texts import get_tokenizer_path, split_words

LEADING_COLUMNS = {
    jobs.license_scan: "doc_id bigint, licenses array<string>, category string",
    jobs.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    jobs.benchmark_leaks: "doc_id bigint, contaminated boolean",
    jobs.bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.token_export: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    jobs.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    jobs.vector_search: "query_id bigint, rank int, vec_id bigint, score double",
    jobs.repeated_passages: "doc_id bigint, text string, has_repeats boolean",
    corpus_pipeline.run: "doc_id bigint, n_tokens bigint, token_ids array<int>, decoded string",
}


def column(data_dir, table_name, value_col, key_col="doc_id"):
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


@pytest.fixture(scope="module")
def empty_corpus_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for filename in (
        f"{table}.parquet"
        for table in ("documents", "labels", "benchmark", "pages", "embeddings")
    ):
        pq.write_table(
            pq.read_schema(Path(sample_dir, filename)).empty_table(),
            data_dir / filename,
        )
    return str(data_dir)


@pytest.mark.parametrize("job", LEADING_COLUMNS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus_dir, job):
    result_df = job(spark, empty_corpus_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[job])
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
        (jobs.benchmark_leaks, definitions.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near_duplicates", "benchmark_leaks"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    assert_same_rows(job(spark, sample_dir), run_sql(sample_dir, sql))


def test_repeated_passages_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_remaining_words(
        column(sample_dir, "documents", "text").items()
    )
    assert {
        row.doc_id: split_words(row.text)
        for row in jobs.repeated_passages(spark, sample_dir).collect()
    } == expected


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = column(sample_dir, "documents", "lang")
    predictions = jobs.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    labels = column(sample_dir, "labels", "quality")
    predictions = jobs.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.7) for row in predictions)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct)


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    for doc_id, text in column(sample_dir, "documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert sorted(jobs.bpe_round_trip(spark, sample_dir).collect()) == sorted(expected)


def test_token_export_matches_reference_tokenizer_in_doc_id_order(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in sorted(column(sample_dir, "documents", "text").items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert sorted(jobs.token_export(spark, sample_dir).collect()) == expected


def test_vector_search_recall_is_at_least_90_percent(spark, sample_dir):
    vectors = column(sample_dir, "embeddings", "embedding", "vec_id")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = set()
    for query_idx in np.flatnonzero(ids % 50 == 0):
        nearest = np.lexsort((ids, -unit_vectors @ unit_vectors[query_idx]))
        expected |= {
            (ids[query_idx], neighbour_id)
            for neighbour_id in ids[nearest[nearest != query_idx][:5]]
        }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.vector_search(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_url_verdicts_use_longest_matching_rule(spark, sample_dir):
    urls = column(sample_dir, "pages", "url", "page_id")
    expected = [
        (page_id, brute_force_rule_match(url, jobs.URL_RULES))
        for page_id, url in sorted(urls.items())
    ]
    assert (
        sorted(
            (row.page_id, ruling_of(row))
            for row in jobs.url_verdicts(spark, sample_dir).collect()
        )
        == expected
    )
