"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from caretrail.llm import tables
from caretrail.llm.jobs import WORD_TOKENIZER
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    replace_random_words,
    generate_text,
    get_tokenizer_path,
)

ORIGINAL = generate_text(200, 1)
PASSAGE = generate_text(60, 2)
ITEM = generate_text(25, 3)
LONG = generate_text(50_000, 9)
INPUT_ROWS = [
    *[(1, ORIGINAL)] * 2,
    (2, ORIGINAL),
    (3, replace_random_words(ORIGINAL, 2, 0)),
    (4, f"{generate_text(90, 4)} {PASSAGE}"),
    (5, f"{generate_text(90, 5)} {PASSAGE} end"),
    (6, f"{generate_text(90, 6)} {ITEM}"),
    (7, None),
    (8, ""),
    (9, "1234 !?"),
    (10, LONG),
    (None, "kalo"),
]
EXPECTED_TEXTS = {
    1: ORIGINAL,
    4: f"{generate_text(90, 4)} {PASSAGE}",
    5: f"{generate_text(90, 5)} end",
    10: LONG,
    None: "kalo",
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if doc_id == 4 else "ka",
            "n_chars": doc_id,
            **extra_columns,
        }
        for doc_id, text in INPUT_ROWS
    ]
    pq.write_table(pa.Table.from_pylist(documents), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [ITEM, None]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def assert_expected_tokens(result_df):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = Counter(
        (doc_id, *tokenizer.encode(text).ids) for doc_id, text in EXPECTED_TEXTS.items()
    )
    assert (
        Counter((row.doc_id, *row.token_ids) for row in result_df.collect()) == expected
    )


def test_pipeline_applies_every_stage(spark, corpus_dir):
    assert_expected_tokens(corpus_pipeline.run(spark, corpus_dir))


def test_output_is_unchanged_without_broadcast_joins(
    spark, corpus_dir, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_MAX_KEYS", 0)
    assert_expected_tokens(corpus_pipeline.run(spark, corpus_dir))


def test_pipeline_resumes_from_failed_stage_after_write_error(
    spark, corpus_dir, sample_dir, output, monkeypatch
):
    def fail_on_write(spark, docs_df, sf_dir):
        return docs_df.selectExpr("string(raise_error('disk lost')) AS text")

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_on_write) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(Exception, match="disk lost"):
        corpus_pipeline.run(spark, corpus_dir, output.root)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    assert_expected_tokens(corpus_pipeline.run(spark, corpus_dir, output.root))
    assert [output.read_json(name)["rows"] for name, _ in stages] == [9, 6, 6, 5, 5]
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run(spark, sample_dir, output.root)
