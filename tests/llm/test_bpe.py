import json
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as hypothesis_settings
from tokenizers import Tokenizer

from caretrail.llm.bpe import BytePairCodec, decode_documents, encode_documents
from caretrail.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from caretrail.llm.pieces import build_cached_encoder, read_tokenizer_definition
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, get_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *" \n\u00a0\u2003\u3000\u0085'é×\u0301.;7A",
    " ",
    "\n",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(EDGE_CASE_FRAGMENTS) | strategies.text(max_size=4),
    max_size=20,
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def coders(request):
    definition = read_tokenizer_definition(get_tokenizer_path(request.param))
    return (
        Tokenizer.from_str(definition),
        BytePairCodec(definition),
        build_cached_encoder(definition),
    )


@hypothesis_settings(
    max_examples=300,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=strategies.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(coders, texts):
    reference, codec, cached_encoder = coders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids = codec.encode(pa.array(texts)).as_lists()
    assert (
        token_ids.to_pylist()
        == cached_encoder.encode(pa.array(texts)).as_lists().to_pylist()
        == expected
    )
    assert codec.decode(token_ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_splits_words_only_where_no_token_spans_the_byte_pair(coders):
    _, codec, _ = coders
    assert codec.fragments(["there", "the"]).lengths.tolist() == [5, 3]
    # The vocabulary represents byte 0x01 as U+0101.
    assert codec.fragments(["the\u0101re"]).lengths.tolist() == [3, 1, 2]


def test_cache_eviction_does_not_change_results(coders, monkeypatch):
    reference, codec, _ = coders
    monkeypatch.setattr(codec._memory, "max_bytes", 2_000)
    for text in [generate_text(500, seed % 2) for seed in range(4)] + [
        generate_text(90, 1).replace(" ", "")
    ]:
        assert (
            codec.encode(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_encodes_and_decodes_documents_without_truncation(corpus):
    path = get_tokenizer_path(WORD_TOKENIZER)
    reference = Tokenizer.from_file(path)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(150_000, 1), "ha" * 40_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (row[0], tuple(ids), reference.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, expected_ids)
    ]
    actual = encode_documents(corpus(rows), path, with_decoded=True).collect()
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in actual
    ) == Counter(expected)


def test_byte_level_vocabulary_round_trips_and_skips_unknown_ids(corpus, frame):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    rows = list(enumerate(EDGE_CASE_TEXTS))
    invalid_df = frame(
        "doc_id long, token_ids array<int>",
        [(-1, None), (-2, [64, None, -5, 10**6, 65]), (-3, [127])],
    )
    decoded_df = decode_documents(
        encode_documents(corpus(rows), path).union(invalid_df), path
    )
    assert dict(decoded_df.collect()) == {
        doc_id: text or "" for doc_id, text in rows
    } | {-1: "", -2: "ab", -3: "\ufffd"}


def test_ignores_truncation_and_rejects_unsupported_tokenizers(tmp_path):
    spec = json.loads(read_tokenizer_definition(get_tokenizer_path(BYTE_TOKENIZER)))
    spec["truncation"] = {
        "direction": "Right",
        "max_length": 1,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    assert len(build_cached_encoder(json.dumps(spec)).encode(pa.array(["a,b"]))[0]) == 3
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairCodec(json.dumps(spec | {"model": spec["model"] | {"dropout": 0.5}}))
    (tmp_path / "joined.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Prepend", "prepend": "_"}})
    )
    with pytest.raises(ValueError, match="every blank"):
        read_tokenizer_definition(str(tmp_path / "joined.json"))
