import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from caretrail.llm.jobs import BYTE_TOKENIZER
from caretrail.llm.rans import (
    MAX_LANES,
    SEGMENT_STEPS,
    CorruptBlockError,
    FrequencyTable,
)
from caretrail.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, get_tokenizer_path

SEGMENT_SIZE = MAX_LANES * SEGMENT_STEPS


def make_skewed_symbols(count):
    return np.minimum(np.random.default_rng(count).zipf(1.3, count), 70_000)


@pytest.mark.parametrize(
    "count", [0, 1, 511, 513, 5_000, SEGMENT_SIZE, 2 * SEGMENT_SIZE + 77]
)
def test_blocks_round_trip_and_compress_close_to_entropy(count):
    symbols = make_skewed_symbols(count)
    counts = np.bincount(symbols, minlength=2)
    table = FrequencyTable.of_counts(counts)
    block = table.encode(symbols)
    assert np.array_equal(table.decode(block), symbols)
    assert len(block) <= 1.04 * np.log2(count / counts[symbols]).sum() / 8 + 64


def test_symbols_with_extreme_probabilities_round_trip():
    for counts, symbols in (([0, 9], [1] * 3000), ([10**13, 1], [1, 0] * 1500)):
        table = FrequencyTable.of_counts(np.array(counts))
        assert table.decode(table.encode(np.array(symbols))).tolist() == symbols


def test_decoding_can_start_at_any_checkpoint():
    symbols = make_skewed_symbols(2 * SEGMENT_SIZE + 77)
    table = FrequencyTable.of_counts(np.bincount(symbols))
    block = table.encode(symbols)
    for start, stop in (
        (SEGMENT_SIZE - 3, SEGMENT_SIZE + 3),
        (2 * SEGMENT_SIZE + 5, 10**9),
        (9, 9),
    ):
        assert np.array_equal(table.decode(block, start, stop), symbols[start:stop])


def test_detects_corrupt_blocks_and_mismatched_frequency_table():
    symbols = make_skewed_symbols(5_000)
    table = FrequencyTable.of_counts(np.bincount(symbols))
    block = table.encode(symbols)
    # Simulate corruption. The last case has a modified checkpoint and a CRC trailer recomputed to match.
    tampered_payload = block[:24] + bytes([block[24] ^ 1]) + block[25:-4]
    for corrupt_block in (
        b"",
        block[:-9],
        tampered_payload + block[-4:],
        tampered_payload + struct.pack("<I", zlib.crc32(tampered_payload)),
    ):
        with pytest.raises(CorruptBlockError):
            table.decode(corrupt_block)
    with pytest.raises(CorruptBlockError):
        FrequencyTable.of_counts(np.ones(9)).decode(block)
    with pytest.raises(ValueError, match="missing"):
        table.encode(np.array([0]))


def test_token_store_contains_all_rows_in_doc_id_order(
    spark, corpus, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    store_dir = str(tmp_path / "store")
    rows = [
        (None, "no id"),
        (-7, "a"),
        *[(-7, "bb")] * 40,
        *enumerate([*EDGE_CASE_TEXTS, generate_text(90_000, 1)]),
    ]
    rows += [(2**60 + seed, generate_text(seed, seed)) for seed in range(90)]
    write_token_store(corpus(rows[::-1]), tokenizer_path, store_dir, block_tokens=700)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    token_stream = []
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        token_stream += ids
    assert (
        sorted(read_token_store(spark, store_dir).collect(), key=lambda row: row.start)
        == expected
    )
    range_rows = sorted(
        read_token_range(spark, store_dir, 50, len(token_stream) - 1234).collect()
    )
    assert [token for row in range_rows for token in row.token_ids] == token_stream[
        50:-1234
    ]

    files = sorted(tmp_path.rglob("*.parquet"))
    stored_ids = [
        doc_id
        for file in files
        for block in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert len(files) > 1 and stored_ids == [doc_id for doc_id, _ in rows]
    with pytest.raises(FileExistsError):
        write_token_store(corpus(rows), tokenizer_path, store_dir)
    files[-1].unlink()
    with pytest.raises(CorruptBlockError):
        read_token_store(spark, store_dir)
