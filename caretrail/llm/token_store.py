"""Store a corpus as one compressed stream of token ids, ordered by document id and decodable in parallel.

A store is a directory. `blocks/shard=N/` contains Parquet files, in stream order by N. Each row is one rANS
block of whole documents, along with their ids and lengths. Parquet is only a container for the blocks, so that
Spark's commit protocol protects the write. `manifest.json` is written last and contains the frequency table
shared by all blocks and the offset of each shard in the stream.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.frames import create_local_df
from caretrail.llm.batches import (
    broadcast,
    map_batches,
    compute_slice_bounds,
    iter_text_slices,
)
from caretrail.llm.pieces import (
    SLICE_BYTES,
    CachedPieceEncoder,
    build_cached_encoder,
    load_tokenizer,
    read_tokenizer_definition,
)
from caretrail.llm.ragged import RaggedArray, lengths_to_offsets
from caretrail.llm.rans import CorruptBlockError, FrequencyTable, checksum
from caretrail.llm.tables import ScratchDir, select_id_and_text, row_key
from caretrail.sources import filesystem

FORMAT = "rans-blocks-1"
BLOCK_TOKENS = 1 << 21

_BLOCK_INDEX_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>"
)
_RAW_BLOCK_SCHEMA = (
    f"{_BLOCK_INDEX_SCHEMA}, ids binary, symbols array<long>, counts array<long>"
)
# Readers load a whole row group into memory and these rows are large, so limit each row group to a few rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class _BroadcastTokenizer:
    """Tokenizer state, broadcast as one object so that each Python worker reuses its piece cache across tasks."""

    definition: str
    end_id: int
    symbols: int
    block_tokens: int

    @cached_property
    def _encoder(self) -> CachedPieceEncoder:
        return build_cached_encoder(self.definition)

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.symbols - 1)

    def plain_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Tokenize one shard's sorted documents into uncompressed blocks of ids, with per-block symbol counts."""
        offset = 0
        for chunk in (
            chunk for batch in batches for chunk in iter_text_slices(batch, SLICE_BYTES)
        ):
            ids = self._encoder.encode(chunk["text"])
            stream = np.insert(
                ids.values.astype(self.id_type), ids.offsets[1:], self.end_id
            )
            lengths = ids.lengths + 1
            doc_offsets = lengths_to_offsets(lengths)
            for start, stop in compute_slice_bounds(lengths, self.block_tokens):
                block = stream[doc_offsets[start] : doc_offsets[stop]]
                index = [
                    chunk["shard"][0],
                    offset,
                    len(block),
                    chunk["doc_id"][start:stop].tolist(),
                    lengths[start:stop],
                ]
                counts = np.bincount(block)
                yield [
                    [value]
                    for value in (
                        *index,
                        block.tobytes(),
                        np.flatnonzero(counts),
                        counts[counts > 0],
                    )
                ]
                offset += len(block)

    def ids_of(self, block: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(block.as_buffer(), self.id_type)


def _build_frequency_table(blocks: DataFrame, vocab_size: int) -> FrequencyTable:
    """Build the frequency table from the symbol counts of all blocks. Collects at most `vocab_size` rows."""
    totals = (
        blocks.selectExpr("inline(arrays_zip(symbols, counts))")
        .groupBy("symbols")
        .sum("counts")
    )
    symbols, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return FrequencyTable.of_counts(np.bincount(symbols, counts, vocab_size))


def write_token_store(
    docs: DataFrame,
    tokenizer_path: str,
    store_dir: str,
    end_id: int = 0,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text with the `tokenizers` library, append `end_id`, and write a store to a new directory.

    No special tokens are added. A null or empty text is stored as just `end_id`, and a text longer than
    `block_tokens` produces an oversized block. Every row is stored: null ids sort first, and rows with the
    same id are ordered by ascending text size. An empty corpus produces an empty store.
    """
    spark = docs.sparkSession
    if filesystem.list_directory(spark, store_dir):
        raise FileExistsError(f"{store_dir} is not empty")
    definition = read_tokenizer_definition(tokenizer_path)
    vocab_size = max(end_id, *load_tokenizer(definition).get_vocab().values()) + 1
    tokenizer_bc = broadcast(
        spark, _BroadcastTokenizer(definition, end_id, vocab_size, block_tokens)
    )

    # Use the input partition id as the last sort key so that duplicates of one row can span several shards.
    sort_keys = ["doc_id", "bytes", "row_key", "source"]
    tie_breakers = [
        F.octet_length("text").alias("bytes"),
        row_key(),
        F.spark_partition_id().alias("source"),
    ]
    partitioned = select_id_and_text(docs, *tie_breakers).repartitionByRange(*sort_keys)
    sharded = partitioned.sortWithinPartitions(*sort_keys).select(
        F.spark_partition_id().alias("shard"), "doc_id", "text"
    )
    with ScratchDir(spark) as scratch:
        raw_blocks = map_batches(
            sharded,
            lambda batches: tokenizer_bc.value.plain_blocks(batches),
            _RAW_BLOCK_SCHEMA,
        )
        raw_blocks = scratch.table(
            raw_blocks, compression="zstd", **_SMALL_ROW_GROUP_OPTIONS
        )
        freq_table_bc = broadcast(spark, _build_frequency_table(raw_blocks, vocab_size))

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                yield [
                    *row.columns[:-1],
                    [
                        freq_table_bc.value.encode(
                            tokenizer_bc.value.ids_of(row["ids"][0])
                        )
                    ],
                ]

        blocks = map_batches(
            raw_blocks.drop("symbols", "counts"),
            compress,
            f"{_BLOCK_INDEX_SCHEMA}, block binary",
        )
        writer = blocks.sortWithinPartitions("shard", "offset").write.options(
            compression="none", **_SMALL_ROW_GROUP_OPTIONS
        )
        writer.partitionBy("shard").parquet(filesystem.join(store_dir, "blocks"))
        shard_sizes = sorted(
            map(tuple, raw_blocks.groupBy("shard").sum("n_tokens").collect())
        )

    shard_starts = lengths_to_offsets([size for _, size in shard_sizes]).tolist()
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "n_tokens": shard_starts[-1],
        "shard_starts": [
            [shard, start] for (shard, _), start in zip(shard_sizes, shard_starts)
        ],
        "frequencies": freq_table_bc.value.frequencies.tolist(),
    }
    filesystem.write_json(spark, filesystem.join(store_dir, "manifest.json"), manifest)


def _open_store(
    spark: SparkSession, store_dir: str
) -> tuple[DataFrame, FrequencyTable]:
    """Return the blocks, each with its `start` offset in the stream, and their frequency table."""
    manifest = filesystem.read_json(spark, filesystem.join(store_dir, "manifest.json"))
    if manifest["format"] != FORMAT:
        raise ValueError(f"{store_dir} has the unknown format {manifest['format']}")
    blocks = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, block binary").parquet(
        filesystem.join(store_dir, "blocks")
    )
    if (blocks.agg(F.sum("n_tokens")).first()[0] or 0) != manifest["n_tokens"]:
        raise CorruptBlockError(
            f"the blocks in {store_dir} do not add up to its manifest"
        )
    shards = F.broadcast(
        create_local_df(spark, manifest["shard_starts"], "shard int, shard_start long")
    )
    blocks_with_start = blocks.join(shards, "shard").withColumn(
        "start", F.col("shard_start") + F.col("offset")
    )
    return blocks_with_start, FrequencyTable(
        np.array(manifest["frequencies"], np.uint64)
    )


def read_token_store(
    spark: SparkSession, store_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode each document into `doc_id`, `start` (its stream offset), `n_tokens`, `ids_crc32` and `token_ids`.

    Counts, checksums and ids all include the end id. If `with_ids` is false, every block is still decoded and
    verified, but `token_ids` is omitted. A corrupt or missing block raises `CorruptBlockError`.
    """
    blocks, freq_table = _open_store(spark, store_dir)
    freq_table_bc = broadcast(spark, freq_table)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for start, doc_ids, lengths, block in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            ids = RaggedArray(
                freq_table_bc.value.decode(block.as_py()),
                lengths_to_offsets(lengths.values.to_numpy()),
            )
            summary = [
                doc_ids.values,
                start.as_py() + ids.starts,
                ids.lengths,
                [checksum(row) for row in ids],
            ]
            yield [*summary, ids.as_lists()] if with_ids else summary

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", token_ids array<int>" if with_ids else ""
    )
    return map_batches(
        blocks.select("start", "doc_ids", "lengths", "block"), decode, schema
    )


def read_token_range(
    spark: SparkSession, store_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in `[start, stop)`, returning one row of `start` and `token_ids` per overlapping block."""
    blocks, freq_table = _open_store(spark, store_dir)
    freq_table_bc = broadcast(spark, freq_table)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for block_start, block in zip(batch["start"].tolist(), batch["block"]):
                offset = max(start - block_start, 0)
                yield [
                    [block_start + offset],
                    [
                        freq_table_bc.value.decode(
                            block.as_py(), offset, stop - block_start
                        )
                    ],
                ]

    overlapping = blocks.where(
        F.greatest("start", F.lit(start))
        < F.least(F.expr("start + n_tokens"), F.lit(stop))
    )
    return map_batches(
        overlapping.select("start", "block"), decode, "start long, token_ids array<int>"
    )
