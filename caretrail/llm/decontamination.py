"""Benchmark contamination detection using size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near zero even if the document quotes the whole
item, so plain MinHash misses the pair. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size,
and each partition converts the containment threshold into a MinHash collision probability. To keep that
probability high at any document length, documents are sketched in segments sized to the partition's items.

If a document contains `s` of an item's `q` shingles, at any positions, then the item's MinHash value equals
that of some segment of `u` shingles with probability at least `s / (q + u)`. Items with enough matching
values become candidates, which are then verified by computing their exact containment.
"""

from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.frames import union_all
from caretrail.llm.batches import broadcast, map_text_slices
from caretrail.llm.minhash import compute_min_matches, iter_rehashed_shingles
from caretrail.llm.ragged import RaggedArray, find, find_all_sorted, concat_ranges
from caretrail.llm.tables import (
    select_id_and_text,
    row_key,
    anti_join_rows,
    materialize,
)
from caretrail.llm.words import (
    WHITESPACE_OR_PUNCTUATION,
    Words,
    lower_ascii,
    split_words,
)

_FILTER_SLOTS = 1 << 20
# Size of one index posting: a MinHash value and its item index.
_POSTING_BYTES = 12


@dataclass(frozen=True)
class ContainmentConfig:
    """A document contains an item if it has at least `min_percent`% of the item's `shingle_words`-word shingles.

    Items are indexed in blocks of about `block_bytes`, counting both text and sketches. Each block is
    broadcast and requires one scan of the corpus, which is never shuffled.
    """

    shingle_words: int = 5
    min_percent: int = 75
    hashes: int = 64
    seed: int = 1
    block_bytes: int = 32 << 20


def _words(texts: pa.Array) -> Words:
    return split_words(
        lower_ascii(RaggedArray.of_texts(texts)), WHITESPACE_OR_PUNCTUATION
    )


def _get_filter_slots(minhashes: np.ndarray) -> np.ndarray:
    return (minhashes >> 16).view(np.int64) & (_FILTER_SLOTS - 1)


@dataclass(frozen=True)
class _SizePartition:
    """Sorted MinHash values of the items with more than `segment / 2` and at most `segment` shingles."""

    segment: int
    minima: np.ndarray
    items: np.ndarray
    occupied: np.ndarray
    min_agreement: int

    @classmethod
    def of_items(
        cls,
        shingle_sets: RaggedArray,
        items: np.ndarray,
        segment_size: int,
        settings: ContainmentConfig,
    ) -> Self:
        item_shingles = shingle_sets.take(items)
        rehashed = iter_rehashed_shingles(
            item_shingles.values, settings.hashes, settings.seed
        )
        minhashes = np.concatenate(
            [np.minimum.reduceat(hashes, item_shingles.starts) for hashes in rehashed]
        )
        order = np.argsort(minhashes)
        occupied = np.zeros(_FILTER_SLOTS, bool)
        occupied[_get_filter_slots(minhashes)] = True
        min_size = int(item_shingles.lengths.min())
        min_matches = compute_min_matches(
            settings.hashes,
            settings.min_percent / 100 * min_size / (min_size + segment_size),
        )
        return cls(
            segment_size,
            minhashes[order],
            items[order % len(items)].astype(np.int32),
            occupied,
            min_matches,
        )

    def candidates(
        self, shingles: RaggedArray, settings: ContainmentConfig
    ) -> dict[int, np.ndarray]:
        """Map each text's row index to the items sharing enough MinHash values with its segments, if any."""
        segment_counts = -(-shingles.lengths // self.segment)
        rows = np.repeat(np.arange(len(shingles)), segment_counts)
        segment_starts = shingles.offsets[rows] + self.segment * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        # One segment per column. A text's last segment is padded with its last shingle.
        positions = np.minimum(
            segment_starts + np.arange(self.segment)[:, None],
            shingles.offsets[rows + 1] - 1,
        )
        rehashed = iter_rehashed_shingles(
            shingles.values[positions], settings.hashes, settings.seed
        )

        hit_rows, hit_minhashes = [], []
        for minhashes in (hashes.min(axis=0) for hashes in rehashed):
            hits = np.flatnonzero(self.occupied[_get_filter_slots(minhashes)])
            hits = hits[find(self.minima, minhashes[hits])[1]]
            hit_rows.append(rows[hits])
            hit_minhashes.append(minhashes[hits])
        hit_rows = np.concatenate(hit_rows)
        hit_minhashes = np.concatenate(hit_minhashes)
        order = np.argsort(hit_rows)
        unique_rows, starts = np.unique(hit_rows[order], return_index=True)

        candidates_by_row = {}
        for row, minhashes in zip(
            unique_rows.tolist(), np.split(hit_minhashes[order], starts[1:])
        ):
            items, match_counts = np.unique(
                self.items[find_all_sorted(self.minima, np.unique(minhashes))],
                return_counts=True,
            )
            if match_counts.max() >= self.min_agreement:
                candidates_by_row[row] = items[match_counts >= self.min_agreement]
        return candidates_by_row


class _ItemIndex:
    """Index over one block of items, storing their shingle sets and the size partitions for each shingle width."""

    def __init__(self, items: pa.Table, settings: ContainmentConfig):
        words = _words(items["text"].combine_chunks())
        self.settings = settings
        self.keys = items["item_key"].to_numpy()
        self.sets = words.shingles(settings.shingle_words).distinct()
        widths = np.minimum(words.hashes.lengths, settings.shingle_words)
        segment_sizes = 1 << np.ceil(np.log2(np.maximum(self.sets.lengths, 1))).astype(
            np.int64
        )
        self.partitions: dict[int, list[_SizePartition]] = {}
        for width, segment_size in set(
            zip(widths[widths > 0].tolist(), segment_sizes[widths > 0].tolist())
        ):
            members = np.flatnonzero(
                (widths == width) & (segment_sizes == segment_size)
            )
            self.partitions.setdefault(width, []).append(
                _SizePartition.of_items(self.sets, members, segment_size, settings)
            )

    def search(self, batch: pa.RecordBatch) -> list:
        words, matches = _words(batch["text"]), []
        for width, partitions in self.partitions.items():
            shingles = words.shingles(width)
            for partition in partitions:
                for row, items in partition.candidates(shingles, self.settings).items():
                    item_shingles = self.sets.take(items)
                    overlaps = item_shingles.sums(
                        find(np.sort(shingles[row]), item_shingles.values)[1]
                    )
                    is_contained = (
                        100 * overlaps
                        >= self.settings.min_percent * item_shingles.lengths
                    )
                    matches += [
                        (row, item, count)
                        for item, count in zip(
                            items[is_contained], overlaps[is_contained]
                        )
                    ]
        rows, items, overlaps = np.array(matches, np.int64).reshape(-1, 3).T
        doc_keys = [batch[name].take(rows) for name in ("doc_id", "row_key")]
        return [*doc_keys, self.keys[items], overlaps / self.sets.lengths[items]]


def _with_item_key(benchmark: DataFrame) -> DataFrame:
    return benchmark.selectExpr(
        "item_id", "string(text)", "xxhash64(string(text)) AS item_key"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: ContainmentConfig
) -> DataFrame:
    """Return `(doc_id, row_key, item_key, containment)` for each distinct row and distinct item text it contains."""
    items_df = materialize(
        _with_item_key(benchmark).where("text IS NOT NULL").drop("item_id").distinct()
    )
    total_bytes = items_df.agg(
        F.sum(F.octet_length("text") + _POSTING_BYTES * settings.hashes)
    ).first()[0]
    num_blocks = ceil((total_bytes or 1) / settings.block_bytes)

    def search_block(block_id: int) -> DataFrame:
        index = _ItemIndex(
            items_df.where(F.pmod("item_key", F.lit(num_blocks)) == block_id).toArrow(),
            settings,
        )
        broadcast_index = broadcast(docs.sparkSession, index)
        ddl = "doc_id long, row_key long, item_key long, containment double"
        matches_df = map_text_slices(
            select_id_and_text(docs, row_key()),
            lambda batch: broadcast_index.value.search(batch),
            ddl,
        )
        materialized_df = materialize(matches_df.distinct())
        broadcast_index.unpersist()
        return materialized_df

    return union_all(search_block(block_id) for block_id in range(num_blocks))


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return `(doc_id, item_id, containment)` for each document and each benchmark item it contains.

    `benchmark` must have `item_id` and `text` columns. Matching ignores ASCII case and punctuation. An item
    shorter than one shingle must appear in full. Documents and items with null text or no words never match.
    Duplicate rows count once, ids may be null, and an empty input returns no rows.
    """
    item_ids_df = _with_item_key(benchmark).drop("text").distinct()
    return (
        _find_matches(docs, benchmark, settings)
        .join(item_ids_df, "item_key")
        .select("doc_id", "item_id", "containment")
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best `item_id` with its `containment` for each input row.

    Matching follows `find_contained_items`. Items with identical text count as one, and ties are broken by
    the smallest item id. A clean document has a null `item_id` and a containment of 0.
    """
    item_ids_df = (
        _with_item_key(benchmark)
        .groupBy("item_key")
        .agg(F.min("item_id").alias("item_id"))
    )
    best_item_id = F.min(F.struct(-F.col("containment"), "item_id"))["item_id"].alias(
        "item_id"
    )
    match_summary_df = (
        _find_matches(docs, benchmark, settings)
        .join(item_ids_df, "item_key")
        .groupBy(F.col("doc_id").alias("found_id"), F.col("row_key").alias("found_key"))
        .agg(
            F.count("*").alias("n_items"),
            best_item_id,
            F.max("containment").alias("containment"),
        )
    )
    joined_df = select_id_and_text(docs, row_key()).join(
        match_summary_df, F.expr("doc_id <=> found_id AND row_key = found_key"), "left"
    )
    return joined_df.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(containment, 0) AS containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop documents that contain any benchmark item, as defined by `find_contained_items`."""
    return anti_join_rows(docs, _find_matches(docs, benchmark, settings))
