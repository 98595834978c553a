"""Cross-document passage deduplication using content-defined chunking.

Chunks are deduplicated by digest, and a chunk's owner is the document with the smallest id that contains it. A
passage can only be a duplicate if its inner chunks are. Two exact steps then find the passage boundaries:

1. Each document with repeated chunks is joined to the owners' text around those chunks, and its passages are
   looked up in these excerpts.
2. A few passages consist of repeated chunks but appear in no excerpt, because each owner contains only part of
   the passage. These are matched against each other by hash.

The corpus is shuffled as one narrow row per chunk. Only texts that contain a repeated chunk are shuffled.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.batches import map_text_slices, apply_text_udf
from caretrail.llm.chunking import Chunker
from caretrail.llm.ragged import RaggedArray, find, lengths_to_offsets
from caretrail.llm.tables import (
    ScratchDir,
    select_id_and_text,
    row_key,
    semi_join_rows,
    materialize,
    make_unique_column_name,
    left_join_as_struct,
)
from caretrail.llm.words import Words, mix64, split_words
from caretrail.operators.joins import skew_join

MIN_WORDS = 50

# Segment size in bytes. Chunks in the same segment of their owner's text share one excerpt.
EXCERPT_BYTES = 2048


def _salt_hashes_by_row(hashes: RaggedArray) -> np.ndarray:
    """Salt each hash with its row index, so that equal hashes in different rows become distinct."""
    return hashes.values.view(np.uint64) ^ np.repeat(
        mix64(np.arange(len(hashes), dtype=np.uint64)), hashes.lengths
    )


def _isin_by_row(hashes: RaggedArray, lookup: RaggedArray) -> np.ndarray:
    """Return a flat mask of the hashes that occur in the corresponding row of `lookup`."""
    masks = [
        find(np.sort(lookup_row), row)[1] for row, lookup_row in zip(hashes, lookup)
    ]
    return np.concatenate(masks)


def _hash_passages(words: Words, width: int) -> RaggedArray:
    passages = words.windows(width)
    return passages.with_values(
        words.run_hashes(passages.values, passages.values + width).view(np.int64)
    )


def _extract_distinct_chunks(chunker: Chunker, batch: pa.RecordBatch) -> list:
    """Return each text's distinct chunks, with the byte range around the first occurrence as `start << 32 | end`."""
    texts = RaggedArray.of_texts(batch["text"])
    chunks = chunker.cut(texts)
    _, first_indices, counts = np.unique(
        _salt_hashes_by_row(chunks.digests), return_index=True, return_counts=True
    )
    rows = chunks.digests.row_numbers()[first_indices]
    start, end = (
        bound[first_indices] - texts.offsets[rows]
        for bound in chunker.surroundings(chunks)
    )
    keys = [batch[name].take(rows) for name in ("doc_id", "row_key")]
    return [chunks.digests.values[first_indices], *keys, start << 32 | end, counts > 1]


def _find_repeated_chunks(
    docs: DataFrame, chunker: Chunker, scratch: ScratchDir
) -> DataFrame:
    """Return the `digests` of each row's repeated chunks, grouped by the owner segment where they first occur."""
    schema = "digest long, doc_id long, row_key long, around long, recurs boolean"
    chunks_df = map_text_slices(
        select_id_and_text(docs, row_key()),
        partial(_extract_distinct_chunks, chunker),
        schema,
    )
    owners_df = chunks_df.groupBy("digest").agg(
        F.min("doc_id").alias("owner_id"),
        F.min_by("row_key", "doc_id").alias("owner_key"),
        F.min_by("around", "doc_id").alias("around"),
        F.max("doc_id").alias("last_id"),
    )
    shared_chunks_df = scratch.table(
        owners_df.where("owner_id < last_id").drop("last_id")
    )
    repeats_df = (
        chunks_df.drop("around")
        .join(shared_chunks_df, "digest")
        .where("row_key != owner_key OR recurs")
    )
    start = F.shiftright("around", 32)
    end = F.col("around").bitwiseAND(0xFFFFFFFF)
    segment = F.floor(start / EXCERPT_BYTES).alias("stretch")
    by_segment = repeats_df.groupBy(
        "doc_id", "row_key", "owner_id", "owner_key", segment
    )
    bounds = [
        F.min(start).cast("int").alias("start"),
        F.max(end).cast("int").alias("end"),
    ]
    return by_segment.agg(*bounds, F.collect_set("digest").alias("digests")).drop(
        "stretch"
    )


def _join_excerpts(docs: DataFrame, repeats_df: DataFrame) -> DataFrame:
    """Return the rows with repeated chunks, joined to their `digests` and the `excerpts` of earlier documents."""
    keys = ["doc_id", "row_key"]
    excerpt_keys = ["owner_id", "owner_key", "start", "end"]

    def lookup_texts(keys_df: DataFrame) -> DataFrame:
        return select_id_and_text(
            semi_join_rows(docs, keys_df.toDF(*keys).distinct()), row_key()
        ).dropDuplicates(keys)

    ranges_df = repeats_df.where("owner_id < doc_id").select(excerpt_keys).distinct()
    owners_df = lookup_texts(ranges_df.select(excerpt_keys[:2])).toDF(
        "owner_id", "text", "owner_key"
    )
    excerpt = F.expr("substr(binary(text), start + 1, `end` - start)").alias("excerpt")
    excerpts_df = ranges_df.join(owners_df, excerpt_keys[:2]).select(
        *excerpt_keys, excerpt
    )
    row_excerpts_df = (
        skew_join(repeats_df, excerpts_df, excerpt_keys)
        .groupBy(keys)
        .agg(
            F.flatten(F.collect_list("digests")).alias("digests"),
            F.collect_list(F.expr("if(owner_id < doc_id, excerpt, NULL)")).alias(
                "excerpts"
            ),
        )
    )
    return lookup_texts(repeats_df.select(keys)).join(row_excerpts_df, keys)


def _verify_passages(chunker: Chunker, batch: pa.RecordBatch) -> list:
    """Return a bitmap of passages found in the excerpts, and hashes of the others whose inner chunks all repeat."""
    chunks = chunker.cut(RaggedArray.of_texts(batch["text"]))
    width = chunker.passage_words
    passages = _hash_passages(chunks.words, width)

    excerpt_hashes = _hash_passages(
        split_words(RaggedArray.of_texts(batch["excerpts"].flatten())), width
    )
    row_offsets = excerpt_hashes.offsets[
        lengths_to_offsets(batch["excerpts"].value_lengths().to_numpy())
    ]
    is_confirmed = _isin_by_row(
        passages, RaggedArray(excerpt_hashes.values, row_offsets)
    )

    new_chunk_cumsum = lengths_to_offsets(
        ~_isin_by_row(chunks.digests, RaggedArray.of_lists(batch["digests"]))
    )
    start, stop = chunker.inner_chunks(chunks, chunks.words.windows(width).values)
    unconfirmed = passages.where(
        (new_chunk_cumsum[start] == new_chunk_cumsum[stop]) & ~is_confirmed
    ).distinct()
    bitmaps = [
        np.packbits(row).tobytes() if row.any() else None
        for row in passages.with_values(is_confirmed)
    ]
    return [batch["doc_id"], batch["row_key"], bitmaps, unconfirmed.as_lists()]


def _find_repeated_passages(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """For each row with duplicate passages, return a `confirmed` bitmap and the `hashes` of additional matches."""
    keys = ["doc_id", "row_key"]
    with ScratchDir(docs.sparkSession) as scratch:
        repeats_df = scratch.table(_find_repeated_chunks(docs, chunker, scratch))
        schema = "doc_id long, row_key long, confirmed binary, doubtful array<long>"
        candidates_df = _join_excerpts(docs, repeats_df)
        verified_df = scratch.table(
            map_text_slices(candidates_df, partial(_verify_passages, chunker), schema)
        )

        unconfirmed_df = verified_df.select(
            *keys, F.explode("doubtful").alias("passage")
        )
        id_ranges_df = unconfirmed_df.groupBy("passage").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        duplicates_df = skew_join(
            unconfirmed_df, id_ranges_df.where("first < last"), "passage", "inner"
        ).where("first < doc_id")
        hash_matches_df = duplicates_df.groupBy(keys).agg(
            F.collect_list("passage").alias("hashes")
        )
        return materialize(
            verified_df.where("confirmed IS NOT NULL")
            .drop("doubtful")
            .join(hash_matches_df, keys, "full")
        )


def _strip_passages(width: int, batch: pa.RecordBatch) -> list:
    """Return each text without its duplicate passages, plus the removed character spans and word count."""
    texts = RaggedArray.of_texts(batch["text"])
    words = split_words(texts)
    passages = _hash_passages(words, width)
    hash_matches = passages.with_values(
        _isin_by_row(passages, RaggedArray.of_lists(batch["hashes"]))
    )
    bitmaps = RaggedArray.of_texts(batch["confirmed"])

    cleaned_texts = [None] * len(texts)
    spans = [[]] * len(texts)
    word_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(passages.lengths):
        is_duplicate = hash_matches[row]
        is_duplicate[np.flatnonzero(np.unpackbits(bitmaps[row]))] = True
        starts = np.flatnonzero(is_duplicate) + words.hashes.offsets[row]
        has_gap = np.diff(starts) > width
        span_starts = starts[np.r_[True, has_gap]]
        span_stops = starts[np.r_[has_gap, True]] + width
        # Remove each passage's trailing whitespace as well.
        byte_ends = np.minimum(
            words.starts.take(span_stops, mode="clip"), texts.offsets[row + 1]
        )
        byte_ends[span_stops == len(words.starts)] = texts.offsets[row + 1]
        boundaries = [
            texts.offsets[row],
            *np.column_stack([words.starts[span_starts], byte_ends]).flat,
            texts.offsets[row + 1],
        ]
        parts = [
            texts.values[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(boundaries)
        ]
        char_offsets = np.cumsum([len(part) for part in parts]).tolist()
        cleaned_texts[row], spans[row] = "".join(parts[::2]), list(
            zip(char_offsets[::2], char_offsets[1::2])
        )
        word_counts[row] = (span_stops - span_starts).sum()
    return [cleaned_texts, spans, word_counts]


def _with_passage_removals(
    docs: DataFrame, column_name: str, min_words: int
) -> DataFrame:
    """Add a struct column with the remaining `text` (null if unchanged) and the removed `spans` and `words` count."""
    matches_df = _find_repeated_passages(
        select_id_and_text(docs).where("doc_id IS NOT NULL"), Chunker(min_words)
    )
    matches = F.col(column_name)
    removals = apply_text_udf(
        partial(_strip_passages, min_words),
        "text string, spans array<struct<start: int, end: int>>, words long",
        text=F.when(matches.isNotNull(), F.col("text").cast("string")),
        confirmed=matches["confirmed"],
        hashes=matches["hashes"],
    )
    return left_join_as_struct(docs, matches_df, column_name).withColumn(
        column_name, removals
    )


def deduplicate_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `has_repeats`, `removed_words` and `removed_spans` per input row.

    A word is removed if it is part of a sequence of `min_words` words that also occurs in a document with a
    smaller id. Words are compared verbatim, ignoring the ASCII whitespace between them. Spans are zero-based,
    end-exclusive character offsets into the original text.

    Null, empty and shorter texts are unchanged. Duplicates within one text or among rows that share an id are
    kept. Rows with a null id are neither modified nor matched against. An empty corpus returns no rows.
    """
    return _with_passage_removals(
        select_id_and_text(docs), "cuts", min_words
    ).selectExpr(
        "doc_id",
        "coalesce(cuts.text, text) AS text",
        "cuts.words > 0 AS has_repeats",
        "cuts.words AS removed_words",
        "cuts.spans AS removed_spans",
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Replace each text with its `deduplicate_passages` result, dropping rows whose words are all removed.

    If an `n_chars` column exists, it is recomputed for modified rows.
    """
    temp_column = make_unique_column_name(docs, "cuts")
    cleaned_text = F.col(temp_column)["text"]
    updates = {"text": F.coalesce(cleaned_text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(cleaned_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    retained_df = _with_passage_removals(docs, temp_column, min_words).where(
        cleaned_text.isNull() | cleaned_text.rlike(r"\S")
    )
    return retained_df.withColumns(updates).drop(temp_column)
