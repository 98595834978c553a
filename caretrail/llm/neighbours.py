"""Approximate nearest neighbour search by cosine similarity, using an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to the sign bits of random projections and is stored as a sorted array of those
hashes. A query finds its longest matching prefix, then shortens the prefix in all trees synchronously until
it has enough candidates. The candidates are ranked by exact cosine similarity.

Vectors are hash-partitioned by row into shards of bounded size, so dense clusters and duplicate embeddings do not
cause skew. Queries are partitioned into blocks of bounded size, and each block is searched against every shard.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.llm.batches import map_groups
from caretrail.llm.ragged import RaggedArray, concat_ranges

HASH_BITS = 32


@dataclass(frozen=True)
class LSHForestConfig:
    """Index size and search parameters for an LSH Forest.

    In a shard of `n` vectors, a query widens its search until the matching subtrees hold `effort * n ** 0.8` entries.
    The default keeps recall above 0.9 even for unstructured vectors, whose neighbours are barely closer than
    other vectors. Clustered vectors need much less effort. `shard_rows` bounds both vectors and queries per task.
    """

    trees: int = 128
    effort: float = 3.0
    shard_rows: int = 25_000
    seed: int = 1


class LSHForest:
    """LSH index that stores all trees in one sorted array, keyed by tree index followed by hash bits."""

    def __init__(self, vectors: np.ndarray, settings: LSHForestConfig):
        shape = (settings.trees, vectors.shape[1], HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(shape)
        self._size = len(vectors)
        keys = self.keys_of(vectors)
        self._rows = np.concatenate(
            [np.argsort(tree_keys).astype(np.int32) for tree_keys in keys]
        )
        keys.sort(axis=1)
        self._keys = keys.ravel()

    def keys_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash keys as an array of shape `(num_trees, num_vectors)`."""
        keys = np.empty((len(self._planes), len(vectors)), np.int64)
        for tree_idx, planes in enumerate(self._planes):
            keys[tree_idx] = np.packbits(vectors @ planes > 0, axis=1).view(">u4")[:, 0]
            keys[tree_idx] |= tree_idx << HASH_BITS
        return keys

    def candidates(self, keys: np.ndarray, entries: int, distinct: int) -> np.ndarray:
        """Return the indices of the candidate rows for a query's `keys`.

        Uses the longest prefixes that match at least `entries` index entries and `distinct` distinct rows,
        and falls back to all rows.
        """
        positions = np.searchsorted(self._keys, keys)
        adjacent_keys = self._keys.take([positions - 1, positions], mode="clip")
        min_shift = min(int((adjacent_keys ^ keys).min()).bit_length(), HASH_BITS)
        for shift in range(min_shift, HASH_BITS):
            prefixes = keys >> shift
            starts, stops = np.searchsorted(
                self._keys, [prefixes << shift, (prefixes + 1) << shift]
            )
            if (stops - starts).sum() >= entries:
                is_candidate = np.zeros(self._size, bool)
                is_candidate[self._rows[concat_ranges(starts, stops - starts)]] = True
                if is_candidate.sum() >= distinct:
                    return np.flatnonzero(is_candidate)
        return np.arange(self._size)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to roughly unit length by a power of two, preventing overflow without changing cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _search_cells(
    count: int,
    settings: LSHForestConfig,
    batch: pa.RecordBatch,
    cells: list[np.ndarray],
) -> list:
    """Return the top `count` candidates for each query in each cell (a shard paired with a query block)."""
    ids = batch["vec_id"].to_numpy()
    is_query = np.asarray(batch["is_query"])
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for rows in cells:
        query_mask = is_query[rows]
        if query_mask.all() or not query_mask.any():
            continue
        matrix = _rescale_vectors(
            RaggedArray.of_lists(
                batch["embedding"].slice(rows[0], len(rows))
            ).values.reshape(len(rows), -1)
        )
        vectors = matrix[~query_mask]
        vec_ids = ids[rows[~query_mask]]
        queries = matrix[query_mask]
        forest = LSHForest(vectors, settings)
        norms = np.sqrt(np.square(vectors).sum(axis=1))
        min_entries = ceil(settings.effort * len(vectors) ** 0.8)
        # Duplicates of the query match in every tree, so also require a minimum number of distinct rows.
        min_distinct = max(
            min_entries // 3,
            np.sort(np.unique_counts(vec_ids).counts)[-count - 1 :].sum(),
        )
        for query_id, query, keys in zip(
            ids[rows[query_mask]], queries, forest.keys_of(queries).T
        ):
            candidates = forest.candidates(keys, min_entries, min_distinct)
            candidates = candidates[vec_ids[candidates] != query_id]
            # Unlike matmul, einsum rounds identical vectors identically, so their ties are broken by id.
            scores = np.einsum("ij,j->i", vectors[candidates], query) / (
                norms[candidates] * np.sqrt(np.square(query).sum())
            )
            order = np.lexsort((vec_ids[candidates], -scores))
            top_k = order[
                np.sort(np.unique(vec_ids[candidates[order]], return_index=True)[1])[
                    :count
                ]
            ]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    vec_ids[candidates[top_k]],
                    scores[top_k],
                )
            )
    return [np.concatenate(column) for column in zip(*results)]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr("bigint(vec_id)", "cast(embedding AS array<double>)")
    return typed_df.where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    settings: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return up to `count` approximate nearest neighbours per query as `(query_id, rank, vec_id, score)`.

    Both inputs must have `vec_id` and `embedding` columns. A query never matches its own id. `score` is the exact
    cosine similarity in double precision, ranks start at 1, and ties are broken by the smaller id.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero, or contain a null or
    non-finite component. Vectors of different dimensions are not compared. Rows that share an id are
    deduplicated, keeping the highest score. The result is empty if either input is empty.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    num_shards, num_blocks = (
        max(ceil(df.count() / settings.shard_rows), 1) for df in (vectors, queries)
    )
    index_df = vectors.distinct().withColumns(
        {
            "shard": _hash_partition_id(num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    query_df = queries.distinct().withColumns(
        {
            "shard": _explode_partition_ids(num_shards),
            "block": _hash_partition_id(num_blocks),
        }
    )
    combined_df = index_df.withColumn("is_query", F.lit(False)).union(
        query_df.withColumn("is_query", F.lit(True))
    )
    cell_key = F.xxhash64("shard", "block", F.size("embedding")).alias("cell")
    cells_df = combined_df.select(cell_key, "vec_id", "embedding", "is_query")
    candidates_df = map_groups(
        cells_df,
        "cell",
        partial(_search_cells, count, settings),
        "query_id long, vec_id long, score double",
    )

    scores_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= count
    )
