"""Near-duplicate detection using MinHash LSH, exact Jaccard verification and connected components.

Documents with identical shingle sets are deduplicated into one node. Nodes that match on a signature
band share a bucket, and each bucket is resolved without materializing all of its pairs:

1. Compare every member with one pivot. This connects a group of near duplicates in linear time.
2. In buckets that still span several components, compare the members outside the largest component
   with all others, in tiles of bounded size. Oversized buckets are pruned first, using an exact count of
   each document's unique shingles to drop those that only share boilerplate.

Candidates are filtered by signature, then verified on their full shingle sets. For verification, similar
nodes are partitioned into cells of bounded size, and a node probes a cell once instead of joining to each member.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.frames import quoted
from caretrail.llm.batches import map_groups, map_text_slices, iter_text_slices
from caretrail.llm.components import connected_components
from caretrail.llm.minhash import compute_min_matches, iter_rehashed_shingles
from caretrail.llm.ragged import RaggedArray, find_all_sorted, lengths_to_offsets
from caretrail.llm.tables import (
    ScratchDir,
    select_id_and_text,
    row_key,
    semi_join_rows,
    anti_join_rows,
    materialize,
)
from caretrail.llm.words import lower_ascii, split_words
from caretrail.operators.joins import skew_join


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents match if their `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`%.
    With the defaults, the false negative rate is about 2e-6 for a pair exactly at the threshold, and far
    lower for more similar pairs. `tile_rows` and `cell_shingles` only bound per-task memory.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 50
    band_rows: int = 5
    seed: int = 1
    tile_rows: int = 1024
    cell_shingles: int = 200_000

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        return compute_min_matches(self.hashes, self.min_percent / 100)

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        return (
            split_words(lower_ascii(RaggedArray.of_texts(texts)))
            .shingles(self.shingle_words)
            .distinct()
        )

    def signatures(self, column: pa.Array) -> np.ndarray:
        return (
            RaggedArray.of_texts(column).values.view(np.uint16).reshape(-1, self.hashes)
        )


def _compute_sketches(settings: NearDuplicateConfig, batch: pa.RecordBatch) -> list:
    """Compute each text's shingle count, shingle set digest and MinHash signature (16 bits per hash)."""
    sets = settings.shingle_sets(batch["text"])
    non_empty = sets.lengths > 0
    starts = sets.starts[non_empty]
    minhashes = [
        np.minimum.reduceat(hashes, starts)
        for hashes in iter_rehashed_shingles(
            sets.values, settings.hashes, settings.seed
        )
    ]
    packed = (np.stack(minhashes, axis=1) >> 32).astype(np.uint16)
    signatures = RaggedArray(
        packed.ravel(), lengths_to_offsets(non_empty * settings.hashes)
    )
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return [
        batch["doc_id"],
        batch["row_key"],
        sets.lengths,
        digests,
        signatures.as_binary(),
    ]


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct non-empty shingle set, keeping the row with the smallest `doc_id`."""
    representative = F.min(
        F.struct("doc_id", "row_key", "n_shingles", "signature")
    ).alias("smallest")
    return (
        sketches.groupBy("digest")
        .agg(representative)
        .select(F.monotonically_increasing_id().alias("node"), "digest", "smallest.*")
    )


def _find_shared_buckets(nodes: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    """Return `(bucket, node, pivot)` for LSH buckets with more than one member."""
    band_bytes = 2 * settings.band_rows
    bands = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {settings.bands - 1})) AS band"
    )
    members = bands.selectExpr(
        "node",
        f"xxhash64(band, substr(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return skew_join(members, buckets.where("size > 1").drop("size"), "bucket", "inner")


def _assign_cells(
    nodes: DataFrame, members: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Group the nodes that share a bucket by their lowest pivot, and hash-partition each group into cells."""
    min_pivots = members.groupBy("node").agg(F.min("pivot").alias("home"))
    candidates = nodes.drop("digest").join(min_pivots, "node")
    cell_counts = candidates.groupBy("home").agg(
        F.ceil(F.sum("n_shingles") / settings.cell_shingles).alias("cells")
    )
    cell = F.xxhash64("home", F.pmod(F.xxhash64("node"), "cells"))
    return (
        skew_join(candidates, cell_counts, "home")
        .withColumn("cell", cell)
        .drop("home", "cells")
    )


def _build_pivot_probes(
    members: DataFrame, candidates: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return `(cell, node)` probes from each pivot to the cells of bucket members with a similar signature."""
    min_matches = settings.min_agreement

    @F.arrow_udf("boolean")
    def signatures_match(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (settings.signatures(left) == settings.signatures(right)).sum(axis=1)
            >= min_matches
        )

    pivots = (
        members.where("node != pivot")
        .groupBy("node")
        .agg(F.collect_set("pivot").alias("pivots"))
    )
    pairs = candidates.join(pivots, "node").selectExpr(
        "cell", "signature AS own", "explode(pivots) AS node"
    )
    with_signatures = skew_join(
        pairs, candidates.select("node", "signature"), "node", "inner"
    )
    return with_signatures.where(signatures_match("own", "signature")).select(
        "cell", "node"
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, with per-bucket statistics."""
    component_stats = members.groupBy("bucket", "label").agg(
        F.count("*").alias("n"), F.min("n_shingles").alias("least")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("n").alias("size"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.max(F.struct("n", "label"))["label"].alias("main_label"),
        F.min("least").alias("fewest_shingles"),
    )
    return skew_join(members, bucket_stats.where("outsiders > 0"), "bucket", "inner")


def _prune_crowded_buckets(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Drop members of oversized buckets that have too many unique shingles to match any other member."""

    def explode_shingles(batch: pa.RecordBatch) -> list:
        sets = settings.shingle_sets(batch["text"])
        return [sets.values.view(np.int64), batch["node"].take(sets.row_numbers())]

    member_texts = texts.join(members.select("node").distinct(), "node").select(
        "node", "text"
    )
    by_shingle = map_text_slices(
        member_texts, explode_shingles, "shingle long, node long"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    ).where("n = 1")
    unique_counts = unique_shingles.groupBy("node").agg(F.count("*").alias("private"))
    max_overlap = F.expr("n_shingles - coalesce(private, 0)")
    min_union = (
        F.col("n_shingles") + F.greatest("fewest_shingles", max_overlap) - max_overlap
    )
    return members.join(unique_counts, "node", "left").where(
        100 * max_overlap >= settings.min_percent * min_union
    )


def _build_tile_probes(
    members: DataFrame, candidates: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return `(cell, node)` probes from nodes outside a bucket's largest component to similar members of other components."""
    min_matches = settings.min_agreement

    def compare_signatures(batch: pa.RecordBatch, tiles: list[np.ndarray]) -> list:
        node, label, cell = (
            batch[name].to_numpy() for name in ("node", "label", "cell")
        )
        is_probe, is_main = (
            np.asarray(batch[name]) for name in ("is_guest", "is_main")
        )
        signatures = settings.signatures(batch["signature"])
        probes = set()
        for rows in tiles:
            build_rows = rows[~is_probe[rows]]
            for probe_row in rows[is_probe[rows]]:
                # Nodes outside the largest component are on both the build and probe sides, so compare each pair once.
                others = build_rows[
                    (label[build_rows] != label[probe_row])
                    & (is_main[build_rows] | (node[build_rows] < node[probe_row]))
                ]
                matches = others[
                    (signatures[others] == signatures[probe_row]).sum(axis=1)
                    >= min_matches
                ]
                probes.update(
                    (cell_id, node[probe_row])
                    for cell_id in set(cell[matches].tolist())
                )
        return np.array(list(probes), np.int64).reshape(-1, 2).T

    probe_blocks, build_blocks = (
        f"ceil({count_col} / {settings.tile_rows})"
        for count_col in ("outsiders", "size")
    )
    tiles_expr = f"""concat(
        transform(sequence(0, {probe_blocks} - 1), block ->
            struct(xxhash64(bucket, block, pmod(xxhash64(node), {build_blocks})) AS tile, false AS is_guest)),
        transform(if(is_main, array(), sequence(0, {build_blocks} - 1)), block ->
            struct(xxhash64(bucket, pmod(xxhash64(node), {probe_blocks}), block) AS tile, true AS is_guest)))"""
    with_signatures = members.join(
        candidates.select("node", "cell", "signature"), "node"
    )
    tiled = with_signatures.withColumn(
        "is_main", F.expr("label = main_label")
    ).selectExpr(
        "node", "label", "cell", "signature", "is_main", f"inline({tiles_expr})"
    )
    return map_groups(tiled, "tile", compare_signatures, "cell long, node long")


def _iter_cell_links(
    build_sets: list[np.ndarray],
    labels: np.ndarray,
    probes: Iterator[tuple[np.ndarray, int]],
    min_percent: int,
) -> Iterator[tuple[int, int]]:
    """Compare each probe's shingle set with every set in the cell, yielding only edges that merge components."""
    sizes = np.array([len(shingles) for shingles in build_sets])
    shingles = np.concatenate(build_sets)
    order = np.argsort(shingles)
    shingles, set_indices = (
        shingles[order],
        np.repeat(np.arange(len(sizes)), sizes)[order],
    )
    for probe_set, label in probes:
        overlap = np.bincount(
            set_indices[find_all_sorted(shingles, probe_set)], minlength=len(sizes)
        )
        matched_labels = sorted(
            {
                label,
                *labels[
                    100 * overlap >= min_percent * (sizes + len(probe_set) - overlap)
                ].tolist(),
            }
        )
        yield from ((other, matched_labels[0]) for other in matched_labels[1:])
        labels[np.isin(labels, matched_labels)] = matched_labels[0]


def _verify_candidates(
    probes: DataFrame, texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return edges between the labels of probes and cell members whose exact Jaccard similarity meets the threshold."""

    def verify_cells(batch: pa.RecordBatch, cells: list[np.ndarray]) -> list:
        sets = [
            shingles
            for chunk in iter_text_slices(batch)
            for shingles in settings.shingle_sets(chunk["text"])
        ]
        label = batch["label"].to_numpy()
        is_probe = np.asarray(batch["is_guest"])
        edges = []
        for rows in cells:
            build_rows = rows[~is_probe[rows]]
            cell_probes = ((sets[row], int(label[row])) for row in rows[is_probe[rows]])
            edges += _iter_cell_links(
                [sets[row] for row in build_rows],
                label[build_rows],
                cell_probes,
                settings.min_percent,
            )
        return np.array(edges, np.int64).reshape(-1, 2).T

    probe_side = skew_join(probes, texts.drop("cell"), "node", "inner").withColumn(
        "is_guest", F.lit(True)
    )
    build_side = texts.join(probes, "cell", "left_semi").withColumn(
        "is_guest", F.lit(False)
    )

    # Salt cells with too many probes for one task, replicating the build side for each salt value.
    num_salts = F.ceil(F.sum("n_shingles") / settings.cell_shingles).alias("sittings")
    salt_counts = probe_side.groupBy("cell").agg(num_salts)
    salt_expr = "explode(if(is_guest, array(pmod(xxhash64(node), sittings)), sequence(0, sittings - 1)))"
    salted = skew_join(
        probe_side.unionByName(build_side), salt_counts, "cell"
    ).withColumn("sitting", F.expr(salt_expr))
    keyed = salted.selectExpr(
        "xxhash64(cell, sitting) AS meeting", "label", "is_guest", "text"
    )
    return map_groups(keyed, "meeting", verify_cells, "label long, other long")


def _build_remaining_probes(
    members: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return probes for the candidate pairs that are still in different components after the pivot pass."""
    columns = ["bucket", "node", "label", "n_shingles"]
    unresolved = scratch.table(
        _find_unresolved_buckets(
            members.where("node != pivot").join(candidates, "node").select(columns)
        )
    )
    is_oversized = F.col("outsiders") > settings.tile_rows
    if not unresolved.where(is_oversized).isEmpty():
        pruned = scratch.table(
            _prune_crowded_buckets(
                unresolved.where(is_oversized), texts, settings
            ).select(columns)
        )
        unresolved = unresolved.where(~is_oversized).unionByName(
            _find_unresolved_buckets(pruned)
        )
    return _build_tile_probes(unresolved, candidates, settings)


def _find_components(
    docs: DataFrame,
    sketches: DataFrame,
    settings: NearDuplicateConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return `(doc_id, component)` for each document connected, directly or transitively, to one with a smaller id."""
    nodes = scratch.table(_deduplicate_shingle_sets(sketches))
    exact_duplicates = skew_join(
        sketches.select("digest", "doc_id"),
        nodes.selectExpr("digest", "doc_id AS first"),
        "digest",
    )
    members = scratch.table(_find_shared_buckets(nodes, settings))
    candidates = scratch.table(_assign_cells(nodes, members, settings))
    join_keys = ["doc_id", "row_key"]
    candidate_docs = select_id_and_text(
        semi_join_rows(docs, candidates), row_key()
    ).dropDuplicates(join_keys)
    texts = scratch.table(
        candidate_docs.join(candidates.drop("signature"), join_keys).drop("row_key")
    )

    probes = scratch.table(
        _build_pivot_probes(members, candidates, settings).distinct()
    )
    edges = _verify_candidates(
        probes, texts.withColumnRenamed("doc_id", "label"), settings
    )
    components = connected_components(
        edges.union(exact_duplicates.drop("digest")), scratch
    ).toDF("doc_id", "component")

    labelled = candidates.join(components, "doc_id", "left").withColumn(
        "label", F.coalesce("component", "doc_id")
    )
    probes = scratch.table(
        _build_remaining_probes(members, labelled, texts, settings, scratch).distinct()
    )
    if probes.isEmpty():
        return components
    edges = _verify_candidates(
        probes, texts.join(labelled.select("node", "label"), "node"), settings
    )
    return connected_components(edges.union(components), scratch).toDF(
        "doc_id", "component"
    )


def _assign_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    docs = select_id_and_text(docs)
    schema = (
        "doc_id long, row_key long, n_shingles long, digest binary, signature binary"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sketches = scratch.table(
            map_text_slices(
                select_id_and_text(docs, row_key()),
                partial(_compute_sketches, settings),
                schema,
            )
        )
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        with_components = sketches.join(
            _find_components(docs, valid_sketches, settings, scratch), "doc_id", "left"
        )
        group_exprs = [
            "coalesce(component, doc_id) AS component_id",
            "component IS NULL AS kept",
        ]
        return materialize(
            with_components.selectExpr("doc_id", "row_key", "n_shingles", *group_exprs)
        )


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words for a
    full shingle is treated as a single shingle. `component_id` is the smallest id in the connected
    component, and the document with that id is marked `kept`.

    Null or blank texts have no shingles and never match. Rows with a null id never match either; they are
    kept and have a null component. Rows that share an id are treated as one document, which can match on
    any of its texts. An empty corpus returns no rows.
    """
    return _assign_duplicate_groups(docs, settings).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving all columns.

    If several rows share the kept id, only one is retained. All rows with a null id are retained.
    """
    assignments = _assign_duplicate_groups(docs, settings).where("doc_id IS NOT NULL")
    id_counts = (
        assignments.where("kept")
        .groupBy("doc_id")
        .agg(F.min("row_key").alias("row_key"), F.count("*").alias("n"))
    )
    duplicate_ids = materialize(id_counts.where("n > 1"))
    if duplicate_ids.isEmpty():
        return anti_join_rows(docs, assignments.where("NOT kept"))
    excluded = (
        assignments.where("NOT kept")
        .unionByName(assignments.join(duplicate_ids, "doc_id", "left_semi"))
        .distinct()
    )
    representatives = (
        semi_join_rows(docs, duplicate_ids)
        .dropDuplicates(["doc_id"])
        .select(*map(quoted, docs.columns))
    )
    return anti_join_rows(docs, materialize(excluded)).union(representatives)
