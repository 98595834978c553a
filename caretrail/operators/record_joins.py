"""Skew-aware one-to-many left joins to several cleaned tables, where each join fans out the rows.

The output for one join key is a Cartesian product, modeled as a grid with one axis per table. When a grid is
too large for one task, each axis is salted into chunks and each row is replicated to every cell that covers
its chunk (Afrati and Ullman, 2010). Work is therefore partitioned by output size, however small the inputs
are. Only the inputs are shuffled; the fan-out happens in the task that writes the output.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.concurrency import map_concurrently
from caretrail.frames import Tables, union_all
from caretrail.operators.cleaning import get_clean_table
from caretrail.operators.joins import (
    BROADCAST_MAX_ROWS,
    MAX_CHUNKS,
    collect_if_small,
    skew_join,
)
from caretrail.schema import PERSON, VISIT, Table
from caretrail.sources.workspace import staged

PERSON_JOIN_KEYS = (PERSON.key,)
VISIT_JOIN_KEYS = (PERSON.key, VISIT.key)

ROWS_PER_CELL = 20_000

_SIZE_PRODUCT_SQL = "aggregate(sizes, 1D, (so_far, size) -> so_far * size)"


class JoinSpec(NamedTuple):
    """A table to join on `keys`, contributing its primary key and `columns` to the output."""

    table: Table
    keys: tuple[str, ...]
    columns: tuple[str, ...]


def _compute_salt_grids(sizes: DataFrame) -> DataFrame | None:
    """Return per-axis chunk counts (`_chunks`) for keys whose fan-out exceeds `ROWS_PER_CELL`, or None if none do."""
    fanout_df = sizes.withColumn("rows", F.expr(_SIZE_PRODUCT_SQL))
    exponent = f"ln(least(rows / {ROWS_PER_CELL}, {MAX_CHUNKS})) / ln(rows)"
    chunk_counts = F.expr(
        f"transform(sizes, size -> int(round(pow(size, {exponent}))))"
    )
    grids = (
        fanout_df.where(f"rows > {ROWS_PER_CELL}")
        .withColumn("_chunks", chunk_counts)
        .drop("sizes", "rows")
    )
    collected = collect_if_small(grids, BROADCAST_MAX_ROWS)
    if collected is None:
        return staged(grids)
    return (
        F.broadcast(grids.sparkSession.createDataFrame(collected, grids.schema))
        if collected.num_rows
        else None
    )


def _salt_and_replicate(
    rows: DataFrame, grids: DataFrame | None, keys: Sequence[str], axis: int, salt: str
) -> DataFrame:
    """Assign each row to a chunk of `axis` by `salt`, and replicate it to every `_cell` covering that chunk."""
    if grids is None:
        return rows

    def build_product_sql(array_sql: str) -> str:
        return f"aggregate({array_sql}, 1, (so_far, chunks) -> so_far * chunks)"

    stride = build_product_sql(f"slice(_chunks, 1, {axis})")
    num_chunks = f"_chunks[{axis}]"
    cell_id = f"int(other % {stride} + {stride} * (pmod({salt}, {num_chunks}) + {num_chunks} * (other div {stride})))"
    cell_ids = f"transform(sequence(0, int({build_product_sql('_chunks')} div {num_chunks}) - 1), other -> {cell_id})"
    return skew_join(rows, grids, keys).withColumn(
        "_cell", F.expr(f"explode(IF(_chunks IS NULL, array(0), {cell_ids}))")
    )


class RecordJoiner:
    """Runs left joins against a set of tables, each of which is cleaned and materialized once.

    Each table's columns are packed into one struct, which later joins copy as a single value.
    Call `unpacked` to flatten the structs.
    """

    def __init__(self, tables: Tables, specs: Sequence[JoinSpec]):
        def stage_table(spec: JoinSpec) -> DataFrame:
            table = spec.table
            key_columns = dict.fromkeys([*spec.keys, spec.table.key])
            clean_df = get_clean_table(
                tables, table, *key_columns, *spec.columns
            ).dropna(subset=list(spec.keys))
            # The row ID distinguishes duplicate rows, and materializing it keeps it stable across task retries.
            staged_df = staged(
                clean_df.withColumn("_number", F.monotonically_increasing_id())
            )
            return staged_df.selectExpr(
                *key_columns,
                f"struct({', '.join(spec.columns)}) AS {table.name}",
                "_number",
            )

        self._spark = tables[PERSON.name].sparkSession
        self._rows = dict(zip(specs, map_concurrently(self._spark, stage_table, specs)))

    def _sizes(self, specs: Sequence[JoinSpec], keys: Sequence[str]) -> DataFrame:
        """Return a `sizes` array per join key, holding the fan-out factor of each table."""
        tagged_df = union_all(
            self._rows[spec].selectExpr(*keys, f"{axis} AS axis")
            for axis, spec in enumerate(specs)
        )
        sizes_sql = ", ".join(
            f"double(greatest(count_if(axis = {axis}), 1))"
            for axis in range(len(specs))
        )
        return tagged_df.groupBy(*keys).agg(
            F.expr(f"array({sizes_sql}) AS sizes"), F.min("axis").alias("first_axis")
        )

    def person_grids(self, specs: Sequence[JoinSpec]) -> DataFrame | None:
        """Compute the salt grids for joining one row per person to the tables in `specs`."""
        return _compute_salt_grids(
            self._sizes(specs, PERSON_JOIN_KEYS).selectExpr(
                *PERSON_JOIN_KEYS, "array_prepend(sizes, 1D) AS sizes"
            )
        )

    def attach(
        self, rows: DataFrame, specs: Sequence[JoinSpec], grids: DataFrame | None
    ) -> DataFrame:
        """Left join `rows` to tables with the same join keys in one shuffle, salted according to `grids`."""
        keys, right_dfs = list(specs[0].keys), [self._rows[spec] for spec in specs]
        rows = rows if "_salt" in rows.columns else rows.withColumn("_salt", F.lit(0))
        if grids is not None:
            rows = _salt_and_replicate(rows, grids, keys, 0, "_salt")
            right_dfs = [
                _salt_and_replicate(
                    right_df, grids, keys, axis, "xxhash64(_number)"
                ).drop("_chunks")
                for axis, right_df in enumerate(right_dfs, 1)
            ]
            keys.append("_cell")
        # An explicit partition count stops AQE from coalescing partitions based on their small input size.
        rows = rows.repartition(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), *keys
        )
        for axis, right_df in enumerate(right_dfs, 1):
            rows = rows.join(right_df, keys, "left")
            if grids is not None:
                # A salted axis always has matches, so an empty chunk must not emit a null-padded row.
                rows = rows.where(f"_number IS NOT NULL OR nvl(_chunks[{axis}], 1) = 1")
            rows = rows.withColumn("_salt", F.xxhash64("_salt", "_number")).drop(
                "_number"
            )
        return rows.drop("_chunks", "_cell")

    def _split(
        self, person_specs: Sequence[JoinSpec], visit_specs: Sequence[JoinSpec]
    ) -> list[DataFrame | None]:
        """Compute the person and visit salt grids. A person's last axis is the total fan-out of their visits."""
        count_dfs = [
            self._sizes(person_specs, PERSON_JOIN_KEYS),
            self._sizes(visit_specs, VISIT_JOIN_KEYS).where("first_axis = 0"),
        ]
        person_sizes, visit_sizes = map_concurrently(self._spark, staged, count_dfs)
        visit_fanout = visit_sizes.groupBy(*PERSON_JOIN_KEYS).agg(
            F.expr(f"sum({_SIZE_PRODUCT_SQL}) AS visit_rows")
        )
        person_axes = f"array(1D) || nvl(sizes, array_repeat(1D, {len(person_specs)})) || array(nvl(visit_rows, 1D))"
        person_fanout = person_sizes.selectExpr(
            *PERSON_JOIN_KEYS, f"{_SIZE_PRODUCT_SQL} AS repeats"
        ).where("repeats > 1")
        visit_axes = f"array(nvl(repeats, 1)) || slice(sizes, 2, {len(visit_specs)})"
        size_dfs = [
            person_sizes.join(visit_fanout, list(PERSON_JOIN_KEYS), "full").selectExpr(
                *PERSON_JOIN_KEYS, f"{person_axes} AS sizes"
            ),
            skew_join(visit_sizes, person_fanout, PERSON_JOIN_KEYS).selectExpr(
                *VISIT_JOIN_KEYS, f"{visit_axes} AS sizes"
            ),
        ]
        person_grids, visit_grids = map_concurrently(
            self._spark, _compute_salt_grids, size_dfs
        )
        if visit_grids is not None:
            # Person-level fan-out makes a visit's cells smaller, but that axis is salted by the person grid.
            visit_grids = visit_grids.withColumn(
                "_chunks", F.expr(f"array(1) || slice(_chunks, 2, {len(visit_specs)})")
            )
        return [person_grids, visit_grids]

    def _placed(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        # An explicit partition count stops AQE from coalescing partitions based on their small input size.
        return rows.repartition(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), *keys
        )

    def _visit_records(
        self, specs: Sequence[JoinSpec], grids: DataFrame | None
    ) -> DataFrame:
        """Union the tables with one struct column each, replicating every row to its `_visit_cell` values."""

        def pack_records(axis: int, spec: JoinSpec) -> DataFrame:
            name = spec.table.name
            primary_key = [spec.table.key] if axis else []
            salted_df = _salt_and_replicate(
                self._rows[spec], grids, VISIT_JOIN_KEYS, axis, "xxhash64(_number)"
            )
            return salted_df.withColumn(f"_{name}", F.struct(*primary_key, name)).drop(
                *primary_key, name, "_number"
            )

        union_df = union_all(
            pack_records(axis, spec) for axis, spec in enumerate(specs)
        )
        return union_df.withColumnsRenamed(
            {"_cell": "_visit_cell", "_chunks": "_visit_chunks"}
        )

    def attach_with_visits(
        self,
        people: DataFrame,
        person_specs: Sequence[JoinSpec],
        visit_spec: JoinSpec,
        event_specs: Sequence[JoinSpec],
    ) -> DataFrame:
        """Left join `people` to `person_specs` and `visit_spec`, and each visit to `event_specs`."""
        person_grids, visit_grids = self._split(
            person_specs, [visit_spec, *event_specs]
        )
        keys = (
            [*PERSON_JOIN_KEYS]
            if person_grids is None
            else [*PERSON_JOIN_KEYS, "_cell"]
        )
        visit_keys = (
            [VISIT.key]
            if visit_grids is None
            else [VISIT.key, "_visit_cell", "_visit_chunks"]
        )
        array_columns = [f"_{spec.table.name}" for spec in (visit_spec, *event_specs)]

        # Aggregate each visit cell into one row with an array per table, co-partitioned with the person's records.
        records = self._visit_records([visit_spec, *event_specs], visit_grids)
        records = _salt_and_replicate(
            records,
            person_grids,
            PERSON_JOIN_KEYS,
            len(person_specs) + 1,
            f"xxhash64({', '.join(visit_keys)})",
        )
        by_cell = self._placed(records.drop("_chunks"), keys).groupBy(
            *keys, *visit_keys
        )
        nested_df = by_cell.agg(
            *[F.collect_list(name).alias(name) for name in array_columns]
        ).where(f"size({array_columns[0]}) > 0")
        # A salted axis always has matches, so an empty chunk must not emit a null-padded row.
        if visit_grids is not None:
            for axis, name in enumerate(array_columns):
                nested_df = nested_df.where(
                    f"size({name}) > 0 OR nvl(_visit_chunks[{axis}], 1) = 1"
                )

        right_dfs = [
            _salt_and_replicate(
                self._rows[spec],
                person_grids,
                PERSON_JOIN_KEYS,
                axis,
                "xxhash64(_number)",
            ).drop("_chunks")
            for axis, spec in enumerate(person_specs, 1)
        ]
        right_dfs.append(
            nested_df.selectExpr(*keys, VISIT.key, *array_columns, "0 AS _number").hint(
                "merge"
            )
        )
        joined_df = self._placed(
            _salt_and_replicate(people, person_grids, PERSON_JOIN_KEYS, 0, "0"), keys
        )
        for axis, right_df in enumerate(right_dfs, 1):
            joined_df = joined_df.join(right_df, keys, "left")
            if person_grids is not None:
                joined_df = joined_df.where(
                    f"_number IS NOT NULL OR nvl(_chunks[{axis}], 1) = 1"
                )
            joined_df = joined_df.drop("_number")
        for name in array_columns:
            joined_df = joined_df.select("*", F.inline_outer(name)).drop(name)
        return joined_df.drop("_chunks", "_cell")

    def unpacked(self, rows: DataFrame) -> DataFrame:
        struct_columns = {spec.table.name for spec in self._rows}
        return rows.selectExpr(
            *[
                f"{name}.*" if name in struct_columns else name
                for name in rows.drop("_salt").columns
            ]
        )
