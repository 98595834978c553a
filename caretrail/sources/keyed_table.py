"""Upserts on plain Parquet for tables that are incrementally updated by streams and deliveries."""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caretrail.frames import create_local_df, union_all
from caretrail.operators.cleaning import last_per_key
from caretrail.sources import filesystem

BUCKETS_SETTING = "spark.caretrail.state.buckets"

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as versioned change sets, where the latest row per key takes precedence.

    An upsert writes only the changed rows. A version becomes visible once its write is committed, and
    rewriting a version overwrites it, so retries are idempotent. Every `compact_every` versions, the
    table is compacted into a snapshot, which bounds how much a read must merge; `retain` can drop
    obsolete rows during compaction. Without `keys`, the table is append-only.

    With `bucket_by`, rows are hash-partitioned on that column. Reads for specific values then scan only
    the matching buckets, and compaction rewrites only the changed buckets. `retain` must keep at least
    one row per `bucket_by` value. The bucket count is fixed from `BUCKETS_SETTING` on first use.
    """

    spark: SparkSession
    path: str
    ddl: str
    keys: Sequence[str] = ()
    retain: Callable[[DataFrame], DataFrame] | None = None
    bucket_by: str | None = None

    compact_every: ClassVar[int] = 16

    @cached_property
    def _bucket_count(self) -> int:
        metadata_path = filesystem.join(self.path, "buckets.json")
        if not filesystem.exists(self.spark, metadata_path):
            filesystem.write_json(
                self.spark,
                metadata_path,
                int(self.spark.conf.get(BUCKETS_SETTING, "8")),
            )
        return filesystem.read_json(self.spark, metadata_path)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(self._bucket_count))

    def _parts(self, df: DataFrame | None = None) -> set[str]:
        """Return the partition directory names for `df`, or all by default. Unbucketed tables use the version root."""
        if not self.bucket_by:
            return {""}
        if df is None:
            return {f"bucket={bucket}" for bucket in range(self._bucket_count)}
        return {
            f"bucket={bucket}"
            for (bucket,) in df.select(self._bucket()).distinct().collect()
        }

    def _folder(self, kind: str, version: int) -> str:
        return filesystem.join(self.path, f"{kind}-{version:010d}")

    def _written(
        self, kind: str, version: int, partitions: Collection[str]
    ) -> dict[str, str]:
        """Map each of the given partitions that exists in a version to its path."""
        version_dir = self._folder(kind, version)
        existing = (
            ["", *filesystem.list_directory(self.spark, version_dir)]
            if self.bucket_by
            else [""]
        )
        return {
            name: filesystem.join(version_dir, name)
            for name in existing
            if name in partitions
        }

    def _finished(self, kind: str, as_of: int | None) -> Iterator[int]:
        """Yield the committed versions of `kind`, newest first. Older versions are checked lazily."""
        for name in reversed(filesystem.list_directory(self.spark, self.path)):
            prefix, _, version = name.partition("-")
            is_candidate = prefix == kind and (as_of is None or int(version) <= as_of)
            if is_candidate and filesystem.exists(
                self.spark, filesystem.join(self.path, name, "_SUCCESS")
            ):
                yield int(version)

    def _changes_since_snapshot(self, as_of: int | None) -> list[int]:
        snapshot_version = next(self._finished(_SNAPSHOT, as_of), -1)
        return sorted(
            takewhile(
                lambda version: version > snapshot_version,
                self._finished(_CHANGES, as_of),
            )
        )

    def _load(self, paths: Collection[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.ddl).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], self.ddl)
        )

    def _layers(self, partitions: set[str], as_of: int | None) -> list[DataFrame]:
        """Load the latest snapshot of each partition as a base layer, then the later change sets, oldest first."""
        base = {}
        for version in self._finished(_SNAPSHOT, as_of):
            base |= self._written(_SNAPSHOT, version, partitions - base.keys())
            if len(base) == len(partitions):
                break
        changes = [
            self._written(_CHANGES, version, partitions)
            for version in self._changes_since_snapshot(as_of)
        ]
        return [self._load(layer.values()) for layer in (base, *changes) if layer] or [
            self._load(())
        ]

    def _merged(self, layers: Sequence[DataFrame]) -> DataFrame:
        base_df, *change_dfs = layers
        if not change_dfs or not self.keys:
            return union_all(layers)
        # The base is by far the largest layer, so filter it with an anti join instead of aggregating it.
        changes_df = union_all(
            layer.withColumn("_layer", F.lit(index))
            for index, layer in enumerate(change_dfs)
        )
        unchanged_df = base_df.join(
            changes_df.select(*self.keys), list(self.keys), "left_anti"
        )
        return union_all(
            [unchanged_df, last_per_key(changes_df, self.keys, ["_layer"])]
        ).selectExpr(*base_df.columns)

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        df = df.selectExpr(*StructType.fromDDL(self.ddl).names)
        writer = df.write
        if self.bucket_by:
            writer = (
                df.withColumn("bucket", self._bucket())
                .hint("rebalance", "bucket")
                .write.partitionBy("bucket")
            )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(kind, version), mode="overwrite"
        )

    def latest_version(self) -> int | None:
        return next(self._finished(_CHANGES, None), None)

    def read(
        self, as_of: int | None = None, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version, or version `as_of`. If `around` is given, read only the buckets its rows hash to."""
        return self._merged(self._layers(self._parts(around), as_of))

    def read_changed(self, version: int) -> DataFrame:
        """Read the buckets modified by `version`, as of that version."""
        return self._merged(
            self._layers(set(self._written(_CHANGES, version, self._parts())), version)
        )

    def matching(self, keys_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Semi-join the table with `keys_df` on all of its columns. The result may include superseded rows.

        If `keys_df` is small enough for Spark to broadcast, the table is scanned without a shuffle.
        """
        return union_all(self._layers(self._parts(keys_df), as_of)).join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )

    def upsert(self, changes_df: DataFrame, version: int) -> DataFrame:
        """Write `changes_df`, which must have one row per key, as `version` and return the stored rows."""
        self._write(changes_df, _CHANGES, version)
        stored_df = self._load(self._written(_CHANGES, version, self._parts()).values())
        uncompacted_versions = [*self._changes_since_snapshot(version - 1), version]
        if len(uncompacted_versions) >= self.compact_every:
            changed_partitions = {
                p
                for v in uncompacted_versions
                for p in self._written(_CHANGES, v, self._parts())
            }
            snapshot_df = self._merged(
                [*self._layers(changed_partitions, version - 1), stored_df]
            )
            self._write(
                self.retain(snapshot_df) if self.retain else snapshot_df,
                _SNAPSHOT,
                version,
            )
        return stored_df
