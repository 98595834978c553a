"""Joins for skewed keys, and size checks for broadcast joins."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 50_000
BROADCAST_MAX_BYTES = 16 << 20

# Code lookup tables with at most this many rows are inlined in the query plan as literals to avoid a join.
INLINE_MAX_ROWS = 2_000

ROWS_PER_CHUNK = 512
MAX_CHUNKS = 16_384


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it exceeds `max_rows` or `BROADCAST_MAX_BYTES`."""
    head = df.limit(max_rows + 1).toArrow()
    return (
        head
        if head.num_rows <= max_rows and head.nbytes <= BROADCAST_MAX_BYTES
        else None
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return `df` with a broadcast hint if it is small enough, or unchanged for a shuffle join.

    Intended for small subsets of large tables, whose size Spark overestimates until it has already
    shuffled the other side of the join.
    """
    arrow_table = collect_if_small(df, max_rows)
    return (
        df
        if arrow_table is None
        else F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large `df` to a `lookup_df` with few rows per key, letting Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both shuffles belong to the join alone. It
    skips the optimization when an upstream or downstream aggregate shares the partitioning, as is usual here.
    Adding the key's hash to the join keys gives the join its own partitioning without changing the result.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if any(
        lookup_df.schema[key].dataType != df.schema[key].dataType for key in join_keys
    ):
        raise TypeError(
            f"the join keys {join_keys} must have the same types on both sides"
        )
    key_hash = F.xxhash64(*join_keys)
    left_df = df.withColumn("_key_hash", key_hash)
    right_df = lookup_df.withColumn("_key_hash", key_hash)
    return left_df.join(right_df, [*join_keys, "_key_hash"], how).drop("_key_hash")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join like `skew_join`, but salt hot keys based on row count. `df` must come directly from a scan.

    AQE detects skew by compressed size, so it misses hot keys made up of duplicate rows. Only the top
    `BROADCAST_MAX_ROWS` keys are salted; any key beyond those has under `1 / BROADCAST_MAX_ROWS` of the rows.
    """
    num_salts = F.expr(
        f"int(least(ceil(count(*) / {ROWS_PER_CHUNK}), {MAX_CHUNKS})) AS _chunks"
    )
    hot_keys_df = df.groupBy(join_key).agg(num_salts).where("_chunks > 1")
    top_hot_keys = (
        hot_keys_df.orderBy(F.desc("_chunks"), join_key)
        .limit(BROADCAST_MAX_ROWS)
        .toArrow()
    )
    if not top_hot_keys.num_rows:
        return df.join(lookup_df, join_key, how)
    hot_keys_df = F.broadcast(
        df.sparkSession.createDataFrame(top_hot_keys, hot_keys_df.schema)
    )
    # Salt by scan position: it is all that distinguishes duplicate rows, and it is stable across task retries.
    salt = F.expr("pmod(hash(monotonically_increasing_id()), nvl(_chunks, 1))")
    all_salts = F.expr("explode(sequence(0, nvl(_chunks, 1) - 1))")
    salted_df = df.join(hot_keys_df, join_key, "left").withColumn("_chunks", salt)
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        "_chunks", all_salts
    )
    return salted_df.join(replicated_df, [join_key, "_chunks"], how).drop("_chunks")
