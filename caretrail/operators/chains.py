"""Resolve chains of self-referencing rows using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.frames import union_all
from caretrail.operators.joins import skew_join
from caretrail.sources.workspace import staged

JUMPS_PER_PASS = 3


def _extend_paths(paths_df: DataFrame, shortcuts_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with the known path from its current node.

    Resolved paths use their start node as the join key to avoid skew, since many can share the same end node.
    """
    keyed_df = paths_df.withColumn("via", F.expr("IF(status IS NULL, reached, start)"))
    return skew_join(keyed_df, shortcuts_df, "via").selectExpr(
        "start",
        "IF(status IS NULL, onward, reached) AS reached",
        "IF(status IS NULL, depth + onward_depth, depth) AS depth",
        "coalesce(status, onward_status) AS status",
    )


def _materialize_iteration(paths_df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize an iteration's paths and return them with whether another iteration could resolve more."""
    staged_df = staged(paths_df)
    resolved_count, total_count = staged_df.selectExpr(
        "count(status)", "count(*)"
    ).first()
    return staged_df, 0 < resolved_count < total_count


def resolve_chains(df: DataFrame, key_col: str, link_col: str) -> DataFrame:
    """Follow `link_col`, a reference to another row's unique `key_col`, from each row to the end of its chain.

    Returns `key_col`, `status`, `end_key` and `depth`. The status is `complete` if the path ends at a null link,
    `broken` if it ends at a dangling reference, and `loop` if it runs into a cycle (null `end_key` and `depth`).

    Each iteration multiplies the length covered by unresolved paths, so the iteration count is logarithmic in
    the longest chain, and only unresolved paths are rewritten. A chain has rows at every depth up to its
    length, so once an iteration resolves no paths, all remaining paths are loops.
    """
    targets_df = df.select(F.col(key_col).alias(link_col), F.lit(True).alias("linked"))
    paths_df, should_continue = _materialize_iteration(
        skew_join(df.select(key_col, link_col), targets_df, link_col).selectExpr(
            f"{key_col} AS start",
            f"IF(linked, {link_col}, {key_col}) AS reached",
            "IF(linked, 1L, 0L) AS depth",
            f"CASE WHEN {link_col} IS NULL THEN 'complete' WHEN linked IS NULL THEN 'broken' END AS status",
        )
    )
    resolved_dfs = []
    while should_continue:
        shortcuts_df = union_all([*resolved_dfs, paths_df]).toDF(
            "via", "onward", "onward_depth", "onward_status"
        )
        resolved_dfs.append(paths_df.where("status IS NOT NULL"))
        paths_df = paths_df.where("status IS NULL")
        for _ in range(JUMPS_PER_PASS):
            paths_df = _extend_paths(paths_df, shortcuts_df)
        paths_df, should_continue = _materialize_iteration(paths_df)
    return union_all([*resolved_dfs, paths_df]).selectExpr(
        f"start AS {key_col}",
        "coalesce(status, 'loop') AS status",
        "IF(status IS NULL, NULL, reached) AS end_key",
        "IF(status IS NULL, NULL, depth) AS depth",
    )
