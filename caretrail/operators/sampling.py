"""Deterministic samples and splits with exact sizes.

Rows are ordered by a seeded hash of their key, so results are independent of row order
and partitioning, and are stable across task retries.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.operators.ordering import with_row_number, with_running_totals

SEED = 1234
NUM_FOLDS = 3
HOLDOUT_FRACTION = 0.2
TEST_MODULUS = 5

_CUTOFF_DIGITS = 15


def is_test_person() -> Column:
    """Return a predicate for the test set: a fixed 20% of people who are never used for fitting."""
    return F.col("person_id") % TEST_MODULUS == 0


def _shuffle_within_class(rows: DataFrame, seed: int) -> DataFrame:
    """Return each person's class (their maximum `label`) and pseudorandom rank `_draw` within that class."""
    person_labels = rows.groupBy("person_id").agg(F.max("label").alias("label"))
    return with_row_number(
        person_labels,
        [F.xxhash64(F.lit(seed), "person_id"), "person_id"],
        "_draw",
        by=["label"],
    )


def assign_folds(
    rows: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return stratified `(person_id, label, fold)` assignments. Fold sizes within a class differ by at most one."""
    if folds < 2:
        raise ValueError(f"at least two folds are needed, not {folds}")
    fold = ((F.col("_draw") - 1) % folds).cast("int")
    return _shuffle_within_class(rows, seed).select(
        "person_id", "label", fold.alias("fold")
    )


def assign_holdout(
    rows: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return `(person_id, label, split)`: `valid` for `share` of each class, to the nearest person, else `train`."""
    if not 0 <= share <= 1:
        raise ValueError(f"the held-out share must lie between 0 and 1, not {share}")
    holdout_size = F.round(F.col("_draw_total") * F.lit(Decimal(f"{share:.12f}")))
    split = F.when(F.col("_draw") <= holdout_size, "valid").otherwise("train")
    return _shuffle_within_class(rows, seed).select(
        "person_id", "label", split.alias("split")
    )


def with_folds(rows: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED) -> DataFrame:
    """Add each person's `fold` to materialized, labelled feature rows."""
    return rows.join(assign_folds(rows, folds, seed).drop("label"), "person_id")


def with_holdout(
    rows: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add each person's `split` to materialized, labelled feature rows."""
    return rows.join(assign_holdout(rows, share, seed).drop("label"), "person_id")


def seeded_hash(seed: int, *keys: str) -> Column:
    """Return the hexadecimal MD5 of `<seed>:<key>:...`, treating null keys as empty strings."""
    key_strings = [F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *key_strings))


def exact_sample(
    df: DataFrame, hash_col: Column, size: int, estimated_rows: int
) -> DataFrame:
    """Return the `size` rows with the lowest `seeded_hash`, or all if there are fewer. Duplicates count separately.

    Hashes are uniform, so only rows below a cutoff need ranking, and that filter is pushed down to the scan.
    `estimated_rows` only sets the initial cutoff, which is raised until enough rows fall below it.
    """
    fraction = (2 * size + 100) / max(estimated_rows, 1)
    while True:
        use_all_rows = fraction >= 1
        cutoff = f"{int(min(fraction, 1) * 16**_CUTOFF_DIGITS):0{_CUTOFF_DIGITS}x}"
        candidates = df if use_all_rows else df.where(hash_col < cutoff)
        row_counts = candidates.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
        ranked = with_running_totals(
            row_counts.withColumn("_draw", hash_col), ["_draw"], {"_taken": "_copies"}
        )
        if use_all_rows or not ranked.where(F.col("_taken_total") >= size).isEmpty():
            break
        fraction *= 4
    num_copies = F.least("_copies", size - F.col("_taken") + F.col("_copies"))
    sampled_df = ranked.where(num_copies > 0).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), num_copies))
    )
    return sampled_df.select(*df.columns)
