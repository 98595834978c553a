"""Helpers for running NumPy code in Spark tasks on Arrow batches bounded by byte size rather than row count."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caretrail.llm.ragged import lengths_to_offsets

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Unpickles as the wrapped object. Needed because broadcasts use plain pickle, which stores classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a size.

    Several copies of each batch are held off-heap, so Spark's default size puts executors under memory pressure.
    The setting cannot be restored afterwards, because it is only read when the caller executes the query.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def compute_slice_bounds(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split rows into `(start, stop)` ranges whose total size, excluding the last row, is at most `limit`."""
    _, starts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)
    return list(pairwise([*starts.tolist(), len(sizes)]))


def iter_text_slices(
    batch: pa.RecordBatch, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of whole rows with about `limit` bytes of `text` each."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    return (batch[start:stop] for start, stop in compute_slice_bounds(sizes, limit))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain lists of columns, ordered as in the `ddl` schema."""
    _set_default_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=schema) for columns in func(batches)
        )

    return df.mapInArrow(process_batches, ddl)


def map_text_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `df`. It must return the columns in `ddl`, with any number of rows."""
    return map_batches(
        df,
        lambda batches: (
            func(part) for batch in batches for part in iter_text_slices(batch, limit)
        ),
        ddl,
    )


def apply_text_udf(
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    limit: int = SLICE_BYTES,
    **inputs: Column
) -> Column:
    """Apply `func` as a scalar Arrow UDF returning a struct with schema `ddl`. `inputs` must include `text`."""
    _set_default_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(ddl)
    schema = to_arrow_schema(return_type)
    input_names = list(inputs)

    def process_columns(*columns: pa.Array) -> pa.Array:
        parts = iter_text_slices(
            pa.record_batch(list(columns), names=input_names), limit
        )
        results = [
            pa.record_batch(list(func(part)), schema=schema).to_struct_array()
            for part in parts
        ]
        return pa.chunked_array(results, pa.struct(schema)).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in a downstream filter on its result.
    return F.arrow_udf(process_columns, return_type).asNondeterministic()(
        *inputs.values()
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, list[np.ndarray]], Sequence],
    ddl: str,
) -> DataFrame:
    """Call `func` with batches of complete groups and the row indices of each group.

    The caller must bound the group size. Unlike `applyInArrow`, this lets many small groups share a batch.
    """

    def apply_to_groups(batch: pa.RecordBatch) -> Sequence:
        keys = batch[key].to_numpy()
        return func(
            batch,
            np.split(np.arange(len(keys)), np.flatnonzero(keys[1:] != keys[:-1]) + 1),
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield apply_to_groups(batch[:last_group_start])
            pending_group = batch[last_group_start:]
        if pending_group is not None:
            yield apply_to_groups(pending_group)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_batches, ddl
    )
