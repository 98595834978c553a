"""Fresh folders and intermediate results in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from caretrail.sources import filesystem


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="caretrail-")


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return filesystem.join(
        get_shared_root(spark), "caretrail", f"{prefix}-{uuid.uuid4().hex}"
    )


def write_temporary(
    spark: SparkSession, prefix: str, write_fn: Callable[[str], object]
) -> str:
    """Call `write_fn` with a new temporary path and return the path. It is deleted on application exit."""
    path = new_temp_path(spark, prefix)
    write_fn(path)
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def staged(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table in shared storage and read it back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size
    statistics. The table is deleted on application exit.
    """
    spark = frame.sparkSession
    path = write_temporary(spark, "staged", frame.write.parquet)
    return spark.read.schema(frame.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike `staged`, this preserves partitioning and row order within partitions."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
