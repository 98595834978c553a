"""Path and small-file utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

import json
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(directory: str, *names: str) -> str:
    return "/".join([str(directory).rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path. Uses the JVM gateway, as PySpark has no wrapper."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_stats(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Return the size and modification time of a file, or of each file Spark would read from a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return {
        status.getPath().toString(): [status.getLen(), status.getModificationTime()]
        for status in fs.listStatus(hadoop_path)
        if status.isFile() and not status.getPath().getName().startswith(("_", "."))
    }


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a small document, such as fitted parameters, to a single JSON file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(document, indent=1).encode())


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
