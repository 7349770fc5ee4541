"""Small-file I/O and directory listings on any Hadoop file system configured for Spark."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. Paths without a scheme use the cluster's file system."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
    return sorted(name for name in names if not name.startswith((".", "_")))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically. The file must not already exist."""
    fs, target_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    if fs.exists(target_path):
        raise FileExistsError(path)
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, ensure_ascii=False).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
