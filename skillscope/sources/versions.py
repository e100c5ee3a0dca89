"""Folders whose contents are replaced as a whole, without a moment in which they cannot be read.

Each write goes to a new subfolder ``v<number>`` and counts from the ``_SUCCESS`` marker that
Spark writes last. Readers take the highest number with a marker, so a failed write changes
nothing for them. Earlier versions stay until whoever owns the folder removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

VERSION = re.compile(r"^v(\d{12})$")


def versions(spark: SparkSession, path: str, committed: bool = True) -> list[int]:
    """Version numbers under ``path`` (through the Hadoop file system), by default only committed ones."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = VERSION.match(status.getPath().getName())
        if m and (not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:012d}"


def newest(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the current contents of ``path``, if it has versions."""
    found = versions(spark, path)
    return version_path(path, found[-1]) if found else None


def next_version(spark: SparkSession, path: str) -> int:
    """A number after all others, those of failed writes included."""
    return max(versions(spark, path, committed=False), default=0) + 1


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Put an empty file ``name`` into a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p).close()


def marked(spark: SparkSession, folder: str, name: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a version complete that holds several tables."""
    mark(spark, folder, "_SUCCESS")
