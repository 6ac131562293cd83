"""Paths that Spark and file-level code on executors read the same way.

Spark resolves a path without a scheme on the cluster's default file system,
while plain file calls would take it as the worker's own disk. Jobs resolve a
folder once on the driver with :func:`qualified` and hand the full URI to
executors, which open it with :func:`open_lake`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI of a path by the session's own file-system rules."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(system.makeQualified(hadoop).toString()).rstrip("/")


def open_lake(uri: str):
    """(Arrow file system, path in it) of a full URI, e.g. ``file:/x`` or ``s3a://bucket/x``."""
    import pyarrow.fs as pafs

    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        raise ValueError(f"a full URI is needed, not {uri!r}; resolve it with qualified()")
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pafs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
