"""Reading landed tables and keeping snapshot-versioned history tables.

A table ``name`` under a base folder lives at ``<base>/<name>.parquet``
(a single file or a folder of files). History tables are written as
numbered snapshot folders; a snapshot counts only once Spark has written its
``_SUCCESS`` marker, so readers never see a partial write and a path is
never overwritten while it is being read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None,
               limit: int | None = None) -> DataFrame:
    """Scan a table, optionally projecting columns and keeping a preview limit.

    The projection reaches the Parquet reader (``ReadSchema``), and filters
    applied by callers are pushed into the scan by Catalyst.
    """
    df = spark.read.parquet(table_path(base, name))
    if columns:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears under its name only when it is complete; fails if the name is taken."""
    fs, final = _fs(spark, path)
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class SnapshotTable:
    """A history table stored as numbered, complete snapshot folders.

    ``write`` stores a new snapshot ``v=<n>`` and returns its number;
    ``read`` returns the newest complete snapshot. One writer per table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        done = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v=") and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                done.append(int(name[2:]))
        return sorted(done)

    def latest(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.path(version))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        if version is None:
            latest = self.latest()
            version = 0 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(self.path(version))
        return version
