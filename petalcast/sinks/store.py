"""Writing state and tables without a transactional table format.

Parquet in the default catalog cannot be replaced atomically, and overwriting a path that the
same plan reads destroys it.  So every replacement writes a *new version directory* and readers
pick the latest version that finished (Spark's committer writes ``_SUCCESS`` last).  Groups of
tables that must change together are released by one marker file written after all succeed.
Data is deleted only by ``OwnVersions`` and ``remove_folder``, and only what the same run wrote.
"""

from __future__ import annotations

import contextlib
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "version="
RELEASE_MARKER = "_RELEASED"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling function wrote itself under a new name."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or overwrite) a small marker file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """First line of a marker file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return line or ""
    finally:
        stream.close()


def list_versions(spark: SparkSession, root: str, require: str = "_SUCCESS") -> list[int]:
    """Finished versions under ``root`` (those holding ``require``), ascending."""
    if not exists(spark, root):
        return []
    fs, p = _fs(spark, root)
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = re.fullmatch(re.escape(VERSION_PREFIX) + r"(\d+)", name)
        if m and status.isDirectory() and fs.exists(status.getPath().suffix("/" + require)):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    """Folder of one version of ``root``."""
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:020d}"


def next_version(spark: SparkSession, root: str) -> int:
    """A version number larger than any present (time-based, so concurrent writers rarely clash)."""
    latest = list_versions(spark, root, require="")
    stamp = time.time_ns() // 1000
    return max([stamp] + [v + 1 for v in latest])


def write_version(df: DataFrame, root: str, version: int | None = None, partition_by=None) -> str:
    """Write ``df`` as a new version of ``root`` and return its path.

    With an explicit ``version`` (a stream batch id) a replay rewrites the same directory, so the
    write is idempotent.
    """
    spark = df.sparkSession
    v = next_version(spark, root) if version is None else int(version)
    path = version_path(root, v)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


class OwnVersions:
    """Versions of the table ``root`` that one run writes and may remove again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.written = spark, root, []

    def write(self, df: DataFrame, version: int) -> None:
        """Write one version; it stays as it is until it is removed whole."""
        write_version(df, self.root, version=version)
        self.written.append(version)

    def keep_newest(self, n: int) -> list[int]:
        """Remove all but the newest ``n`` versions of the table, as far as this run wrote them, and return
        those removed.  A version that someone reads stays until a later clean-up."""
        old = list_versions(self.spark, self.root)[:-n] if n > 0 else []
        removed = []
        for version in [v for v in old if v in self.written]:
            path = version_path(self.root, version)
            fs, done = _fs(self.spark, f"{path}/_SUCCESS")
            fs.delete(done, False)  # from here on, nobody starts to read this version
            if _readers(self.spark, self.root, version):
                write_marker(self.spark, f"{path}/_SUCCESS")
            else:
                fs.delete(done.getParent(), True)
                removed.append(version)
        return removed


def _readers(spark: SparkSession, root: str, version: int) -> bool:
    fs, folder = _fs(spark, f"{root}/_readers/{VERSION_PREFIX}{version:020d}")
    return bool(fs.exists(folder) and len(fs.listStatus(folder)))


@contextlib.contextmanager
def reading(spark: SparkSession, root: str, version: int):
    """A version's rows, which no clean-up removes while the block runs."""
    fs, sign = _fs(spark, f"{root}/_readers/{VERSION_PREFIX}{version:020d}/{uuid.uuid4().hex}")
    fs.create(sign, True).close()
    try:
        if version not in list_versions(spark, root):
            raise FileNotFoundError(f"{root} has no version {version}")
        yield spark.read.parquet(version_path(root, version))
    finally:
        fs.delete(sign, False)


def counted(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """``df``, and a function that tells after the first write of it how many rows went through."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), lambda: seen.get.get("rows", 0)


def latest_path(spark: SparkSession, root: str, require: str = "_SUCCESS") -> str | None:
    """Folder of the latest finished version of ``root``, or ``None``."""
    versions = list_versions(spark, root, require)
    return version_path(root, versions[-1]) if versions else None


def read_latest(spark: SparkSession, root: str, schema: T.StructType | None = None, require: str = "_SUCCESS") -> DataFrame | None:
    """The latest finished version of ``root``, or ``None`` when nothing was written yet."""
    path = latest_path(spark, root, require)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def replace_partitions(df: DataFrame, root: str, partition_by: list[str], rebalance: bool = True) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite).

    With ``rebalance`` the hint lets adaptive execution give each partition about one file while
    still splitting a hot partition (a busy day) across several tasks.  Without it the input
    splits are written as they are, up to one file per split and partition.
    """
    out = df.hint("rebalance", *partition_by) if rebalance else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by).parquet(root))


def replace_partition(df: DataFrame, root: str, column: str, value: str) -> str:
    """Replace one partition directory, even with zero rows (an empty month clears it)."""
    path = f"{root.rstrip('/')}/{column}={value}"
    df.drop(column).write.mode("overwrite").parquet(path)
    return path


class AlreadyRunning(RuntimeError):
    """Another run holds the lock of this job."""


@contextlib.contextmanager
def exclusive(spark: SparkSession, lock_path: str):
    """One run at a time: create ``lock_path`` atomically, fail if it exists, and remove it (the
    file this run created) when the run ends.  A run killed without cleanup leaves the lock
    behind; remove it by hand once no run is active."""
    fs, p = _fs(spark, lock_path)
    if not fs.createNewFile(p):
        raise AlreadyRunning(f"{lock_path} exists: another run is in progress")
    try:
        yield
    finally:
        fs.delete(p, False)
