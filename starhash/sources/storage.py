"""Helpers for Hadoop-compatible file systems and the cluster's shared scratch directory."""

from __future__ import annotations

import re
import tempfile
import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"


class HadoopPath:
    """A file, directory or glob, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def numbered(self, prefix: str) -> list[int]:
        """Return the sorted numbers N of entries named ``<prefix>N``, or [] for a missing path."""
        if not self.exists():
            return []
        # Fetch the listing as one "{path,path}" string to avoid three Py4J round trips per entry.
        statuses = self._fs.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(map(int, re.findall(rf"/{re.escape(prefix)}(\d+)[,}}]", listing)))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return sum(summary.getLength() for summary in self._summaries())

    def file_count(self) -> int:
        return sum(summary.getFileCount() for summary in self._summaries())

    def modified(self) -> int:
        """Return the latest modification time in epoch milliseconds, or 0 if nothing matches."""
        return max(
            (status.getModificationTime() for status in self._matches()), default=0
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"Could not create {self._path.toString()}")

    def write_text(self, text: str) -> None:
        """Write a small file in place. A concurrent reader may see an empty file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(
                f"Could not move {self._path.toString()} to {target._path.toString()}"
            )

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, class_name)

    def _matches(self) -> list:
        return list(self._fs.globStatus(self._path) or ())

    def _summaries(self) -> list:
        return [
            self._fs.getContentSummary(status.getPath()) for status in self._matches()
        ]


def new_scratch_path(spark: SparkSession) -> str:
    """A new path below the shared folder that the cluster names in ``spark.checkpoint.dir``.

    If no such folder is set, a temporary one serves on a single machine. On a cluster that would
    scatter files over the executors' own disks, so the job refuses instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="starhash-")
    if not sc.getCheckpointDir():
        # Spark ML checkpoints here to truncate the lineage of boosting iterations.
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/starhash-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and read it back.

    The result is computed once and survives executor loss. Its file size also lets Spark decide
    whether to broadcast it in a join.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
