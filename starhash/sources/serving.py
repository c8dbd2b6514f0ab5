"""Serving tables at fixed paths, where any standard file reader sees only the current rows.

New rows are written to a staging directory under the table's ``history`` directory. Once the write
completes, the current directory is archived in ``history`` and the staged one takes its place.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from starhash.sources.storage import HadoopPath

_MANIFEST_FILE = "_published.json"
_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "json": {"ignoreNullFields": "false"},
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_READ_OPTIONS = {
    "json": {"mode": "FAILFAST"},
    "text": {"wholetext": "true"},
    # With a nullValue that never occurs, an unquoted empty field is null and a quoted one is "".
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\0", "mode": "FAILFAST"},
}


@dataclass(frozen=True)
class ServingTable:
    """A single-writer directory of Parquet, JSON, CSV or text files with a declared schema."""

    spark: SparkSession
    path: str
    history: str
    schema: str
    file_format: str = "parquet"
    run_id: str | None = None

    def exists(self) -> bool:
        self._swap()
        return self._at(self.path).exists()

    def written_by_this_run(self) -> bool:
        manifest = _read_manifest(self.spark, self.path) if self.exists() else None
        return bool(manifest and self.run_id and manifest["run_id"] == self.run_id)

    def read(self) -> DataFrame:
        """Read the current rows, including any external changes to the directory."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}")
        return _load(self.spark, self.path, self.schema, self.file_format)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``. If the write fails, the existing data is preserved."""
        self._swap()
        staging_dir = f"{self.history}/draft-{uuid.uuid4().hex}"
        options = _WRITE_OPTIONS.get(self.file_format, {})
        rows.write.format(self.file_format).options(**options).save(staging_dir)
        manifest = {
            "run_id": self.run_id,
            "schema": self.schema,
            "format": self.file_format,
        }
        self._at(f"{staging_dir}/{_MANIFEST_FILE}").write_text(json.dumps(manifest))
        self._at(staging_dir).move_to(self._at(f"{self.history}/next"))
        return self.read()

    def create_if_absent(self, rows: DataFrame) -> DataFrame:
        """Create the table from ``rows`` if it does not exist, and return its contents."""
        return (
            self.read() if self.exists() else replace(self, run_id=None).replace(rows)
        )

    def _swap(self) -> None:
        """Promote a fully staged write, including one left pending by an interrupted job."""
        staged = self._at(f"{self.history}/next")
        current = self._at(self.path)
        if staged.exists():
            if current.exists():
                current.move_to(self._at(f"{self.history}/until-{time.time_ns()}"))
            staged.move_to(current)

    def _at(self, path: str) -> HadoopPath:
        return HadoopPath(self.spark, path)


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a serving table with its declared schema, or return None if it is not published."""
    manifest = _read_manifest(spark, path)
    return manifest and _load(spark, path, manifest["schema"], manifest["format"])


def _read_manifest(spark: SparkSession, path: str) -> dict | None:
    file = HadoopPath(spark, f"{path}/{_MANIFEST_FILE}")
    return json.loads(file.read_text()) if file.exists() else None


def _load(spark: SparkSession, path: str, schema: str, file_format: str) -> DataFrame:
    reader = spark.read.format(file_format).options(
        **_READ_OPTIONS.get(file_format, {})
    )
    return reader.schema(schema).load(path)
