"""Versioned output tables with atomic commits.

Overwriting a directory in place exposes partial data to readers and loses the old rows if the job
fails. Instead, every write goes to a new ``version=N`` subdirectory and is committed once its
``_manifest.json`` exists. Nothing is deleted; ``Table.superseded`` lists what is safe to remove.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhash.sources.storage import HadoopPath

VERSION_COLUMN = "version"
DELETED_COLUMN = "is_deleted"
MAX_UPSERT_VERSIONS = 20

_LATEST_POINTER = "_latest"
_EMPTY_MANIFEST = {"parts": [], "key": []}
_WRITE_OPTIONS = {"json": {"ignoreNullFields": "false"}}
_READ_OPTIONS = {"json": {"mode": "FAILFAST"}, "text": {"wholetext": "true"}}


class VersionedStore:
    """A single-writer store for numbered versions of a table or model.

    ``run_id`` is recorded in each manifest, so a restarted run can detect its committed writes.
    """

    def __init__(
        self, spark: SparkSession, path: str, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.run_id = run_id

    def version_path(self, number: int) -> str:
        return f"{self.path}/{VERSION_COLUMN}={number}"

    def manifest(self) -> dict | None:
        """Return the manifest of the latest committed version, or None if there is none."""
        for number in reversed(self._recent_versions()):
            file = self._manifest_file(number)
            if file.exists():
                return json.loads(file.read_text())
        return None

    def exists(self) -> bool:
        return self.manifest() is not None

    def written_by_this_run(self) -> bool:
        manifest = self.manifest()
        return bool(manifest and self.run_id and manifest["run_id"] == self.run_id)

    def next_version(self) -> int:
        """Return the next unused version number, skipping those of uncommitted writes."""
        return max(self._recent_versions(), default=0) + 1

    def commit(self, number: int, **metadata: object) -> None:
        """Commit a fully written version by writing its manifest and the ``_latest`` pointer."""
        manifest = {"run_id": self.run_id, **metadata, VERSION_COLUMN: number}
        self._manifest_file(number).create_text(json.dumps(manifest))
        HadoopPath(self.spark, f"{self.path}/{_LATEST_POINTER}").write_text(str(number))

    def _manifest_file(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.version_path(number)}/_manifest.json")

    def _recent_versions(self) -> list[int]:
        """List versions from the ``_latest`` pointer onwards, or all versions if it is missing."""
        pointer = HadoopPath(self.spark, f"{self.path}/{_LATEST_POINTER}")
        if not pointer.exists():
            return self._versions()
        try:
            versions = [int(pointer.read_text())]
        except (Py4JJavaError, ValueError):
            # The pointer is being rewritten, or an interrupted write left it empty.
            return self._versions()
        while HadoopPath(self.spark, self.version_path(versions[-1] + 1)).exists():
            versions.append(versions[-1] + 1)
        return versions

    def _versions(self) -> list[int]:
        return HadoopPath(self.spark, self.path).numbered(f"{VERSION_COLUMN}=")


class Table(VersionedStore):
    """A table of Parquet, JSON or text files. Its manifest lists the versions that make it up."""

    def read(self) -> DataFrame:
        """Read the current rows with the schema recorded in the manifest."""
        return self._load(self._layout())

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored.

        ``check`` validates the written rows before the commit; if it raises, the table is unchanged.
        """
        return self._write(rows, [], partition_by, file_format=file_format, check=check)

    def create_if_absent(self, rows: DataFrame) -> DataFrame:
        """Create the table from ``rows`` if it does not exist, and return its contents."""
        return (
            self.read() if self.exists() else Table(self.spark, self.path).replace(rows)
        )

    def append(self, rows: DataFrame, *, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append rows without rewriting existing data."""
        manifest = self.manifest() or _EMPTY_MANIFEST
        if manifest["key"]:
            raise ValueError(
                f"{self.path} is keyed by {manifest['key']}; upsert into it instead."
            )
        return self._write(rows, manifest["parts"], partition_by)

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        *,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Insert or replace rows by key; a row with ``is_deleted`` set to true deletes its key.

        Only the changes are written, and readers take the latest row per key (merge-on-read), so
        upserts are idempotent. At ``MAX_UPSERT_VERSIONS``, recent versions are compacted first.
        """
        versions = (self.manifest() or _EMPTY_MANIFEST)["parts"]
        if len(versions) >= MAX_UPSERT_VERSIONS:
            self._fold(partition_by)
            versions = self._layout()["parts"]
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        return self._write(changes, versions, partition_by, key=key)

    def last_changes(self) -> DataFrame:
        """Return the rows from the latest write, including tombstones."""
        manifest = self._layout()
        return self._load({**manifest, "parts": manifest["parts"][-1:], "key": []})

    def folders(self) -> list[str]:
        """List the active data directories. Any tool can read them directly, except after upserts."""
        return [self.version_path(number) for number in self._layout()["parts"]]

    def superseded(self) -> list[str]:
        """List the obsolete version directories that a retention job can delete."""
        active = self._layout()["parts"]
        return [
            self.version_path(n)
            for n in self._versions()
            if n < active[-1] and n not in active
        ]

    def _fold(self, partition_by: Sequence[str]) -> None:
        """Compact versions, skipping the oldest while each is larger than all later ones combined."""
        manifest = self._layout()
        versions = manifest["parts"]
        sizes = [
            HadoopPath(self.spark, directory).size() for directory in self.folders()
        ]
        candidates = (
            i for i in range(len(versions)) if sizes[i] <= sum(sizes[i + 1 :])
        )
        start = next(candidates, len(versions) - 2)
        rows = self._load(
            {**manifest, "parts": versions[start:]}, with_deletions=start > 0
        )
        self._write(
            rows, versions[:start], partition_by, key=manifest["key"] if start else ()
        )

    def _layout(self) -> dict:
        manifest = self.manifest()
        if manifest is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return manifest

    def _write(
        self,
        rows: DataFrame,
        retained_versions: list[int],
        partition_by: Sequence[str],
        *,
        file_format: str = "parquet",
        key: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        number = self.next_version()
        writer = rows.write.format(file_format).options(
            **_WRITE_OPTIONS.get(file_format, {})
        )
        writer.partitionBy(*partition_by).save(self.version_path(number))
        manifest = {
            "parts": [*retained_versions, number],
            "format": file_format,
            "key": list(key),
            "schema": rows.schema.jsonValue(),
        }
        stored_df = self._load(manifest)
        if check:
            check(stored_df)
        self.commit(number, **manifest)
        return stored_df

    def _load(self, manifest: dict, with_deletions: bool = False) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        columns = [
            name for name in schema.names if with_deletions or name != DELETED_COLUMN
        ]
        rows = (
            self.spark.read.format(manifest["format"])
            .options(basePath=self.path, **_READ_OPTIONS.get(manifest["format"], {}))
            .schema(schema.add(VERSION_COLUMN, "long"))
            .load([self.version_path(number) for number in manifest["parts"]])
        )
        if manifest["key"]:
            row_num = F.row_number().over(
                Window.partitionBy(*manifest["key"]).orderBy(F.desc(VERSION_COLUMN))
            )
            latest = rows.withColumn("_age", row_num).filter(F.col("_age") == 1)
            rows = (
                latest
                if with_deletions
                else latest.filter(~F.col(DELETED_COLUMN).eqNullSafe(True))
            )
        return rows.select(*columns)
