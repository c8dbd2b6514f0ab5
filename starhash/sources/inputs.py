"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhash.sources.storage import HadoopPath
from starhash.vocabulary import RAW_FIELDS

RECORD_SCHEMA = ", ".join(f"{name} string" for name in (*RAW_FIELDS, "source_file"))
ALERT_FIELDS = """
    alert_id string, slot timestamp, period_type string, alert_type string,
    revenue_gap_pct double, revenue_gap double, failures bigint, impacted_clients bigint,
    retrying_clients bigint, dominant_cause string, cause_share_pct double, revenue_outside int,
    failure_rate_actual double, failure_rate_forecast double, failure_rate_gap double"""
ALERT_SCHEMA = f"{ALERT_FIELDS}, alert_status string"

SCHEMAS = {
    "cdr_records": RECORD_SCHEMA,
    "cdr_lines": "file_name string, line_no bigint, line_text string",
    "offer_catalog": "offer_code string, offer_name string",
    "error_codes": "error_code string, error_text string",
    "cause_classes": "cause string, cause_status string, interpretation string",
    "incident_log": (
        "incident_id bigint, incident_name string, starts_at timestamp, ends_at timestamp"
    ),
    "alert_store": ALERT_SCHEMA,
}
LOOKUP_TABLES = ("offer_catalog", "error_codes", "cause_classes")


def read_lookup_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet or CSV (with header) lookup table, keyed by its first column.

    A duplicate key would fan out the events joined to it, so it fails any job that uses the
    table. No broadcast hint is set: Spark broadcasts the table while its files are below the
    session's threshold, and otherwise uses a shuffle join with skew handling.
    """
    reader = spark.read.schema(schema)
    is_csv = path.endswith(".csv")
    lookup_df = (
        reader.csv(path, header=True, escape='"') if is_csv else reader.parquet(path)
    )
    key, *value_cols = lookup_df.columns
    key_error = F.raise_error(
        F.concat(F.lit(f"Repeated key in the dictionary {path}: "), key)
    )
    return (
        lookup_df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("entries"),
            *[F.max(name).alias(name) for name in value_cols],
        )
        .filter(F.when(F.col("entries") == 1, True).otherwise(key_error))
        .drop("entries")
    )


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored in ``folder`` as ``<name>.parquet`` files or directories.

    A manually maintained lookup table can be supplied as ``<name>.csv`` instead. If
    ``delivered_before`` is set, records are limited to source files whose names sort before it.
    """

    spark: SparkSession
    folder: str
    delivered_before: str | None = None

    def path(self, name: str) -> str:
        csv_path = f"{self.folder}/{name}.csv"
        if name in LOOKUP_TABLES and HadoopPath(self.spark, csv_path).exists():
            return csv_path
        return f"{self.folder}/{name}.parquet"

    def records(self) -> DataFrame:
        """Read the raw records: nine string fields and the source file name."""
        records = self._table("cdr_records")
        cutoff = self.delivered_before
        return records.filter(F.col("source_file") < cutoff) if cutoff else records

    def lines(self) -> DataFrame:
        """Read the archived record files, one row per unparsed line."""
        return self._table("cdr_lines")

    def incident_log(self) -> DataFrame:
        return self._table("incident_log")

    def alert_store(self) -> DataFrame:
        """Read the existing alerts, including operator edits; empty for a new installation."""
        if not HadoopPath(self.spark, self.path("alert_store")).exists():
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        return self._table("alert_store")

    def offer_catalog(self) -> DataFrame:
        return self._dictionary("offer_catalog")

    def error_codes(self) -> DataFrame:
        return self._dictionary("error_codes")

    def cause_classes(self) -> DataFrame:
        return self._dictionary("cause_classes")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _dictionary(self, name: str) -> DataFrame:
        return read_lookup_table(self.spark, self.path(name), SCHEMAS[name])
