"""Build dashboard documents and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhash.functions import times
from starhash.operators import alerts, clients, merging
from starhash.vocabulary import BLIND_TEST, CALIBRATION, KNOWN_INCIDENT

# Values of document_type in the client table and in the explanation table.
SLOT_IMPACT = "creneau_30min"
BLOCKED_PER_DAY = "clients_bloques_par_jour"
BLOCKED_OVERALL = "synthese_globale_bloques"
GLOBAL_IMPORTANCE = "importance_globale"
SLOT_EXPLANATION = "explication_creneau"

BAD_COLUMNS = "bad_columns"


def conform_to_schema(
    df: DataFrame, schema: str, key_columns: Sequence[str]
) -> DataFrame:
    """Cast rows to a declared schema and list the columns that fail validation in ``bad_columns``.

    NaN is treated as null. A column is invalid if its value cannot be cast, or if it is a null
    key column. ``bad_columns`` is empty for rows that can be published.
    """
    source_types = dict(df.dtypes)
    cast_columns, violations = [], []
    for field in StructType.fromDDL(schema):
        value: Column = F.col(field.name)
        if source_types[field.name] in ("float", "double"):
            value = F.nanvl(value, F.lit(None))
        cast_value = value.try_cast(field.dataType.simpleString())
        is_invalid = (
            cast_value.isNull()
            if field.name in key_columns
            else cast_value.isNull() & value.isNotNull()
        )
        cast_columns.append(cast_value.alias(field.name))
        violations.append(F.when(is_invalid, field.name))
    return df.select(*cast_columns, F.concat_ws(", ", *violations).alias(BAD_COLUMNS))


def offer_documents(
    ranking: DataFrame, trend: DataFrame, findings: DataFrame
) -> DataFrame:
    """Left-join each ranked offer with its trend, performance index and finding."""
    trend_columns = (
        "volume_change_pct",
        "volume_trend",
        "revenue_change_pct",
        "revenue_trend",
    )
    finding_columns = ("performance_index", "priority", "finding", "is_anomaly")
    with_trend_df = ranking.join(
        trend.select("offer_code", *trend_columns), "offer_code", "left"
    )
    return with_trend_df.join(
        findings.select("offer_code", *finding_columns), "offer_code", "left"
    )


def daily_offer_documents(offers_daily: DataFrame) -> DataFrame:
    return offers_daily.withColumn("doc_date", times.format_iso_timestamp("event_date"))


def alert_documents(
    incident_alerts: DataFrame, blind_test_alerts: DataFrame, confidence: DataFrame
) -> DataFrame:
    """Build new alert table rows from the known-incident and blind-test alerts."""
    alerts_df = merging.union_with_label(
        {KNOWN_INCIDENT: incident_alerts, BLIND_TEST: blind_test_alerts}, "period_type"
    )
    flagged_df = alerts_df.join(
        confidence.select("slot", "revenue_outside"), "slot", "left"
    )
    return alerts.with_initial_status(alerts.with_alert_id(flagged_df))


def client_documents(
    client_impact: DataFrame, blocked_clients: DataFrame, as_of: str
) -> DataFrame:
    """Union per-slot client impact with blocked-client summaries, without subscriber identifiers."""
    day_start = F.col("last_attempt_date").cast("timestamp")
    documents_by_type = {
        SLOT_IMPACT: client_impact.withColumnRenamed("slot", "doc_time"),
        BLOCKED_PER_DAY: clients.blocked_per_day(blocked_clients).withColumn(
            "doc_time", day_start
        ),
        BLOCKED_OVERALL: clients.summarise_blocked_clients(blocked_clients).withColumn(
            "doc_time", times.timestamp_literal(as_of)
        ),
    }
    return merging.union_with_label(documents_by_type, "document_type")


def forecast_documents(forecasts: DataFrame, confidence: DataFrame) -> DataFrame:
    return forecasts.join(confidence.drop("period_type"), "slot", "left")


def explanation_documents(
    importance: DataFrame, slot_explanations: DataFrame
) -> DataFrame:
    """Union global feature importances with per-slot explanations of the revenue forecast."""
    importance_columns = {
        "doc_id": F.concat_ws(":", "series", "feature"),
        "period_type": F.lit(CALIBRATION),
    }
    documents_by_type = {
        GLOBAL_IMPORTANCE: importance.withColumns(importance_columns),
        SLOT_EXPLANATION: slot_explanations.withColumn(
            "doc_id", times.format_iso_timestamp("slot")
        ),
    }
    return merging.union_with_label(documents_by_type, "document_type")


def replacement_counts(
    before_df: DataFrame, after_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Count a table's rows before and after an overwrite, and the keys that were removed."""
    tables = {
        "rows_before": before_df,
        "rows_after": after_df,
        "keys_removed": before_df.join(after_df, list(key_columns), "left_anti"),
    }
    labelled_df = merging.union_with_label(
        {name: table.select(*key_columns) for name, table in tables.items()}, "counted"
    )
    return labelled_df.agg(
        *(F.count_if(F.col("counted") == name).alias(name) for name in tables)
    )


def upsert_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count the retained, inserted and active alerts after an upsert."""
    flagged_df = after_df.join(
        before_df.select("alert_id", F.lit(True).alias("known")), "alert_id", "left"
    )
    return flagged_df.agg(
        F.count("known").alias("alerts_kept"),
        F.count_if(F.col("known").isNull()).alias("alerts_added"),
        F.count_if(F.col("alert_status") == alerts.NEW_ALERT_STATUS).alias(
            "active_alerts"
        ),
    )
