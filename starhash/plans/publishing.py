"""Publish the serving tables that dashboards read, under ``serving/`` in the output folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starhash.functions import times
from starhash.operators import alerts, documents
from starhash.plans import alerting, clients, forecasting, indicators, offers
from starhash.plans.run import Run
from starhash.sources.inputs import ALERT_SCHEMA
from starhash.sources.serving import ServingTable


@dataclass(frozen=True)
class TableSpec:
    """The path, primary key, schema and file format of a published table."""

    path: str
    key: tuple[str, ...]
    schema: str
    file_format: str = "parquet"

    def table(self, run: Run) -> ServingTable:
        return run.serving_table(self.path, self.schema, self.file_format)


OFFERS = TableSpec(
    "serving/offers",
    ("offer_code",),
    f"""{offers.RANKING_SCHEMA},
    volume_change_pct double, volume_trend string, revenue_change_pct double, revenue_trend string,
    performance_index double, priority string, finding string, is_anomaly int""",
)
OFFERS_DAILY = TableSpec(
    "serving/offers_daily",
    ("doc_date", "offer_code"),
    """doc_date string, offer_code string, offer_name string, transactions bigint,
    successes bigint, failures bigint, success_rate double, revenue double""",
    file_format="json",
)
CLIENTS = TableSpec(
    "serving/clients",
    ("document_type", "doc_time"),
    """document_type string, doc_time timestamp, impacted_clients bigint, retrying_clients bigint,
    blocked_count bigint, blocked_total bigint, mean_failures double, max_failures bigint""",
)
FORECASTS = TableSpec(
    "serving/forecasts",
    ("slot",),
    f"{forecasting.FORECAST_SCHEMA}, {forecasting.OUT_OF_RANGE_FIELDS}",
)
EXPLANATIONS = TableSpec(
    "serving/explanations",
    ("doc_id",),
    """doc_id string, document_type string, period_type string, series string, feature string,
    importance double, slot timestamp, revenue_actual double, lowering_feature string,
    lowering_impact double, raising_feature string, raising_impact double""",
)
REPORT = TableSpec(
    "serving/report", ("generated_at",), "generated_at timestamp, report_text string"
)
KPI_DAILY = TableSpec("serving/kpi_daily", ("event_date",), indicators.kpi_daily.schema)
NEW_ALERTS = TableSpec("new_alerts", ("alert_id",), ALERT_SCHEMA)
ALERTS = TableSpec("serving/alerts", ("alert_id",), ALERT_SCHEMA)
OVERWRITTEN_TABLES = (OFFERS, CLIENTS, FORECASTS, EXPLANATIONS, REPORT, OFFERS_DAILY)


def publish_table(
    run: Run, spec: TableSpec, build: Callable[[], DataFrame]
) -> DataFrame:
    """Overwrite a table with the rows that conform to ``spec`` and report the row counts.

    Any rejected rows are written under ``refused/``, along with the names of their invalid columns.
    """

    def write(table: ServingTable) -> DataFrame:
        validated = documents.conform_to_schema(build(), spec.schema, spec.key)
        is_valid = F.col(documents.BAD_COLUMNS) == ""
        observation = Observation()
        observed = validated.observe(
            observation,
            F.count_if(is_valid).alias("written"),
            F.count_if(~is_valid).alias("refused"),
        )
        valid_rows = observed.filter(is_valid).drop(documents.BAD_COLUMNS)
        stored = table.replace(valid_rows)
        if observation.get["refused"]:
            run.table(f"refused/{spec.path}").replace(validated.filter(~is_valid))
        run.report(spec.path, observation.get)
        return stored

    return run.write_once(spec.path, write, spec.table(run))


def publish_offers(run: Run) -> DataFrame:
    """Publish one row per offer with its totals, trend, performance index and finding."""

    def build() -> DataFrame:
        findings = offers.offer_findings.rows(run)
        ranking = offers.offers_ranking.rows(run)
        trend = offers.offers_trend.rows(run)
        return documents.offer_documents(ranking, trend, findings)

    return publish_table(run, OFFERS, build)


def publish_offers_daily(run: Run) -> DataFrame:
    """Publish the daily offer metrics as newline-delimited JSON."""

    def build() -> DataFrame:
        return documents.daily_offer_documents(offers.offers_daily.rows(run))

    return publish_table(run, OFFERS_DAILY, build)


def publish_clients(run: Run) -> DataFrame:
    """Publish client impact and blocked-client summaries, without subscriber identifiers."""

    def build() -> DataFrame:
        impact, blocked = clients.compute_impact_and_blocked(run)
        return documents.client_documents(impact, blocked, run.settings.periods.as_of)

    return publish_table(run, CLIENTS, build)


def publish_forecasts(run: Run) -> DataFrame:
    """Publish forecasts with their actual values and confidence flags."""

    def build() -> DataFrame:
        forecasts = forecasting.forecast_slots.rows(run)
        return documents.forecast_documents(
            forecasts, forecasting.forecast_confidence.rows(run)
        )

    return publish_table(run, FORECASTS, build)


def publish_explanations(run: Run) -> DataFrame:
    """Publish global feature importances and the SHAP explanation of each revenue forecast."""

    def build() -> DataFrame:
        shap_results = run.side_by_side(
            forecasting.shap_importance, forecasting.shap_slot_extremes
        )
        return documents.explanation_documents(*shap_results)

    return publish_table(run, EXPLANATIONS, build)


def publish_report(run: Run) -> DataFrame:
    """Publish the report text as a single timestamped document."""

    def build() -> DataFrame:
        as_of = times.timestamp_literal(run.settings.periods.as_of)
        return alerting.report_file(run).withColumn("generated_at", as_of)

    return publish_table(run, REPORT, build)


def publish_kpi_daily(run: Run) -> DataFrame:
    """Publish the daily KPIs."""
    return publish_table(run, KPI_DAILY, lambda: indicators.kpi_daily.rows(run))


def publish_alerts(run: Run) -> DataFrame:
    """Upsert new alerts rather than overwrite, as the alert table also holds operator edits."""

    def build() -> DataFrame:
        alerting.alert_context(run)
        stages = (
            alerting.alerts_incident,
            alerting.alerts_blind,
            forecasting.forecast_confidence,
        )
        return documents.alert_documents(*run.side_by_side(*stages))

    def write(table: ServingTable) -> DataFrame:
        return alerting.upsert_alerts(run, table, publish_table(run, NEW_ALERTS, build))

    return run.write_once(ALERTS.path, write, ALERTS.table(run))


def acknowledge_alerts(run: Run, status: str = "acknowledged") -> DataFrame:
    """Set every active alert to ``status``, as operators do after reviewing them."""
    table = ALERTS.table(run)
    return table.replace(
        table.read().replace(alerts.NEW_ALERT_STATUS, status, ["alert_status"])
    )
