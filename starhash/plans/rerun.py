"""Rerun a single stage using the tables persisted by earlier runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from starhash.plans import (
    alerting,
    clients,
    forecasting,
    indicators,
    ingest,
    offers,
    publishing,
)
from starhash.plans.run import Run
from starhash.vocabulary import SERIES

_SINGLE_TABLE_STAGES = (
    indicators.kpi_daily,
    indicators.slot_impact,
    indicators.slot_series,
    offers.offer_causes,
    offers.offer_anomaly_scores,
    offers.offer_findings,
    offers.offer_performance_index,
    clients.client_impact_slots,
    clients.blocked_clients,
    forecasting.forecast_dataset,
    forecasting.forecast_confidence,
    forecasting.shap_slot_extremes,
    alerting.alerts_incident,
    alerting.alerts_blind,
    alerting.incident_report,
)

# Maps each stage name to its job and output tables.
STAGES = {
    **{stage.name: (stage, [stage.name]) for stage in _SINGLE_TABLE_STAGES},
    "offers_daily": (offers.offers_daily, ["offer_days", "offers_daily"]),
    "offers_ranking": (offers.offers_ranking, ["offer_profiles", "offers_ranking"]),
    "offers_trend": (offers.offers_trend, ["offer_profiles", "offers_trend"]),
    "forecast_slots": (
        forecasting.forecast_slots,
        ["forecast_slots", *(f"models/{series}" for series in SERIES)],
    ),
    "shap_importance": (
        forecasting.shap_importance,
        [f"shap_importance/{series}" for series in SERIES],
    ),
    "publish_offers": (publishing.publish_offers, [publishing.OFFERS.path]),
    "publish_offers_daily": (
        publishing.publish_offers_daily,
        [publishing.OFFERS_DAILY.path],
    ),
    "publish_clients": (publishing.publish_clients, [publishing.CLIENTS.path]),
    "publish_forecasts": (publishing.publish_forecasts, [publishing.FORECASTS.path]),
    "publish_explanations": (
        publishing.publish_explanations,
        [publishing.EXPLANATIONS.path],
    ),
    "publish_kpi_daily": (publishing.publish_kpi_daily, [publishing.KPI_DAILY.path]),
    "publish_report": (
        publishing.publish_report,
        [alerting.REPORT_FILE, publishing.REPORT.path],
    ),
    "publish_alerts": (
        publishing.publish_alerts,
        [publishing.NEW_ALERTS.path, publishing.ALERTS.path],
    ),
}


def run_stage(run: Run, name: str, events: DataFrame | None = None) -> DataFrame:
    """Rebuild one stage's output tables with a new run's settings, leaving all others unchanged.

    The stage reads only persisted tables and fails if one is missing. It needs neither the raw
    records nor the hash key. ``events`` overrides the clean event table in the output folder.
    """
    job, output_tables = STAGES[name]
    events = run.table(ingest.CLEAN_EVENTS).read() if events is None else events
    return job(replace(run, only=output_tables, write_every_stage=True).over(events))
