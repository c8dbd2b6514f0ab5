"""Half-hourly series per offer, for detecting problems that service-wide metrics hide.

After one aggregation by offer and slot, an offer has at most 48 rows per day with transactions.
Only those rows are processed in a single task; the gap-filled series is partitioned by time block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhash.config import AlertRules, OfferRules
from starhash.functions import exact, times
from starhash.operators import alerts, causes, features, indicators, offers
from starhash.operators.cleaning import filter_events_by_type
from starhash.operators.evaluation import GAP_PERCENTILES
from starhash.vocabulary import TRANSACTION_EVENT_TYPES

OFFER_SLOT_KEY = ("offer_code", "slot")


def offer_series(
    events: DataFrame, rules: OfferRules, fill_gaps: bool = True
) -> DataFrame:
    """Build the series of each reliable offer, from its first transaction to its last."""
    tallies = indicators.tally_events(_offer_transactions(events), *OFFER_SLOT_KEY)
    series = _reliable_offer_series(tallies, rules, fill_gaps)
    return series.select(
        *OFFER_SLOT_KEY, "transactions", "failures", "failure_rate", "revenue"
    )


def offer_alerts(
    events: DataFrame, offer_rules: OfferRules, alert_rules: AlertRules
) -> DataFrame:
    """Return the slots in which a reliable offer's day-over-day deviation triggers an alert."""
    series = _reliable_offer_series(
        causes.aggregate_impact(_offer_transactions(events), OFFER_SLOT_KEY),
        offer_rules,
    )
    alert_slots = alerts.evaluate_slots(
        _with_previous_day_forecast(series), alert_rules
    ).filter(alerts.is_alert())
    gap_columns = ("revenue_gap", "revenue_gap_pct", "failure_rate_gap")
    return alert_slots.fillna(0, ["impacted_clients"]).select(
        *OFFER_SLOT_KEY,
        "alert_type",
        *gap_columns,
        "failures",
        "impacted_clients",
        "dominant_cause",
    )


def gap_quantiles(series: DataFrame, rules: AlertRules) -> DataFrame:
    """Estimate percentiles of the day-over-day revenue deviation across all offer slots.

    All estimates come from one quantile sketch. Spark's default accuracy keeps each within 0.01
    percentage points of the requested rank.
    """
    comparable = _with_previous_day_forecast(series).filter(
        F.col("revenue_forecast") > rules.min_forecast
    )
    gap = exact.difference("revenue", "revenue_forecast")
    abs_gap_pct = F.abs(100 * gap / F.col("revenue_forecast"))
    summary = comparable.agg(
        F.count("*").alias("gap_count"),
        F.percentile_approx(
            abs_gap_pct, [level / 100 for level in GAP_PERCENTILES]
        ).alias("values"),
    )
    levels = F.posexplode(F.lit(list(GAP_PERCENTILES))).alias(
        "position", "percentile_level"
    )
    estimate = F.get("values", "position").alias("abs_gap_pct")
    return summary.select("*", levels).select("percentile_level", "gap_count", estimate)


def _offer_transactions(events: DataFrame) -> DataFrame:
    transactions = filter_events_by_type(events, TRANSACTION_EVENT_TYPES).filter(
        F.col("offer") != ""
    )
    return transactions.select(
        "*", F.col("offer").alias("offer_code"), times.event_slot()
    )


def _reliable_offer_series(
    tallies: DataFrame, rules: OfferRules, fill_gaps: bool = True
) -> DataFrame:
    offer_window = Window.partitionBy("offer_code").orderBy("slot")
    full_window = offer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_day = ~F.to_date("slot").eqNullSafe(
        F.to_date(F.lag("slot").over(offer_window))
    )
    volume = F.sum("transactions").over(full_window)
    active_days = F.count_if("opens_day").over(full_window)
    reliable = (
        tallies.withColumn("opens_day", is_new_day)
        .withColumn("reliable", offers.is_reliable(volume, active_days, rules))
        .filter("reliable")
        .select(*tallies.columns)
    )
    filled = (
        indicators.fill_slot_gaps(reliable, ["offer_code"]) if fill_gaps else reliable
    )
    return indicators.with_slot_metrics(
        filled.fillna(0, list(indicators.COUNT_COLUMNS))
    )


def _with_previous_day_forecast(series: DataFrame) -> DataFrame:
    """Use each offer's metrics from 24 hours earlier as its forecast, dropping its first day."""
    block_window = Window.partitionBy("offer_code", "block").orderBy("slot")
    forecast_columns = {
        f"{name}_forecast": F.lag(name, times.SLOTS_PER_DAY).over(block_window)
        for name in ("revenue", "failure_rate")
    }
    with_forecasts = features.assign_time_blocks(series).withColumns(forecast_columns)
    return with_forecasts.filter(
        F.col("is_own") & F.col("revenue_forecast").isNotNull()
    )
