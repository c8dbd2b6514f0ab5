"""Triage indexed offers by assigning a rule-based priority and an explanation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.config import OfferRules
from starhash.functions import exact
from starhash.operators import ordering
from starhash.vocabulary import BUSINESS_CAUSE, TECHNICAL_CAUSE, UNVERIFIED_CAUSE

# Values of the priority column, from most to least urgent.
TECHNICAL = "technique_critique"
ANOMALY = "anomalie_detectee"
NON_TECHNICAL = "taux_critique_non_technique"
WATCH = "vigilance"
OPPORTUNITY = "opportunite"
MARKETING = "marketing"
NEUTRAL = "neutre"
PRIORITIES = (TECHNICAL, ANOMALY, NON_TECHNICAL, WATCH, OPPORTUNITY, MARKETING, NEUTRAL)

_RECOMMENDATIONS = {
    TECHNICAL: "Too many purchases fail; have the platform checked.",
    NON_TECHNICAL: "Too many purchases fail, but no known fault is behind it.",
    WATCH: "Purchases fail more often than they should; keep watching.",
    OPPORTUNITY: "Sales are growing fast; consider promoting the offer.",
    MARKETING: "Sales are shrinking fast; review price and placement.",
    NEUTRAL: "No threshold is crossed.",
}
_CAUSE_STATUS_LABELS = {
    TECHNICAL_CAUSE: "a technical fault",
    BUSINESS_CAUSE: "a normal refusal",
    UNVERIFIED_CAUSE: "not yet classified",
}
_ANOMALY_NOTE = "Raised as an anomaly: this mix of figures is unusual among the offers."


def apply_rules(metrics: DataFrame, causes: DataFrame, rules: OfferRules) -> DataFrame:
    """Join offers to their dominant cause and add a ``priority`` based on thresholds only."""
    success_rate = F.col("success_rate")
    revenue_change = F.col("revenue_change_pct")
    is_critical = success_rate < rules.critical_success_rate
    is_non_technical = _has_clear_cause(rules) & F.col("cause_status").isin(
        BUSINESS_CAUSE, UNVERIFIED_CAUSE
    )
    priority = (
        F.when(is_critical & is_non_technical, NON_TECHNICAL)
        .when(is_critical, TECHNICAL)
        .when(success_rate < rules.watch_success_rate, WATCH)
        .when(revenue_change > rules.growth_pct, OPPORTUNITY)
        .when(revenue_change < rules.decline_pct, MARKETING)
        .otherwise(NEUTRAL)
    )
    return metrics.join(causes, "offer_code", "left").withColumn("priority", priority)


def build_work_list(triaged: DataFrame) -> DataFrame:
    """Rank the triaged offers by priority, breaking ties by offer code."""
    offers = triaged.select(
        "offer_code", "success_rate", "revenue_change_pct", "dominant_cause", "priority"
    )
    return ordering.number_rows(
        offers, [_priority_rank(F.col("priority")), "offer_code"], "work_rank"
    )


def build_findings(
    triaged: DataFrame, anomalies: DataFrame, rules: OfferRules
) -> DataFrame:
    """Return each offer's final priority and its explanation.

    An anomaly only escalates offers whose priority is ``WATCH`` or ``NEUTRAL``.
    """
    is_escalated = (F.col("is_anomaly") == 1) & F.col("priority").isin(WATCH, NEUTRAL)
    priority = F.when(is_escalated, ANOMALY).otherwise(F.col("priority"))
    metrics_summary = F.format_string(
        "Success rate %.2f%%, revenue %.2f, revenue change %+.1f%%.",
        F.col("success_rate") * 100,
        "revenue",
        "revenue_change_pct",
    )
    sentences = (
        metrics_summary,
        _map_values("priority", _RECOMMENDATIONS),
        F.when(
            F.col("priority").isin(TECHNICAL, NON_TECHNICAL), _cause_sentence(rules)
        ),
        F.when(is_escalated, _ANOMALY_NOTE),
    )
    return triaged.join(anomalies, "offer_code", "left").select(
        "offer_code",
        "offer_name",
        "performance_index",
        "is_anomaly",
        "dominant_cause",
        "cause_share_pct",
        priority.alias("priority"),
        _priority_rank(priority).alias("priority_order"),
        F.concat_ws(" ", *sentences).alias("finding"),
    )


def _has_clear_cause(rules: OfferRules) -> Column:
    return exact.safe_divide("cause_failures", "failures") >= exact.decimal_literal(
        rules.clear_cause_share
    )


def _cause_sentence(rules: OfferRules) -> Column:
    prefix = F.when(_has_clear_cause(rules), "The deciding cause is").otherwise(
        "No single cause explains it; the most frequent is"
    )
    status_label = F.coalesce(
        _map_values("cause_status", _CAUSE_STATUS_LABELS), "cause_status"
    )
    template = "%s '%s' (%.1f%% of failures, %s)."
    return F.format_string(
        template, prefix, "dominant_cause", "cause_share_pct", status_label
    )


def _map_values(column: str, mapping: dict[str, str]) -> Column:
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup, column)


def _priority_rank(priority: Column) -> Column:
    return (F.array_position(F.lit(list(PRIORITIES)), priority) - 1).cast("int")
