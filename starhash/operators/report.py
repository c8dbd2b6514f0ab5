"""Build the human-readable report for a known incident as numbered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhash.config import AlertRules
from starhash.functions import exact, times
from starhash.operators import alerts, merging, offers

SECTIONS = (
    "title",
    "threshold",
    "alert_count",
    "cumulated_gap",
    "warning",
    "alert",
    "main_factor",
    "best_revenue",
    "best_volume",
)


def incident_report(
    forecasts: DataFrame, importance: DataFrame, ranking: DataFrame, rules: AlertRules
) -> DataFrame:
    """Report the alerts, revenue impact, confidence warning, top feature and top offers.

    ``forecasts`` must cover the incident period and include ``revenue_outside``. The report has
    at most one line per half-hour slot, plus eight summary lines.
    """
    evaluated_df = alerts.apply_alert_rules(forecasts, rules, revenue_only=True)
    top_feature_df = importance.filter(
        (F.col("series") == "revenue") & (F.col("importance_rank") == 1)
    )
    offer_cols = (*offers.OFFER_COLUMNS, _format_integer("score"))
    detail_sections = {
        "alert": evaluated_df.filter(alerts.is_alert()).select("slot", _alert_line()),
        "main_factor": top_feature_df.select(
            _format_line("The revenue forecast depends most on %s.", "feature")
        ),
        "best_revenue": offers.leaderboard(ranking, "revenue", 1).select(
            _format_line("Highest revenue: offer %s (%s) with %s.", *offer_cols)
        ),
        "best_volume": offers.leaderboard(ranking, "transactions", 1).select(
            _format_line(
                "Highest volume: offer %s (%s) with %s transactions.", *offer_cols
            )
        ),
    }
    lines_df = _overview_lines(evaluated_df, rules).unionByName(
        merging.union_with_label(detail_sections, "section"), allowMissingColumns=True
    )
    window = Window.orderBy(
        F.array_position(F.lit(list(SECTIONS)), F.col("section")), "slot"
    )
    return lines_df.select(
        F.row_number().over(window).alias("line_no"), "section", "slot", "line_text"
    )


def _overview_lines(evaluated_df: DataFrame, rules: AlertRules) -> DataFrame:
    alert_count = F.count_if(alerts.is_alert())
    out_of_range_count = F.sum("revenue_outside")
    gap = _format_integer(alerts.cumulated_gap())
    hours = alert_count * times.SLOT_HOURS
    warning = "Caution: %s revenue forecasts rest on inputs outside the range seen in training."
    section_texts = {
        "title": F.lit("Incident report"),
        "threshold": F.lit(
            f"A half hour is in alert when revenue is {rules.require_threshold()}% or more "
            "away from its forecast."
        ),
        "alert_count": _format_line(
            "Alerts: %s of %s slots, %.1f hours.", alert_count, F.count("*"), hours
        ),
        "cumulated_gap": _format_line(
            "Revenue gap over these alerts: %s (negative is a loss).", gap
        ),
        "warning": F.when(
            out_of_range_count > 0, _format_line(warning, out_of_range_count)
        ),
    }
    overview_df = evaluated_df.agg(
        *[text.alias(section) for section, text in section_texts.items()]
    )
    return overview_df.unpivot([], list(section_texts), "section", "line_text").dropna()


def _alert_line() -> Column:
    return _format_line(
        "- %s: revenue %s, %s the forecast of %s, gap %s (%+.1f%%)%s",
        F.col("slot").cast("string"),
        _format_integer("revenue_actual"),
        F.when(F.col("revenue_gap") < 0, "below").otherwise("above"),
        _format_integer("revenue_forecast"),
        _format_integer("revenue_gap"),
        "revenue_gap_pct",
        F.when(
            F.col("revenue_outside") == 1, " [outside the training range]"
        ).otherwise(""),
    )


def _format_line(template: str, *values: Column | str) -> Column:
    return F.format_string(template, *values).alias("line_text")


def _format_integer(value: Column | str) -> Column:
    return F.format_string("%.0f", exact.round_half_even(value, 0))
