"""Boundary tests for the offer trend and finding rules."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from starhash.config import OfferRules, Periods
from starhash.operators import findings, offers
from tests.support import make_df, collect_sorted_rows

RULES = OfferRules()
DAY_SCHEMA = """event_date date, offer_code string, offer_name string, transactions long,
    successes long, failures long, revenue double"""

# Offer code -> (daily revenues from July 1, expected (change in percent, trend, starting mean)).
HISTORY_CASES = {
    "one day": ([5.0], (None, "non_evaluable", None)),
    "short and odd": ([1.0, 2.0, 4.0], (200.0, "non_evaluable", 1.0)),
    "starts at zero": ([0.0] * 7 + [9.0] * 7, (0.0, "stable", 0.0)),
    "on the threshold": ([0.7] * 7 + [0.77] * 7, (10.0, "stable", 0.7)),
    "just above": ([100.0] * 7 + [110.01] * 7, (10.0, "hausse", 100.0)),
    "spike on incident days": (
        [2.25] * 7 + [900.0] * 2 + [1.0] * 3,
        (-33.3, "baisse", 2.2),
    ),
    "nine normal days": ([1.0] * 4 + [2.0] * 7, (100.0, "non_evaluable", 1.0)),
}

# (success rate, revenue change, dominant cause share %, cause status, is_anomaly, expected priority)
TRIAGE_CASES = [
    (0.4999, 0.0, 60, "metier_stable", 1, "taux_critique_non_technique"),
    (0.4999, 0.0, 60, "a_verifier", 0, "taux_critique_non_technique"),
    (0.4999, 0.0, 59, "metier_stable", 0, "technique_critique"),
    (0.4999, 0.0, 90, "technique_ponctuelle", 1, "technique_critique"),
    (0.4999, 0.0, 90, "misspelt", 0, "technique_critique"),
    (0.5, 99.0, 90, "metier_stable", 0, "vigilance"),
    (0.6999, 0.0, 90, "metier_stable", 1, "anomalie_detectee"),
    (0.7, 20.0, 90, "metier_stable", 0, "neutre"),
    (0.7, 20.1, 90, "metier_stable", 1, "opportunite"),
    (0.7, -30.0, 90, "metier_stable", 1, "anomalie_detectee"),
    (0.7, -30.1, 90, "metier_stable", 1, "marketing"),
]


@pytest.fixture(scope="module")
def days(spark):
    rows = [
        (date(2026, 7, 1) + timedelta(days=day), code, code, 200, 150, 50, revenue)
        for code, (revenues, _) in HISTORY_CASES.items()
        for day, revenue in enumerate(revenues)
    ]
    return make_df(spark, rows, DAY_SCHEMA)


def test_trend_compares_first_and_last_non_incident_days(days):
    trend_df = offers.compute_trend(
        offers.build_profiles(days, RULES, Periods()), RULES
    )
    columns = (
        "offer_code",
        "revenue_change_pct",
        "revenue_trend",
        "revenue_mean_start",
    )
    expected = [(code, *metrics) for code, (_, metrics) in HISTORY_CASES.items()]
    assert collect_sorted_rows(trend_df, *columns) == sorted(expected)


def test_trend_uses_all_days_when_no_incident_days_are_configured(days):
    trend_df = offers.compute_trend(
        offers.build_profiles(days, RULES, Periods(incident_days=())), RULES
    )
    assert (
        dict(collect_sorted_rows(trend_df, "offer_code", "revenue_trend"))[
            "spike on incident days"
        ]
        == "hausse"
    )


def test_findings_match_decision_table(spark):
    rows = [
        (
            f"{i:02}",
            "name",
            50.0,
            rate,
            12.5,
            change,
            100,
            share,
            share / 1,
            "Cause",
            status,
            is_anomaly,
        )
        for i, (rate, change, share, status, is_anomaly, _) in enumerate(TRIAGE_CASES)
    ]
    schema = """offer_code string, offer_name string, performance_index double, success_rate double,
        revenue double, revenue_change_pct double, failures long, cause_failures long,
        cause_share_pct double, dominant_cause string, cause_status string, is_anomaly int"""
    df = make_df(spark, rows, schema)
    index_df = df.select(df.columns[:6])
    causes_df = df.select("offer_code", *df.columns[6:11])
    triaged_df = findings.apply_rules(index_df, causes_df, RULES)
    findings_df = findings.build_findings(
        triaged_df, df.select("offer_code", "is_anomaly"), RULES
    )

    for row, (rate, change, *_, priority) in zip(
        sorted(findings_df.collect()), TRIAGE_CASES, strict=True
    ):
        assert row.priority == priority == findings.PRIORITIES[row.priority_order]
        assert f"{rate:.2%}" in row.finding and f"{change:+.1f}%" in row.finding
        assert ("'Cause'" in row.finding) == (rate < 0.5)
        assert ("anomaly" in row.finding) == (priority == "anomalie_detectee")
