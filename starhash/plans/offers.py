"""Stages that compute daily offer metrics and derive rankings, trends and findings from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhash.models import isolation
from starhash.operators import causes, cleaning, findings, indicators, offers
from starhash.plans.indicators import offer_cause_tallies, offer_tallies
from starhash.plans.run import Run
from starhash.plans.stage import stage
from starhash.sources.storage import materialise
from starhash.vocabulary import TRANSACTION_EVENT_TYPES

_TOTAL_FIELDS = """revenue double, transactions bigint, successes bigint, failures bigint,
    active_days bigint, success_rate double, reliable boolean"""
_DAILY_METRIC_FIELDS = """transactions bigint, successes bigint, failures bigint, success_rate double,
    revenue double"""
_OFFER_KEY = ["offer_code"]
RANKING_SCHEMA = f"offer_code string, offer_name string, {_TOTAL_FIELDS}"
Z_SCORES = {
    "z_revenue": "revenue",
    "z_success_rate": "success_rate",
    "z_transactions": "transactions",
    "z_revenue_change": "revenue_change_pct",
}


@stage(f"event_date date, offer_code string, {_DAILY_METRIC_FIELDS}")
def offer_days(run: Run) -> DataFrame:
    """Compute daily metrics per offer code. Names are joined only by stages that output them."""
    if not run.shares(offer_tallies.name):
        events = run.events("offer", "price", only=TRANSACTION_EVENT_TYPES)
        return offers.with_daily_metrics(offers.daily_tallies(events))
    group_keys = ["event_date", F.col("offer").alias("offer_code")]
    daily_tallies = indicators.roll_up(offer_tallies(run), group_keys)
    return offers.with_daily_metrics(daily_tallies.filter(F.col("transactions") > 0))


@stage(
    f"event_date date, offer_code string, offer_name string, {_DAILY_METRIC_FIELDS}",
    reconcile=True,
    tallies=offer_tallies,
)
def offers_daily(run: Run) -> DataFrame:
    """Return each offer's daily volume, success rate and revenue."""
    return _with_offer_name(run, offer_days.rows(run))


@stage(
    f"""offer_code string, {_TOTAL_FIELDS}, normal_days bigint, normal_transactions bigint,
    trend_reliable boolean, volume_change double, revenue_change double,
    revenue_mean_start double, revenue_mean_end double""",
    figures=offers.usability,
)
def offer_profiles(run: Run) -> DataFrame:
    """Compute each offer's totals and trend, and report how many are indexed or excluded."""
    daily_metrics = offer_days.rows(run)
    return offers.build_profiles(
        daily_metrics, run.settings.offers, run.settings.periods, _OFFER_KEY
    )


@stage(RANKING_SCHEMA)
def offers_ranking(run: Run) -> DataFrame:
    """Return each offer's totals over the whole period."""
    return offers.build_ranking(_with_offer_name(run, offer_profiles.rows(run)))


@stage("""offer_code string, offer_name string, active_days bigint, transactions bigint,
    reliable boolean, volume_change_pct double, volume_trend string, revenue_change_pct double,
    revenue_trend string, revenue_mean_start double, revenue_mean_end double""")
def offers_trend(run: Run) -> DataFrame:
    """Classify each offer's volume and revenue trends."""
    return offers.compute_trend(
        _with_offer_name(run, offer_profiles.rows(run)), run.settings.offers
    )


@stage("""offer_code string, offer_name string, revenue double, success_rate double,
    transactions bigint, revenue_change_pct double, revenue_rank double, success_rank double,
    volume_rank double, trend_rank double, performance_index double""")
def offer_performance_index(run: Run) -> DataFrame:
    """Compute the performance index of each offer whose totals and trend are both reliable."""
    return _with_offer_name(
        run, offers.performance_index(_indexed_offers(run), run.settings.offers)
    )


@stage(
    """offer_code string, failures bigint, dominant_cause string, cause_failures bigint,
    cause_share_pct double, cause_status string"""
)
def offer_causes(run: Run) -> DataFrame:
    """Return the dominant cause of failed purchases for each offer."""
    if run.shares(offer_tallies.name):
        return causes.offer_causes_from_tallies(
            offer_cause_tallies(run), run.inputs.cause_classes()
        )
    events = run.events("offer", "error_description", only=TRANSACTION_EVENT_TYPES)
    return causes.dominant_causes_by_offer(events, run.inputs.cause_classes())


def offer_zscores(run: Run) -> DataFrame:
    """Standardise the performance index metrics as z-scores."""
    return isolation.standardise(_indexed_offers(run), Z_SCORES, _OFFER_KEY)


@stage(
    "offer_code string, isolation_score double, anomaly_margin double, is_anomaly int"
)
def offer_anomaly_scores(run: Run) -> DataFrame:
    """Compute an anomaly score for each indexed offer from its standardised metrics."""
    z_scores = offer_zscores(run)
    return isolation.flag_anomalies(
        z_scores, "offer_code", list(Z_SCORES), run.settings.models
    )


def offer_work_list(run: Run) -> DataFrame:
    """Prioritise the indexed offers using only the business rules."""
    _, dominant_causes = _profiles_and_causes(run)
    triaged = findings.apply_rules(
        _indexed_offers(run), dominant_causes, run.settings.offers
    )
    return findings.build_work_list(triaged)


@stage(
    """offer_code string, offer_name string, performance_index double, is_anomaly int,
    dominant_cause string, cause_share_pct double, priority string, priority_order int,
    finding string""",
    order_by=("priority_order", "offer_code"),
)
def offer_findings(run: Run) -> DataFrame:
    """Return a priority and finding text for each indexed offer, highest priority first."""
    _, dominant_causes = _profiles_and_causes(run)
    index, anomalies = run.side_by_side(
        offer_performance_index, offer_anomaly_scores.rows
    )
    rules = run.settings.offers
    return findings.build_findings(
        findings.apply_rules(index, dominant_causes, rules), anomalies, rules
    )


def class_offer_index(run: Run) -> DataFrame:
    """Compute the performance index of the indexed offers within each service class."""
    rules = run.settings.offers
    group_keys = ["service_class"]
    events = run.events("offer", "price", *group_keys, only=TRANSACTION_EVENT_TYPES)
    tallies = materialise(offers.daily_tallies(events, *group_keys))
    metrics = materialise(
        offers.service_class_metrics(tallies, rules, run.settings.periods)
    )
    return offers.performance_index(metrics, rules, group_keys).drop(
        *offers.INDEX_RANKS
    )


def _profiles_and_causes(run: Run) -> list[DataFrame]:
    run.share(offer_tallies.name)
    return run.side_by_side(offer_profiles, offer_causes)


def _indexed_offers(run: Run) -> DataFrame:
    return offers.select_indexed_offers(offer_profiles(run), _OFFER_KEY)


def _with_offer_name(run: Run, df: DataFrame) -> DataFrame:
    return cleaning.with_offer_name(df, run.inputs.offer_catalog(), "offer_code")
