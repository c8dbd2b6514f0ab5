"""Offer sales performance, trends and prioritisation."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhash.operators import offers
from starhash.plans import deliveries, ingest, rerun
from starhash.plans import offers as stages
from starhash.plans.run import Run
from starhash.sources import replay


def offers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, success and revenue metrics per offer, reconciled against the events."""
    return stages.offers_daily(Run.start(spark, data_dir))


def offers_daily_refresh(
    spark: SparkSession, data_dir: str, first_new_delivery: str = "cdr_20260726"
) -> DataFrame:
    """Return changes to the daily offer table from ``first_new_delivery`` and later deliveries.

    The table is written from the earlier deliveries, then refreshed for the affected dates only.
    """
    run = Run.start(spark, data_dir)
    records = run.inputs.records()
    is_new = F.col("source_file") >= first_new_delivery
    before_df = deliveries.write_offers_daily(run, records.filter(~is_new))
    after_df = deliveries.refresh_offers_daily(run, records, records.filter(is_new))
    return deliveries.describe_refresh(before_df, after_df)


def offers_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-period totals per offer, flagging whether there is enough data to assess it."""
    return stages.offers_ranking(Run.start(spark, data_dir))


def offers_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's trend from its first and last days, excluding known incidents."""
    return stages.offers_trend(Run.start(spark, data_dir))


def offer_trend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reliable offers with a clear upward or downward revenue trend."""
    return offers.trend_lists(offers_trend(spark, data_dir))


def top_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top offers by revenue, volume, success rate and failures."""
    return offers.leaderboards(offers_ranking(spark, data_dir))


def reliability_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers that are reliable under the previous volume threshold but not the current one."""
    run = Run.start(spark, data_dir)
    return offers.reliability_flips(
        stages.offers_ranking.rows(run), run.settings.offers
    )


def offer_performance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reliable offer out of 100 from its revenue, success, volume and trend ranks."""
    return stages.offer_performance_index(Run.start(spark, data_dir))


def class_offer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the performance index within each service class, to compare offers by tariff."""
    return stages.class_offer_index(Run.start(spark, data_dir))


def offer_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of the four index metrics for each indexed offer."""
    return stages.offer_zscores(Run.start(spark, data_dir))


def offer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score offers for multivariate anomalies, which single-metric thresholds can miss."""
    return stages.offer_anomaly_scores.rows(Run.start(spark, data_dir))


def offer_rule_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed offers in priority order, based on business rules only."""
    return stages.offer_work_list(Run.start(spark, data_dir))


def offer_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a priority and finding text per indexed offer, from rules, causes and anomalies."""
    return stages.offer_findings(Run.start(spark, data_dir))


def rerun_from_clean(
    spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = (1000, 100)
) -> DataFrame:
    """Evaluate offers under several volume thresholds, reusing a single ingestion.

    The archived lines are ingested once. Only the ranking, trend and index stages are rerun for
    each threshold.
    """
    base_run = Run.start(spark, data_dir)
    base_run.require_hash_key()
    landing_dir = f"{base_run.output}/landing"
    replay.restore_line_files(base_run.inputs, landing_dir)
    ingest.ingest_files(base_run, landing_dir)
    rerun.run_stage(Run.start(spark, data_dir, base_run.output), "offers_daily")

    def evaluate_threshold(threshold: int) -> DataFrame:
        rules = replace(base_run.settings.offers, min_transactions=threshold)
        settings = replace(base_run.settings, offers=rules)
        ranking, trend, index = (
            rerun.run_stage(Run.start(spark, data_dir, base_run.output, settings), name)
            for name in ("offers_ranking", "offers_trend", "offer_performance_index")
        )
        ranking_cols = (
            *offers.OFFER_COLUMNS,
            "transactions",
            "revenue",
            "success_rate",
            "reliable",
        )
        revenue_changes = trend.select(
            "offer_code", "revenue_change_pct", "revenue_trend"
        )
        return (
            ranking.select(*ranking_cols)
            .join(revenue_changes, "offer_code", "left")
            .join(index.select("offer_code", "performance_index"), "offer_code", "left")
            .select(F.lit(threshold).alias("min_transactions"), "*")
        )

    return reduce(DataFrame.union, map(evaluate_threshold, thresholds))
