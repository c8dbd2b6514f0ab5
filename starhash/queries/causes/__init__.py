"""Purchase failure causes: overall, by hour, by half-hour slot and by offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhash.operators import causes
from starhash.plans import offers
from starhash.plans.run import Run
from starhash.vocabulary import FAILURE_EVENT_TYPES


def top_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent failure causes."""
    return causes.top_causes(_failure_events(Run.start(spark, data_dir)))


def cause_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each observed cause as normal business, technical or pending review."""
    run = Run.start(spark, data_dir)
    return causes.classify_causes(_failure_events(run), run.inputs.cause_classes())


def cause_peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cause's peak-hour share, which separates incidents from routine rejections."""
    run = Run.start(spark, data_dir)
    return causes.peak_hour_shares(_failure_events(run), run.inputs.cause_classes())


def slot_dominant_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant cause and the number of technical failures per half-hour slot."""
    run = Run.start(spark, data_dir)
    return causes.dominant_causes_by_slot(
        _failure_events(run), run.inputs.cause_classes()
    )


def offer_dominant_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's dominant failure cause, with its share and status."""
    return offers.offer_causes.rows(Run.start(spark, data_dir))


def _failure_events(run: Run) -> DataFrame:
    return run.events("error_description", only=FAILURE_EVENT_TYPES)
