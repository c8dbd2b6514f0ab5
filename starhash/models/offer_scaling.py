"""Normalise offers to a common scale so that one forest can train on large and small offers.

Each offer's revenue and transaction count are divided by their root mean square over its
calibration rows. Offers without calibration rows fall back to the global scale across all offers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.operators import features
from starhash.vocabulary import CALIBRATION

SCALED_SERIES = ("revenue", "transactions")


def fit_scales(offers_df: DataFrame) -> DataFrame:
    """Compute ``revenue_scale`` and ``transactions_scale`` per offer.

    The row with a null ``offer_code`` holds the global scales.
    """

    def compute_scale(series: str) -> Column:
        rms = F.round(F.sqrt(F.avg(F.col(f"{series}_now") ** 2)), 2)
        return F.greatest(rms, F.lit(1.0)).alias(f"{series}_scale")

    calibration_df = features.filter_by_period(offers_df, CALIBRATION)
    return calibration_df.rollup("offer_code").agg(*map(compute_scale, SCALED_SERIES))


def apply_scales(offers_df: DataFrame, scales_df: DataFrame) -> DataFrame:
    """Divide the model features by their offer's scale and add ``scaled_target``."""
    global_scales = scales_df.filter(F.col("offer_code").isNull())
    factors = {
        f"{name}_scale": F.coalesce(
            f"{name}_scale", global_scales.select(f"{name}_scale").scalar()
        )
        for name in SCALED_SERIES
    }
    scaled_cols = {
        f"{name}_{suffix}": F.col(f"{name}_{suffix}") / F.col(f"{name}_scale")
        for name in SCALED_SERIES
        for suffix in features.HISTORY_FEATURES
    }
    scaled_cols["scaled_target"] = F.col("revenue_target") / F.col("revenue_scale")
    return (
        offers_df.join(scales_df, "offer_code", "left")
        .withColumns(factors)
        .withColumns(scaled_cols)
    )


def in_money(value: Column) -> Column:
    """Convert a model output on rows from ``apply_scales`` back to currency units."""
    return value * F.col("revenue_scale")
