"""Time-series folds, error metrics and forecast gap statistics for evaluating forecasts.

Folds and exact percentiles are computed on the service-wide series, which has 48 rows per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhash.config import AlertRules, ModelSettings
from starhash.functions import exact
from starhash.vocabulary import CALIBRATION, KNOWN_INCIDENT

# Values of the scheme column.
EXPANDING = "expanding"
HOLDOUT = "holdout"

QUARTILES = (25, 50, 75)
GAP_PERCENTILES = (50, 75, 80, 85, 90, 95, 99)
DROP_COUNTS = ("real_drops", "predicted_drops", "caught_drops")
DROP_SCORES = ("drop_precision", "drop_recall", "drop_f1")


def assign_folds(
    dataset: DataFrame, settings: ModelSettings, *schemes: str
) -> DataFrame:
    """Return each row once per ``scheme`` and ``fold`` that uses it, with an ``is_test`` flag.

    Known incidents are excluded. Expanding-window folds test on consecutive, equal-sized ranges at
    the end of the series, each training on all earlier rows. The holdout trains on the first part
    of the calibration period and tests on the remainder.
    """
    time_window = Window.orderBy("slot")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = dataset.filter(F.col("period_type") != KNOWN_INCIDENT).withColumns(
        {
            "position": F.row_number().over(time_window),
            "all_rows": F.count("*").over(full_window),
            "calibration_rows": F.count_if(F.col("period_type") == CALIBRATION).over(
                full_window
            ),
        }
    )
    num_folds = settings.backtest_folds
    total_rows = F.col("all_rows")
    calibration_rows = F.col("calibration_rows")
    fold_ends = [
        total_rows - (num_folds - fold) * F.floor(total_rows / (num_folds + 1))
        for fold in range(num_folds + 1)
    ]
    holdout_start = F.floor(
        calibration_rows * exact.decimal_literal(settings.training_share)
    )
    splits = {
        EXPANDING: pairwise(fold_ends),
        HOLDOUT: [(holdout_start, calibration_rows)],
    }
    fold_structs = [
        F.struct(
            F.lit(scheme).alias("scheme"),
            F.lit(fold).alias("fold"),
            (F.col("position") > train_end).alias("is_test"),
            ((F.col("position") <= test_end) & (test_end > train_end)).alias("is_used"),
        )
        for scheme in schemes
        for fold, (train_end, test_end) in enumerate(splits[scheme], start=1)
    ]
    fold_rows = numbered.select(*dataset.columns, F.inline(F.array(*fold_structs)))
    return fold_rows.filter("is_used").drop("is_used")


def fold_boundaries(fold_rows: DataFrame) -> DataFrame:
    """Return train and test row counts and time ranges for folds where both sets are non-empty."""
    split_filters = {"train": ~F.col("is_test"), "test": F.col("is_test")}
    boundaries = fold_rows.groupBy("scheme", "fold").agg(
        *[
            F.count_if(in_split).alias(f"{split}_rows")
            for split, in_split in split_filters.items()
        ],
        *[
            agg_func(F.when(in_split, F.col("slot"))).alias(f"{split}_{bound}")
            for split, in_split in split_filters.items()
            for bound, agg_func in (("start", F.min), ("end", F.max))
        ],
    )
    return boundaries.filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def error_metrics() -> list[Column]:
    """Return MAE, RMSE and R2 aggregates over ``actual`` and ``forecast``.

    R2 is null for a constant series.
    """
    error = F.col("actual") - F.col("forecast")
    mse = F.avg(error * error)
    r2 = F.when(
        F.min("actual") < F.max("actual"), 1 - F.try_divide(mse, F.var_pop("actual"))
    )
    return [F.avg(F.abs(error)).alias("mae"), F.sqrt(mse).alias("rmse"), r2.alias("r2")]


def compute_accuracy(
    forecasts: DataFrame, keys: Sequence[str], count: str = "test_rows"
) -> DataFrame:
    """Compute the forecast count and error metrics per group."""
    return forecasts.groupBy(*keys).agg(F.count("*").alias(count), *error_metrics())


def round_columns(df: DataFrame, **decimals: int) -> DataFrame:
    return df.withColumns(
        {name: exact.round_half_even(name, n) for name, n in decimals.items()}
    )


def drop_detection_metrics(drop_share: float) -> list[Column]:
    """Return aggregates that score how well ``forecast`` predicts drops in ``actual``.

    A value is a drop when it is at least ``drop_share`` below ``revenue_lag_1h``. Scores are null
    if there are no actual drops or no forecasts; otherwise a zero denominator gives 0.
    """
    reference = F.col("revenue_lag_1h")
    threshold = exact.exact_product(reference, 1 - exact.decimal_literal(drop_share))

    def is_drop(column: str) -> Column:
        value = F.col(column)
        return ((reference > 0) & (value <= threshold)) | (
            (reference < 0) & (value >= threshold)
        )

    actual = F.count_if(is_drop("actual"))
    predicted = F.count_if(is_drop("forecast"))
    true_positives = F.count_if(is_drop("actual") & is_drop("forecast"))

    def score(numerator: Column, denominator: Column) -> Column:
        value = F.coalesce(
            exact.round_half_even(exact.safe_divide(numerator, denominator), 2),
            F.lit(0.0),
        )
        return F.when((actual > 0) & (F.count("forecast") > 0), value)

    scores = (
        score(true_positives, predicted),
        score(true_positives, actual),
        score(2 * true_positives, actual + predicted),
    )
    metrics = zip(
        (actual, predicted, true_positives, *scores), (*DROP_COUNTS, *DROP_SCORES)
    )
    return [metric.alias(name) for metric, name in metrics]


def baseline_drop_detection(baseline: DataFrame, settings: ModelSettings) -> DataFrame:
    """Compute revenue drop detection metrics and MAE of a rounded forecast per expanding fold."""
    test_rows = assign_folds(baseline, settings, EXPANDING).filter("is_test")
    renamed = test_rows.withColumnsRenamed(
        {"revenue_actual": "actual", "revenue_forecast": "forecast"}
    )
    unrounded_mae = exact.safe_divide(
        exact.exact_sum(F.abs("revenue_gap")), F.count("*")
    )
    mae = exact.round_half_even(unrounded_mae, 2).alias("mae")
    return renamed.groupBy("fold").agg(
        *drop_detection_metrics(settings.drop_share), mae
    )


def backtest_scores(forecasts: DataFrame, drop_share: float) -> DataFrame:
    """Compute error and drop detection metrics per ``fold`` and ``model``."""
    scores = forecasts.groupBy("fold", "model").agg(
        F.min("slot").alias("test_start"),
        F.max("slot").alias("test_end"),
        F.count("*").alias("test_rows"),
        *drop_detection_metrics(drop_share),
        *error_metrics(),
    )
    return round_columns(scores, mae=2, rmse=2, r2=3)


def summarise_folds(scores: DataFrame) -> DataFrame:
    """Compute the mean and spread of each model's scores, weighting all folds equally."""
    return scores.groupBy("model").agg(
        F.count("*").alias("folds"),
        F.sum("real_drops").alias("real_drops"),
        F.avg("mae").alias("mae_mean"),
        F.stddev_samp("mae").alias("mae_std"),
        F.avg("drop_precision").alias("precision_mean"),
        F.avg("drop_recall").alias("recall_mean"),
    )


def revenue_percentage_errors(forecasts: DataFrame, rules: AlertRules) -> DataFrame:
    """Compute the percentage error of each revenue forecast above ``rules.min_forecast``."""
    error_pct = exact.to_percent(
        exact.safe_divide("revenue_gap", "revenue_forecast"), 2
    )
    comparable = forecasts.filter(F.col("revenue_forecast") > rules.min_forecast)
    return comparable.select(
        "slot", "revenue_actual", "revenue_forecast", error_pct.alias("gap_pct")
    )


def summarise_percentage_errors(errors: DataFrame) -> DataFrame:
    """Return one row per ``gap_pct`` statistic; alert thresholds are chosen from ``abs_`` rows."""
    gap = F.col("gap_pct")
    statistics = {
        "count": F.count(gap).cast("double"),
        "mean": F.avg(gap),
        "std": F.stddev_samp(gap),
        "min": F.min(gap),
        **{f"p{level}": F.percentile(gap, level / 100) for level in QUARTILES},
        "max": F.max(gap),
        **{
            f"abs_p{level}": F.percentile(F.abs(gap), level / 100)
            for level in GAP_PERCENTILES
        },
    }
    summary = errors.agg(*[value.alias(name) for name, value in statistics.items()])
    return summary.unpivot([], list(statistics), "statistic", "stat_value")
