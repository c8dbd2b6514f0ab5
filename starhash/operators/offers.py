"""Offer sales metrics: daily aggregates, totals, trends, the performance index and leaderboards.

The first aggregation reduces each offer to one row per day, so downstream window partitions
hold at most one row per date and are not skewed by high-volume offers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhash.config import OfferRules, Periods
from starhash.functions import exact, times
from starhash.operators import indicators, ordering
from starhash.operators.cleaning import filter_events_by_type, with_offer_name
from starhash.vocabulary import TRANSACTION_EVENT_TYPES

# Values of volume_trend and revenue_trend.
RISING = "hausse"
FALLING = "baisse"
STABLE = "stable"
NOT_EVALUABLE = "non_evaluable"

OFFER_COLUMNS = ("offer_code", "offer_name")
INDEX_RANKS = {
    "revenue_rank": "revenue",
    "success_rank": "success_rate",
    "volume_rank": "transactions",
    "trend_rank": "revenue_change_pct",
}
INDEX_METRICS = tuple(INDEX_RANKS.values())
LEADERBOARD_SIZES = {"revenue": 5, "transactions": 10, "success_rate": 5, "failures": 5}

_COUNT_COLUMNS = ("transactions", "successes", "failures")


def is_reliable(transactions: Column, active_days: Column, rules: OfferRules) -> Column:
    """Return whether an offer has enough transactions and active days to be evaluated."""
    return (transactions >= rules.min_transactions) & (active_days >= rules.min_days)


def daily_tallies(events: DataFrame, *keys: str) -> DataFrame:
    """Aggregate transactions by ``event_date``, ``offer_code`` and any additional keys."""
    offer_code = F.col("offer").alias("offer_code")
    return indicators.tally_events(
        filter_events_by_type(events, TRANSACTION_EVENT_TYPES),
        times.event_date(),
        offer_code,
        *keys,
    )


def with_daily_metrics(tallies: DataFrame) -> DataFrame:
    success_rate = exact.rounded_rate("successes", "transactions")
    return tallies.withColumns(
        {"success_rate": success_rate, "revenue": exact.revenue()}
    )


def aggregate_daily(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute daily volume, success rate and revenue per offer, including the empty offer code."""
    daily_df = with_offer_name(
        with_daily_metrics(daily_tallies(events)), catalog, "offer_code"
    )
    return daily_df.select(
        "event_date", *OFFER_COLUMNS, *_COUNT_COLUMNS, "success_rate", "revenue"
    )


def build_profiles(
    daily_df: DataFrame,
    rules: OfferRules,
    periods: Periods,
    keys: Sequence[str] = OFFER_COLUMNS,
) -> DataFrame:
    """Aggregate daily metrics into whole-period totals and trends for each non-empty offer code.

    Totals cover all days. The ``normal_`` and change columns exclude incident days. Changes
    compare the mean of the first ``trend_days`` with that of the last, or the first half of a
    shorter history with the rest, and are not rounded.
    """
    is_normal_day = ~times.event_date_in(periods.incident_days)
    offer_window = Window.partitionBy(*keys)
    day_count = F.count_if(is_normal_day).over(offer_window)
    day_number = F.when(
        is_normal_day,
        F.count_if(is_normal_day).over(offer_window.orderBy("event_date")),
    )
    start_days = F.least(F.floor(day_count / 2), F.lit(rules.trend_days))
    end_days = F.least(day_count - start_days, F.lit(rules.trend_days))
    segments = {
        "start": day_number <= start_days,
        "end": day_number > day_count - end_days,
    }

    revenue = F.col("revenue")
    volume = F.col("transactions")
    flagged_df = daily_df.filter(F.col("offer_code") != "").withColumns(segments)
    totals_df = flagged_df.groupBy(*keys).agg(
        exact.round_money(exact.exact_sum(revenue)).alias("revenue"),
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        F.count("*").alias("active_days"),
        F.count_if(is_normal_day).alias("normal_days"),
        F.sum(F.when(is_normal_day, volume).otherwise(0)).alias("normal_transactions"),
        *[F.count_if(segment).alias(f"days_{segment}") for segment in segments],
        *[
            F.sum(F.when(F.col(segment), volume)).alias(f"volume_{segment}")
            for segment in segments
        ],
        *[
            exact.exact_sum(F.when(F.col(segment), revenue)).alias(f"revenue_{segment}")
            for segment in segments
        ],
    )
    normal_volume = F.col("normal_transactions")
    normal_days = F.col("normal_days")
    means = {
        segment: exact.safe_divide(f"revenue_{segment}", f"days_{segment}")
        for segment in segments
    }
    return totals_df.select(
        *keys,
        "revenue",
        *_COUNT_COLUMNS,
        "active_days",
        exact.rounded_rate("successes", "transactions").alias("success_rate"),
        is_reliable(volume, F.col("active_days"), rules).alias("reliable"),
        normal_days,
        normal_volume,
        is_reliable(normal_volume, normal_days, rules).alias("trend_reliable"),
        _relative_mean_change("volume").alias("volume_change"),
        _relative_mean_change("revenue").alias("revenue_change"),
        *[
            exact.round_half_even(mean, 1).alias(f"revenue_mean_{segment}")
            for segment, mean in means.items()
        ],
    )


def build_ranking(offer_profiles: DataFrame) -> DataFrame:
    """Select each offer's whole-period totals and reliability flag."""
    return offer_profiles.select(
        *OFFER_COLUMNS,
        "revenue",
        *_COUNT_COLUMNS,
        "active_days",
        "success_rate",
        "reliable",
    )


def compute_trend(offer_profiles: DataFrame, rules: OfferRules) -> DataFrame:
    """Classify the volume and revenue trends of offers with transactions outside incident days."""
    return offer_profiles.filter(F.col("normal_days") > 0).select(
        *OFFER_COLUMNS,
        F.col("normal_days").alias("active_days"),
        F.col("normal_transactions").alias("transactions"),
        F.col("trend_reliable").alias("reliable"),
        exact.to_percent("volume_change").alias("volume_change_pct"),
        _trend_direction("volume_change", rules).alias("volume_trend"),
        exact.to_percent("revenue_change").alias("revenue_change_pct"),
        _trend_direction("revenue_change", rules).alias("revenue_trend"),
        "revenue_mean_start",
        "revenue_mean_end",
    )


def select_indexed_offers(
    offer_profiles: DataFrame, keys: Sequence[str] = OFFER_COLUMNS
) -> DataFrame:
    """Return the four index metrics for offers whose totals and trend are both reliable."""
    return _index_metrics(
        offer_profiles.filter(F.col("reliable") & F.col("trend_reliable")), keys
    )


def performance_index(
    metrics: DataFrame, rules: OfferRules, by: Sequence[str] = ()
) -> DataFrame:
    """Score offers out of 100 using their weighted percentile ranks within each ``by`` group."""
    score = (
        rules.revenue_weight * F.col("revenue_rank")
        + rules.success_weight * F.col("success_rank")
        + rules.volume_weight * F.col("volume_rank")
        + rules.trend_weight * F.col("trend_rank")
    )
    ranked_df = ordering.percentile_ranks(metrics, INDEX_RANKS, by)
    return ranked_df.withColumn("performance_index", 100 * score)


def service_class_metrics(
    class_tallies: DataFrame, rules: OfferRules, periods: Periods
) -> DataFrame:
    """Compute index metrics for indexed offers in each service class with enough active days.

    ``class_tallies`` is the output of ``daily_tallies`` grouped by service class. It is also
    rolled up to daily totals per offer, so the events are read only once.
    """
    offer_keys = ["offer_code"]
    class_keys = ["service_class", "offer_code"]
    offer_daily_df = with_daily_metrics(
        indicators.roll_up(class_tallies, ["event_date", *offer_keys])
    )
    indexed_df = select_indexed_offers(
        build_profiles(offer_daily_df, rules, periods, offer_keys), offer_keys
    )
    class_daily_df = with_daily_metrics(
        class_tallies.join(indexed_df, offer_keys, "left_semi")
    )
    profiles_df = build_profiles(class_daily_df, rules, periods, class_keys)
    return _index_metrics(
        profiles_df.filter(F.col("normal_days") >= rules.min_days), class_keys
    )


def leaderboard(offer_ranking: DataFrame, criterion: str, size: int) -> DataFrame:
    """Return the top offers by ``criterion``. Only reliable offers are ranked by success rate."""
    if criterion == "success_rate":
        offer_ranking = offer_ranking.filter("reliable")
    top_df = ordering.top(
        offer_ranking, [F.desc(criterion), "offer_code"], size, "offer_rank"
    )
    score = F.col(criterion).cast("double").alias("score")
    return top_df.select(
        F.lit(criterion).alias("criterion"),
        "offer_rank",
        *OFFER_COLUMNS,
        score,
        "reliable",
    )


def leaderboards(offer_ranking: DataFrame) -> DataFrame:
    leaderboard_dfs = [
        leaderboard(offer_ranking, name, size)
        for name, size in LEADERBOARD_SIZES.items()
    ]
    return reduce(DataFrame.unionByName, leaderboard_dfs)


def reliability_flips(offer_ranking: DataFrame, rules: OfferRules) -> DataFrame:
    """Return offers that meet the old volume threshold but are now unreliable, with the reason."""
    volume = F.col("transactions")
    shortfall = (
        F.when(F.col("active_days") >= rules.min_days, "volume")
        .when(volume >= rules.min_transactions, "days")
        .otherwise("both")
    )
    downgraded_df = offer_ranking.filter(
        (volume >= rules.former_min_transactions) & ~F.col("reliable")
    )
    return downgraded_df.select(
        *OFFER_COLUMNS, volume, "active_days", shortfall.alias("shortfall")
    )


def trend_lists(offer_trend: DataFrame) -> DataFrame:
    """Rank offers with rising and falling revenue separately, by descending revenue change."""
    trending_df = offer_trend.filter(F.col("revenue_trend").isin(RISING, FALLING))
    order = [F.desc("revenue_change_pct"), "offer_code"]
    ranked_df = ordering.number_rows(
        trending_df, order, "list_rank", by=["revenue_trend"]
    )
    return ranked_df.select(
        "revenue_trend",
        "list_rank",
        *OFFER_COLUMNS,
        "transactions",
        "revenue_change_pct",
    )


def usability() -> list[Column]:
    """Return aggregate expressions that count offer profiles by reliability and index status."""
    has_trend = F.col("normal_days") > 0
    is_indexed = F.col("reliable") & F.col("trend_reliable")
    return [
        F.count("*").alias("offers"),
        F.count_if("reliable").alias("reliable_offers"),
        F.count_if(has_trend & ~F.col("trend_reliable")).alias("non_evaluable_offers"),
        F.count_if(is_indexed).alias("indexed_offers"),
        F.count_if(has_trend & ~is_indexed).alias("left_out_offers"),
    ]


def _index_metrics(offer_profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    metrics_df = offer_profiles.withColumn(
        "revenue_change_pct", exact.to_percent("revenue_change")
    )
    return metrics_df.select(*keys, *INDEX_METRICS)


def _relative_mean_change(metric: str) -> Column:
    """Return the relative change from the start to the end mean, cross-multiplied to stay exact."""
    start = exact.exact_product(f"{metric}_start", F.col("days_end"))
    end = exact.exact_product(f"{metric}_end", F.col("days_start"))
    return F.when(start == 0, 0).otherwise(exact.relative_change(end, start))


def _trend_direction(change_col: str, rules: OfferRules) -> Column:
    threshold = exact.decimal_literal(rules.trend_threshold)
    return (
        F.when(~F.col("trend_reliable"), NOT_EVALUABLE)
        .when(F.col(change_col) > threshold, RISING)
        .when(F.col(change_col) < -threshold, FALLING)
        .otherwise(STABLE)
    )
