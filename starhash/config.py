"""Business thresholds, evaluation periods and model hyperparameters. All times are UTC."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields, replace
from pathlib import Path


@dataclass(frozen=True)
class OfferRules:
    """Eligibility criteria, performance thresholds and score weights for assessing offers."""

    min_transactions: int = 1000
    min_days: int = 10
    former_min_transactions: int = 100
    trend_days: int = 5
    trend_threshold: float = 0.10
    critical_success_rate: float = 0.50
    watch_success_rate: float = 0.70
    growth_pct: float = 20.0
    decline_pct: float = -30.0
    clear_cause_share: float = 0.60
    revenue_weight: float = 0.35
    success_weight: float = 0.30
    volume_weight: float = 0.20
    trend_weight: float = 0.15


@dataclass(frozen=True)
class ClientRules:
    """Failure counts that classify a client as retrying (per slot) or blocked (overall)."""

    retry_failures: int = 2
    blocked_failures: int = 3


@dataclass(frozen=True)
class AlertRules:
    """Thresholds for alerting when a half-hour slot deviates from its forecast.

    A forecast is made at ``slot`` for ``target_slot``. ``describe_at`` selects which of the two
    supplies the failure and client details attached to the alert.
    """

    revenue_gap_pct: float | None = 27.7
    failure_rate_gap: float = 0.15
    min_forecast: float = 1.0
    describe_at: str = "slot"

    def __post_init__(self) -> None:
        if self.describe_at not in ("slot", "target_slot"):
            raise ValueError("describe_at must be 'slot' or 'target_slot'")

    def require_threshold(self) -> float:
        """Return the revenue threshold in percent, or raise ``ValueError`` if it is not set."""
        if self.revenue_gap_pct is None:
            raise ValueError(
                "No alert threshold: choose alerts.revenue_gap_pct from the percentiles "
                "that alert_threshold_calibration reports."
            )
        return self.revenue_gap_pct


@dataclass(frozen=True)
class Periods:
    """Training and test periods for model evaluation.

    ``incidents`` are inclusive (start, end) ranges excluded from all models. Offer trends ignore
    ``incident_days``. ``as_of`` is the timestamp of the published summaries. ``purge`` drops
    calibration rows whose target falls in another period. ``fill_gaps`` zero-fills slots with no
    events, so that lags are time-based rather than row-based.
    """

    calibration_end: str = "2026-07-25 23:59:59"
    incidents: tuple[tuple[str, str], ...] = (
        ("2026-07-08 12:00:00", "2026-07-09 11:30:00"),
    )
    incident_days: tuple[str, ...] = ("2026-07-08", "2026-07-09")
    as_of: str = "2026-07-09 11:50:00"
    purge: bool = False
    fill_gaps: bool = False


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters and backtest settings.

    ``reuse_from`` is the output directory of an earlier run. When set, forecasts and explanations
    use the forests saved there instead of training new ones.
    """

    reuse_from: str | None = None
    seed: int = 42
    forest_trees: int = 200
    forest_depth: int = 6
    min_leaf_rows: int = 5
    offer_forest_trees: int = 40
    boosting_rounds: int = 200
    boosting_depth: int = 2
    boosting_step: float = 0.05
    isolation_trees: int = 100
    isolation_sample: int = 256
    anomaly_share: float = 0.15
    backtest_folds: int = 5
    training_share: float = 0.8
    drop_share: float = 0.20


@dataclass(frozen=True)
class Settings:
    """All configuration for a run, except the hash key."""

    offers: OfferRules = OfferRules()
    clients: ClientRules = ClientRules()
    alerts: AlertRules = AlertRules()
    periods: Periods = Periods()
    models: ModelSettings = ModelSettings()

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load overrides from a TOML file with one section per settings group."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        defaults = {group.name: group.default for group in fields(cls)}
        try:
            return cls(
                **{
                    name: replace(defaults[name], **values)
                    for name, values in overrides.items()
                }
            )
        except (KeyError, TypeError) as error:
            raise ValueError(f"Unknown setting in {path}: {error}") from error
