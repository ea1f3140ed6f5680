"""Configuration for the propensity flow. Day ranges are inclusive throughout the library."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

CUSTOMER_KEY = "cust_no"
DAYS_PER_YEAR = 365

# Sentinel for "before the observed history" in elapsed-time features, in either days or years.
LONG_AGO = 99


@dataclass(frozen=True)
class EventLog:
    """Table name and column mapping for an event log.

    Without an ``amount`` column every event counts in the lag buckets. ``codes`` maps each
    feature name to a numeric column; the feature is that column's rounded mean.
    """

    table: str
    key: str = CUSTOMER_KEY
    day: str = "txn_dt"
    amount: str | None = None
    codes: Mapping[str, str] = field(default_factory=dict)


TRUST_LOG = EventLog(
    "trust_txns",
    amount="wm_txn_amt",
    codes={"risk_code": "cust_risk_code", "invest_type": "invest_type_code"},
)
WEB_LOG = EventLog("web_visits", day="visit_dt")

# Credit cards, foreign exchange, loans and trusts (wealth management).
PRODUCT_LOGS = {
    "cc": EventLog("card_approvals"),
    "fx": EventLog("fx_trades", amount="fx_txn_amt"),
    "ln": EventLog("loan_applications", amount="ln_amt"),
    "wm": TRUST_LOG,
}
PRODUCTS = tuple(PRODUCT_LOGS)
CHANNEL_LOGS = {**PRODUCT_LOGS, "web": WEB_LOG}


@dataclass(frozen=True)
class Windows:
    """Lengths of the time windows around a cutoff. The lookback ends on the cutoff day."""

    lookback_days: int = 90
    bucket_days: int = 30
    horizon_days: int = 30

    def __post_init__(self) -> None:
        if min(self.lookback_days, self.bucket_days, self.horizon_days) < 1:
            raise ValueError(f"every period must last at least one day: {self}")

    @property
    def count_column(self) -> str:
        return f"n_{self.lookback_days}d"

    @property
    def active_column(self) -> str:
        return f"active_{self.lookback_days}d"

    @property
    def lag_buckets(self) -> dict[str, tuple[int, int]]:
        """Map each lookback bucket's column name to its minimum and maximum lag in days."""
        lag_ranges = [
            (min_lag, min(min_lag + self.bucket_days, self.lookback_days) - 1)
            for min_lag in range(0, self.lookback_days, self.bucket_days)
        ]
        return {
            f"n_{min_lag}_{max_lag}": (min_lag, max_lag)
            for min_lag, max_lag in lag_ranges
        }

    def lookback(self, cutoff: int) -> tuple[int, int]:
        """Return the first and last day of the feature window for a cutoff."""
        return cutoff - self.lookback_days + 1, cutoff

    def horizon(self, cutoff: int) -> tuple[int, int]:
        """Return the first and last day of the label window for a cutoff."""
        return cutoff + 1, cutoff + self.horizon_days


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the boosted-tree classifier.

    Rows and features are resampled for each tree. A leaf's weight is its weighted sum of
    p(1 - p), the penalties shrink leaf values, and features are discretized into ``max_bins`` bins.
    By default, successive trees share passes over the data. ``level_by_level`` trains them
    sequentially, which gives a slightly closer fit but takes ``max_depth + 1`` times the passes.
    """

    n_trees: int = 50
    max_depth: int = 3
    learning_rate: float = 0.05
    min_leaf_weight: int = 3
    row_share: float = 0.7
    feature_share: float = 0.4
    positive_weight: int = 3
    l1_penalty: int = 1
    l2_penalty: int = 4
    max_bins: int = 32
    seed: int = 8765
    level_by_level: bool = False

    def __post_init__(self) -> None:
        bounds = {
            "n_trees": (1, math.inf),
            "max_depth": (1, 12),
            "row_share": (0, 1),
            "feature_share": (0, 1),
            "max_bins": (2, 255),
        }
        for name, value in asdict(self).items():
            min_value, max_value = bounds.get(name, (0, math.inf))
            if not min_value <= value <= max_value:
                raise ValueError(
                    f"{name} must be from {min_value} to {max_value}, not {value}"
                )


@dataclass(frozen=True)
class FlowConfig:
    """Product, cutoff and model configuration for the flow.

    Tenure is measured at ``tenure_day`` and prior product use at ``observation_start``,
    regardless of a table's cutoff. With ``text_keys``, customer IDs in CSV files
    and streams are read as opaque strings instead of integers.
    """

    product: str = "wm"
    observation_start: int = 9448
    tenure_day: int = 9537
    training_cutoff: int = 9537
    scoring_cutoff: int = 9568
    threshold: float = 0.5
    text_keys: bool = False
    windows: Windows = Windows()
    boosting: BoostingSettings = BoostingSettings()

    def __post_init__(self) -> None:
        if self.product not in PRODUCT_LOGS:
            raise ValueError(
                f"unknown product {self.product!r}; choose from {PRODUCTS}"
            )

    @property
    def log(self) -> EventLog:
        return PRODUCT_LOGS[self.product]

    @property
    def cutoffs(self) -> tuple[int, int]:
        return self.training_cutoff, self.scoring_cutoff

    def parameters(self, *names: str) -> dict[str, object]:
        """Return the named flow or window parameters, to be stored as output metadata."""
        all_params = asdict(self) | asdict(self.windows)
        return {name: all_params[name] for name in names}


DEFAULTS = FlowConfig()
