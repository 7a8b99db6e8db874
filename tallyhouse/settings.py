"""Business settings for the summaries."""

from __future__ import annotations

from dataclasses import dataclass

DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class Settings:
    """Configurable business thresholds and rates.

    Attributes:
        dead_stock_days: stock with no movement for more than this many days is flagged as dead.
        holding_cost_rate: annual holding cost as a fraction of inventory value.
        default_capacity: site capacity in units, unless overridden by a capacity table.
        lookback_days: lookback window for the first incremental inventory extract.
        trend_days: length of each of the two periods that the movement trend compares.
        outbound_types: lower-case feed movement types that count as goods sold.
        abc_cutoffs: upper bounds on the cumulative share of inventory value for classes A and B.
    """

    dead_stock_days: int = 180
    holding_cost_rate: float = 0.20
    default_capacity: int = 100_000
    lookback_days: int = 7
    trend_days: int = 30
    outbound_types: tuple[str, ...] = ("out", "sale", "dispatch", "issued")
    abc_cutoffs: tuple[float, float] = (0.80, 0.95)


DEFAULTS = Settings()
