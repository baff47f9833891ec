"""Constants of the control-chart rules, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ChartRules:
    """Parameters shared by the baseline job, batch detection and the stream.

    The defaults are the plant's published rules: a 72-hour baseline window,
    three-sigma limits, X-bar subgroups of five readings, a sigma floor of
    1e-6 for flat data, limits rounded to four decimals and a five-second
    allowance for out-of-order readings.
    """

    lookback_hours: int = 72
    sigma_multiplier: float = 3.0
    subgroup_size: int = 5
    sigma_floor: float = 1e-6
    limit_decimals: int = 4
    # The mean is summed as an exact decimal with this many fraction digits,
    # so it does not depend on the order in which partitions are merged.
    mean_scale: int = 15
    watermark_seconds: int = 5
    time_pattern: str = "yyyy-MM-dd HH:mm:ss"
    date_pattern: str = "yyyy-MM-dd"
    # Rows per block when the five-reading moving mean is computed. A block
    # is one window task, so this bounds the work of any single task no
    # matter how many readings one product has in a day.
    block_rows: int = 200_000


DEFAULT_RULES = ChartRules()

# Alert verdicts emitted by the two charts.
NORMAL = "Normal"
PROVISIONAL = "Provisional"
CONFIRMED = "Confirmed"

# Largest number of rows a lookup table may have before a join stops
# broadcasting it and shuffles both sides instead. A baseline row is about
# 100 bytes, so the bound keeps a broadcast near 25 MB: forty years of daily
# limits for forty products fit under it.
BROADCAST_MAX_ROWS = 250_000
