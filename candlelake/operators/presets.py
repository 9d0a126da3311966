"""Analysis presets written as user functions on one series' pandas frame.

These are the functions a user would hand to :func:`candlelake.operators.analytics.
apply_per_series`. The native feature preset in ``analytics.feature_preset`` computes the same
columns with Spark expressions; the two must agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

FEATURE_SCHEMA = (
    "ticker string, interval string, ts timestamp_ntz, open double, high double, low double, "
    "close double, volume double, sma_20 double, rsi_14 double, volatility double, "
    "price_change double"
)


def feature_engineering(df: pd.DataFrame) -> pd.DataFrame:
    """Add the bar range and the percent change from the previous bar of the slice."""
    out = df.copy()
    out["volatility"] = out["high"] - out["low"]
    previous = out["close"].shift(1)
    usable = previous.notna() & (previous != 0)
    change = (out["close"] / previous.where(usable) - 1.0) * 100.0
    out["price_change"] = change.where(usable, np.nan)
    return out
