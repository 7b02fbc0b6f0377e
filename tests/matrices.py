"""Dense pandas return matrices for computing expected test results by brute force."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def returns_by_date(history_df: DataFrame) -> pd.DataFrame:
    """Pivot returns to one row per date and one column per (se, symbol), with NaN where missing."""
    quotes = history_df.toArrow().to_pandas().sort_values("load_date")
    latest_quotes = quotes.drop_duplicates(["se", "symbol", "eod_date"], keep="last")
    closes = latest_quotes.pivot(
        index="eod_date", columns=["se", "symbol"], values="close"
    ).astype(float)
    closes = closes.where(closes > 0).sort_index().sort_index(axis=1)
    return closes / closes.ffill().shift() - 1


def clipped_vectors(history_df: DataFrame) -> pd.DataFrame:
    """Build vectors for listings with at least 60 returns, clipped to +/-20% and zero-filled."""
    returns = returns_by_date(history_df)
    return returns.loc[:, returns.count() >= 60].clip(-0.2, 0.2).fillna(0)


def prices_from(returns: np.ndarray) -> np.ndarray:
    return 1000 * np.cumprod(1 + returns)
