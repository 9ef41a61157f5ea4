"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the (small, dimension)
    side.  Beyond the bound the frame is returned unmarked and the planner
    chooses a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
