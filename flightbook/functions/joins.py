"""Join helpers.

Only dimensions whose size is checked are broadcast.  Everything else is left
to adaptive execution, which turns a sort-merge join into a broadcast at
runtime only when the measured shuffle output is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_dimension(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else return it unhinted.

    The row count is one cheap job over a dimension table (airports, route
    durations, zone tables); beyond the bound the join stays a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
