"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup side that may be broadcast: 8 bytes per key at most a few
# hundred MB per executor.  Beyond it the join shuffles on its key and adaptive
# execution splits skewed partitions.
DEFAULT_BROADCAST_ROWS = 20_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound_rows: DataFrame | None = None
) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows, else leave it to a shuffle join.

    The count runs one small job.  ``bound_rows`` may name a cheaper frame
    with at least as many rows as ``df`` (for example the raw table ``df`` is
    projected and deduplicated from), whose count is then used instead.
    """
    n = (bound_rows if bound_rows is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df
