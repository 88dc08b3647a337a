"""Joining facts to a dimension with a size-checked broadcast.

A dimension is broadcast only when Catalyst's size estimate of it is below a bound; beyond
it the join is left to the planner, where a sort-merge join with adaptive skew-join
splitting handles a hot fact key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a dimension only below this estimated size.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a plan, or None when unknown."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def attach_dimension(facts: DataFrame, dim: DataFrame, keys: list[str], how: str = "left",
                     max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join ``dim`` (unique on ``keys``) to ``facts``, broadcasting it when provably small."""
    size = estimated_bytes(dim)
    if size is not None and size <= max_broadcast_bytes:
        dim = F.broadcast(dim)
    return facts.join(dim, keys, how)
