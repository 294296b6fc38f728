"""Join helpers for small derived sides (search terms, monthly winners)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size, as JSON text, that a derived side may have to be broadcast to every task.
BROADCAST_BYTES = 64 << 20


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialise a derived side once and broadcast it only if its size is proven small.

    The side is written to the checkpoint folder (so branches that reuse it do
    not recompute it from the facts) and measured; within ``max_bytes`` it carries
    a broadcast hint, beyond that it is joined with a shuffle.
    """
    pinned = df.checkpoint()
    size = pinned.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(pinned) if (size or 0) <= max_bytes else pinned
