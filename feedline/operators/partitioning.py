"""Task parallelism of streams.

Inputs keep the partitions that their source gives them, at any size. A
caller who knows that a topic delivers too few of them asks for more here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_stream(stream: DataFrame, partitions: int | None) -> DataFrame:
    """Round-robin each micro-batch over ``partitions`` tasks (``None`` keeps the source's split)."""
    return stream if not partitions else stream.repartition(partitions)
