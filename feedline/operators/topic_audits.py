"""Audits of a topic's messages: delivery order, gaps, copies and headers.

Messages carry ``topic, partition, offset, timestamp, key, value``. A single
topic partition may hold a large share of all messages, so no audit funnels
one topic partition into one task: order-dependent audits first cut each
partition into fixed-width offset buckets, work inside buckets in parallel,
and carry what crosses a bucket boundary through a small per-bucket summary
(one row per bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedline import layouts as L
from feedline.functions import text as X
from feedline.operators import records as P

# Offsets per bucket for order-dependent audits: large enough that bucket
# summaries stay small, small enough that one bucket sorts comfortably in a task.
DEFAULT_BUCKET_WIDTH = 1 << 20

_PART = ["topic", "partition"]


def _bucket(width: int) -> Column:
    """The offset bucket, by integer division (exact for every 64-bit offset)."""
    return F.expr(f"offset div {int(width)}")


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, time range and NULL payloads."""
    return messages.groupBy(*_PART).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once: value, copies and the earliest timestamp."""
    return (
        messages.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp"))
        .filter(F.col("copies") > 1)
    )


def header_messages(messages: DataFrame, first_field: str = "dispositif", separator: str = ";") -> DataFrame:
    """Messages whose decoded payload is a header line rather than a record.

    The decoded text, with quotes removed and a leading byte-order mark
    dropped, must start with ``first_field`` as its first field, compared
    without regard to case.
    """
    place = ["topic", "partition", "offset", "value"]
    decoded = P.decode_payloads(messages, L.APPROVALS, place)
    text = X.strip_quotes(P.LINE)
    no_bom = F.regexp_replace(text, "\\A\ufeff", "")
    first = F.substring_index(no_bom, separator, 1)
    return decoded.filter(F.lower(first) == first_field.lower()).select(*place)


def with_clock(messages: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Messages with ``clock``: the greatest timestamp in their partition up to and including their offset.

    The running maximum is computed inside offset buckets and combined with the
    maximum of all earlier buckets.
    """
    m = messages.withColumn("_bucket", _bucket(bucket_width))
    per_bucket = m.groupBy(*_PART, "_bucket").agg(F.max("timestamp").alias("_bucket_max"))
    earlier = Window.partitionBy(*_PART).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*_PART, "_bucket", F.max("_bucket_max").over(earlier).alias("_prior_max"))
    so_far = Window.partitionBy(*_PART, "_bucket").orderBy("offset")
    inside = m.withColumn("_inside_max", F.max("timestamp").over(so_far))
    clock = F.greatest("_inside_max", "_prior_max").alias("clock")
    return inside.join(prior, [*_PART, "_bucket"], "left").select(*messages.columns, clock)


def late_messages(messages: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Messages whose timestamp is earlier than that of some lower offset in their partition.

    ``behind_seconds`` is how far the timestamp lies behind the greatest one before it.
    """
    m = with_clock(messages.select(*_PART, "offset", "timestamp"), bucket_width)
    behind = (F.unix_micros("clock") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return m.where("timestamp < clock").select(
        *_PART, "offset", "timestamp", behind.cast("double").alias("behind_seconds")
    )


def offset_gaps(messages: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each partition's offset range.

    The next present offset is found inside the bucket; the last offset of a
    bucket looks up the first offset of the next non-empty bucket.
    """
    m = messages.select(*_PART, "offset").withColumn("_bucket", _bucket(bucket_width))
    per_bucket = m.groupBy(*_PART, "_bucket").agg(F.min("offset").alias("_first"))
    following = Window.partitionBy(*_PART).orderBy("_bucket")
    nexts = per_bucket.select(*_PART, "_bucket", F.lead("_first").over(following).alias("_next_bucket_first"))
    within = Window.partitionBy(*_PART, "_bucket").orderBy("offset")
    inside = m.withColumn("_next", F.lead("offset").over(within))
    joined = inside.join(nexts, [*_PART, "_bucket"], "left")
    nxt = F.coalesce(F.col("_next"), F.col("_next_bucket_first"))
    return joined.filter(nxt - F.col("offset") > 1).select(
        *_PART,
        (F.col("offset") + 1).alias("gap_start"),
        (nxt - 1).alias("gap_end"),
        (nxt - F.col("offset") - 1).alias("missing"),
    )
