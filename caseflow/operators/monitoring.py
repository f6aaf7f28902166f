"""Operational views: data quality of the feeds and consumer lag against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.offsets import offset_ranges


def reject_summary(rejects_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Rejected records per feed and reason: feed, reason, records, first and last offset."""
    parts = [
        rejects.select(F.lit(feed).alias("feed"), "reason", "offset")
        for feed, rejects in rejects_by_feed.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


def ledger_lag(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per stored position of a partition present in the feed: how far it trails the end.

    Columns: groupid, topic, partition, stored offset, end_offset (largest offset + 1) and
    lag = end_offset - stored (negative when the stored position is beyond the feed).
    """
    ends = offset_ranges(feed.select("topic", "partition", "offset")).select(
        "topic", "partition", F.col("until_offset").alias("end_offset")
    )
    joined = ledger.join(ends, ["topic", "partition"], "inner")
    return joined.select(
        "groupid", "topic", "partition", F.col("offset").alias("stored_offset"), "end_offset",
        (F.col("end_offset") - F.col("offset")).alias("lag"),
    )
