"""Consumer positions: the ledger lookup, resuming from it, batch ranges and commits.

The position ledger holds, per (topic, partition, groupid), the next offset the group
should read. Offsets are 64-bit throughout. Topic and group names compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def offset_lookup(ledger: DataFrame, group: str, topic: str) -> DataFrame:
    """Stored positions of one group for one topic: partition, offset (as stored)."""
    return ledger.where((F.col("groupid") == F.lit(group)) & (F.col("topic") == F.lit(topic))).select(
        "partition", "offset"
    )


def resume_from_offsets(feed: DataFrame, ledger: DataFrame, group: str, topic: str) -> DataFrame:
    """Records a restarted consumer reads: offset >= the stored position of its partition.

    A partition with no stored row is read from its beginning; ledger rows for partitions
    the feed lacks add nothing. Spark chooses the join by the ledger's size.
    """
    stored = offset_lookup(ledger, group, topic).select(
        F.col("partition").alias("_partition"), F.col("offset").alias("_stored")
    )
    joined = feed.join(
        stored,
        (feed["partition"] == stored["_partition"]) & (feed["topic"] == F.lit(topic)),
        "left",
    )
    kept = joined.where(F.col("_stored").isNull() | (F.col("offset") >= F.col("_stored")))
    return kept.select(*feed.columns)


def subscription_starts(feed: DataFrame, ledger: DataFrame, group: str, topic: str) -> DataFrame:
    """Where ``group`` starts on every partition of ``topic``: ``partition``, ``start_offset``.

    ``feed`` is what the topic holds; its partitions are those with a record. A stored position
    is taken as it is, and a stored null means 0. A partition without a stored row starts at
    its latest position, one past its largest offset.
    """
    ends = feed.where(F.col("topic") == F.lit(topic)).groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
    stored = offset_lookup(ledger, group, topic).select("partition", F.coalesce("offset", F.lit(0)).alias("_stored"))
    return ends.join(stored, "partition", "left").select("partition", F.coalesce("_stored", "_end").alias("start_offset"))


def records_from(feed: DataFrame, starts: DataFrame) -> DataFrame:
    """The records of ``feed``, a stream or a table, at or after the start of their partition.

    Partitions without a start, which appeared after the starts were taken, are read whole.
    """
    begin = starts.select(F.col("partition").alias("_partition"), "start_offset")
    joined = feed.join(begin, F.col("partition") == F.col("_partition"), "left")
    return joined.where("start_offset is null or offset >= start_offset").select(*feed.columns)


def offset_ranges(batch: DataFrame) -> DataFrame:
    """Per (topic, partition) of a batch: from_offset (smallest) and until_offset (largest + 1)."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + F.lit(1)).alias("until_offset")
    )


def next_positions(ranges: DataFrame, group: str) -> DataFrame:
    """Ledger rows recording each range's exclusive end as the group's next offset."""
    return ranges.select(
        "topic", "partition", F.lit(group).alias("groupid"), F.col("until_offset").alias("offset")
    )


def offset_commit(ledger: DataFrame, ranges: DataFrame, group: str) -> DataFrame:
    """The ledger after storing each consumed partition's next offset for ``group``.

    Each (topic, partition, group) row is replaced or added; every other row is unchanged.
    """
    fresh = next_positions(ranges, group)
    kept = ledger.join(fresh.select("topic", "partition", "groupid"), ["topic", "partition", "groupid"], "left_anti")
    return kept.select("topic", "partition", "groupid", "offset").unionByName(fresh)


def nonempty_batch_guard(batch: DataFrame) -> DataFrame:
    """One row: records (all of them, bad payloads included) and nonempty = records > 0."""
    counted = batch.agg(F.count(F.lit(1)).alias("records"))
    return counted.select("records", (F.col("records") > 0).alias("nonempty"))
