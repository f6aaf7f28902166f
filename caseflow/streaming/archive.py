"""A daily archive of a feed's messages, from which the jobs can be replayed.

Messages are filed by topic and by the UTC day of their timestamp, envelope unchanged. Each batch of the
stream adds small files, which are merged as in every keyed table; a message is known by its topic,
partition and offset, so neither a restart nor a second run over the feed doubles it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.dates import utc_day
from caseflow.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from caseflow.sinks.keyed_table import KeyedTable
from caseflow.streaming.runner import AVAILABLE_NOW, query_id, with_trigger

MESSAGE_KEYS = ["topic", "partition", "offset"]
ARCHIVE_DDL = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, day date"
TASK_BYTES = 64 * 1024 * 1024
ROW_BYTES = 100  # what a message takes in memory besides its key and value, roughly


def feed_archive(path: str, files: int = 4) -> KeyedTable:
    """The archive of one feed at ``path``; a topic's day has at most ``files`` files in each of its parts, unless they get too large."""
    return KeyedTable(path, MESSAGE_KEYS, ARCHIVE_DDL, files, filed_by=["topic", "day"])


def unique_messages(batch: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Each message of ``batch`` once, dealt over so many tasks that each sorts about ``task_bytes``.

    Spark sorts messages with their payloads to drop copies, and never splits such a task by itself. The
    batch is therefore measured first, which reads it one more time.
    """
    held = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in ("key", "value")), F.lit(ROW_BYTES).cast("bigint"))
    total = batch.agg(F.sum(held)).first()[0] or 0
    return batch.repartition(total // task_bytes + 1, *MESSAGE_KEYS).dropDuplicates(MESSAGE_KEYS)


def start_archiving(source: DataFrame, archive: KeyedTable, checkpoint: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Add every message of the envelope stream ``source`` to ``archive``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        messages = unique_messages(batch).withColumn("day", utc_day("timestamp"))
        archive.upsert(messages, batch_id, stream_tag=query_id(batch.sparkSession, checkpoint))

    return with_trigger(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


def archived_feed(spark: SparkSession, archive: KeyedTable) -> DataFrame:
    """All archived messages as a feed table."""
    return archive.read(spark).select(*ENVELOPE_COLUMNS)


def replayed_feed(spark: SparkSession, archive: KeyedTable) -> DataFrame:
    """The archive as a stream, for a job with a new checkpoint.

    All parts are merged first, so that the stream meets every message once. It ends with what is
    archived now.
    """
    archive.merge_all(spark)
    folder, = archive.folders(spark)
    return spark.readStream.schema(ENVELOPE_SCHEMA).parquet(folder).select(*ENVELOPE_COLUMNS)


def archive_contents(messages: DataFrame) -> DataFrame:
    """Per topic, day and partition: the number of ``messages``, their first and last offset and their bytes."""
    return messages.groupBy("topic", utc_day("timestamp").alias("day"), "partition").agg(
        F.count("*").alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("value_bytes"),
    )
