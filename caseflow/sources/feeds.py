"""Message feeds: Parquet envelope tables (batch or file stream) and Kafka topics.

A feed is read with the declared envelope schema, never an inferred one. On files, a
stream picks up every new Parquet file in the feed's folder exactly once; on Kafka, the
same envelope columns are selected from the connector's rows.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession

from caseflow import paths
from caseflow.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, LEDGER_DDL


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """``df`` dealt round-robin over ``partitions`` tasks, or as it is without a number.

    This shuffles every payload. It helps only small feeds stored as a single row group, which
    one task would otherwise parse alone.
    """
    return df.repartition(partitions) if partitions else df


def read_feed(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """A feed table (file or folder of Parquet envelopes) as a static DataFrame; see ``spread``."""
    return spread(spark.read.schema(ENVELOPE_SCHEMA).parquet(path), min_partitions)


def stream_feed(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A Parquet feed as a stream; ``path`` may be a folder or a single Parquet file.

    A file stream watches a folder, so a single file is read as its folder filtered to
    that file name. ``min_partitions`` spreads each micro-batch round-robin over that many
    tasks; use it only for feeds whose files are single row groups.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if paths.is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return spread(reader.option("pathGlobFilter", name).parquet(folder), min_partitions)
    return spread(reader.parquet(path), min_partitions)


def kafka_feed(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str | None = None,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A Kafka topic as a stream of envelopes.

    ``min_partitions`` splits large topic partitions over several tasks, which matters when
    one producer key sends a large share of the records to one partition. Without stored
    positions the stream starts at the latest offset.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets or "latest")
        .option("failOnDataLoss", "true")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*ENVELOPE_COLUMNS)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored position ledger: topic, partition, groupid, offset."""
    return spark.read.schema(LEDGER_DDL).parquet(path)


def starting_offsets_json(starts: DataFrame, topic: str) -> str:
    """Kafka's ``startingOffsets`` for ``starts`` (``partition``, ``start_offset``).

    There is one row per partition of the topic, as ``operators.offsets.subscription_starts``
    returns them. Kafka needs every partition named.
    """
    return json.dumps({topic: {str(row["partition"]): row["start_offset"] for row in starts.collect()}})
