"""Payload decoding: the message value as UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def payload_text(value: Column) -> Column:
    """The binary message value as text, unchanged; null stays null, empty stays empty."""
    return value.cast("string")


def payload_decode(envelope: DataFrame) -> DataFrame:
    """One row per record: topic, partition, offset and the value decoded as text (``json``)."""
    return envelope.select("topic", "partition", "offset", payload_text(F.col("value")).alias("json"))
