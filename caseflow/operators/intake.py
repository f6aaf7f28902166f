"""Intake: each feed parsed once into a typed, columnar intake table.

The streaming jobs parse every message exactly once, in an intake query that appends one
row per consumed record to a Parquet table partitioned by ``status``: ``accepted``,
``rejected`` (the quarantine) and, for case reports, ``history_rejected`` (accepted reports
whose nested history could not be used). Result queries
then stream from that table, reading only the typed columns they need, instead of each
re-parsing the JSON payloads.

* Region intake: the report fields, a province flag, the province's validated history as
  an array of entries, and the reasons for a rejected record or an unusable history. The payload is
  kept only for rejected records, and the history text only when it could not be used.
* Supply intake: the whole envelope (so the table doubles as the audit log) with the parsed
  name, kind and count, and the reason for a rejected record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions import parsing
from caseflow.functions.json_values import int_field_value
from caseflow.schemas import ENVELOPE_COLUMNS, HISTORY_JSON_SCHEMA, REPORT_INT_FIELDS

ACCEPTED = "accepted"
STATUS = "status"

# Intake status, also the table's partition folders: accepted records; rejected records
# (the quarantine); accepted province reports whose history could not be used.
ACCEPTED_STATUS = "accepted"
REJECTED_STATUS = "rejected"
HISTORY_REJECTED_STATUS = "history_rejected"

# Validated history entries, fields as parsed text; converted when exploded.
HISTORY_ENTRY_TYPE = HISTORY_JSON_SCHEMA.elementType

REGION_INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("provinceName", T.StringType()),
        T.StructField("provinceShortName", T.StringType()),
        T.StructField("cityName", T.StringType()),
        T.StructField("is_province", T.BooleanType()),
    ]
    + [T.StructField(f, T.IntegerType()) for f in REPORT_INT_FIELDS]
    + [
        T.StructField("statisticsData", T.StringType()),
        T.StructField("history", T.ArrayType(HISTORY_ENTRY_TYPE)),
        T.StructField("history_reason", T.StringType()),
        T.StructField(ACCEPTED, T.BooleanType()),
        T.StructField(STATUS, T.StringType()),
    ]
)

SUPPLY_INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField(ACCEPTED, T.BooleanType()),
        T.StructField(STATUS, T.StringType()),
    ]
)


def _strict(classified: DataFrame, feed: str, strict: bool) -> DataFrame:
    return parsing.fail_on_reject(classified, feed) if strict else classified


def region_intake(envelope: DataFrame, strict: bool = False, histories: bool = True) -> DataFrame:
    """One typed intake row per region record (schema ``REGION_INTAKE_SCHEMA``).

    Without ``histories``, which only the national trend needs, they are neither parsed nor
    stored, and no report is listed for a bad one.
    """
    classified = _strict(parsing.classify_region(envelope), "region", strict)
    accepted = F.col(parsing.REASON).isNull()
    reports = classified.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        parsing.REASON,
        F.when(~accepted, F.col("value")).alias("value"),
        "datetime",
        "provinceName",
        "provinceShortName",
        "cityName",
        (accepted & F.col("statisticsData").isNotNull()).alias("is_province"),
        *[F.when(accepted, int_field_value(F.col(f))).alias(f) for f in REPORT_INT_FIELDS],
        F.when(accepted, F.col("statisticsData")).alias("statisticsData"),
        accepted.alias(ACCEPTED),
    )
    if histories:
        with_history = parsing.classify_history(reports)
        history = parsing.usable_history(with_history)
    else:
        with_history = reports.withColumn("history_reason", F.lit(None).cast("string"))
        history = F.lit(None)
    status = (
        F.when(~F.col(ACCEPTED), F.lit(REJECTED_STATUS))
        .when(F.col("history_reason").isNotNull(), F.lit(HISTORY_REJECTED_STATUS))
        .otherwise(F.lit(ACCEPTED_STATUS))
    )
    return with_history.select(
        *[f.name for f in REGION_INTAKE_SCHEMA.fields if f.name not in ("statisticsData", "history",
                                                                         "history_reason", ACCEPTED, STATUS)],
        F.when(F.col("history_reason").isNotNull(), F.col("statisticsData")).alias("statisticsData"),
        history.cast(T.ArrayType(HISTORY_ENTRY_TYPE)).alias("history"),
        "history_reason",
        ACCEPTED,
        status.alias(STATUS),
    )


def supply_intake(envelope: DataFrame, strict: bool = False) -> DataFrame:
    """One intake row per supply record (schema ``SUPPLY_INTAKE_SCHEMA``)."""
    classified = _strict(parsing.classify_supply(envelope), "supply", strict)
    accepted = F.col(parsing.REASON).isNull()
    return classified.select(
        *ENVELOPE_COLUMNS,
        "name",
        "kind",
        F.when(accepted, F.col("count").cast("int")).alias("count"),
        parsing.REASON,
        accepted.alias(ACCEPTED),
        F.when(accepted, F.lit(ACCEPTED_STATUS)).otherwise(F.lit(REJECTED_STATUS)).alias(STATUS),
    )


# ---- views over intake tables ---------------------------------------------------------


def intake_provinces(intake: DataFrame) -> DataFrame:
    return intake.where(F.col(ACCEPTED) & F.col("is_province"))


def intake_cities(intake: DataFrame) -> DataFrame:
    return intake.where(F.col(ACCEPTED) & ~F.col("is_province"))


def intake_rejects(intake: DataFrame) -> DataFrame:
    """Quarantined records: topic, partition, offset, value unchanged, reason."""
    return intake.where(F.col(STATUS) == REJECTED_STATUS).select(
        "topic", "partition", "offset", "value", parsing.REASON
    )


def intake_history_rejects(intake: DataFrame) -> DataFrame:
    """Province reports whose history could not be used: partition, offset, statisticsData, reason."""
    return intake.where(F.col(STATUS) == HISTORY_REJECTED_STATUS).select(
        "partition", "offset", "statisticsData", F.col("history_reason").alias(parsing.REASON)
    )


def intake_audit(intake: DataFrame) -> DataFrame:
    """Every consumed supply record, envelope unchanged."""
    return intake.select(*ENVELOPE_COLUMNS)

