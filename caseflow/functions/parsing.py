"""Parsing of region reports, their nested histories and supply movements.

Each parser classifies every envelope row: it keeps the parsed text fields and a ``reason``
column that is null for a valid record and names the first problem otherwise. Valid rows
become typed records; the others go to a reject table (or fail the job in strict mode).

The payload is parsed exactly once per row. ``from_json`` is wrapped in a one-element
``inline`` generator so that the optimizer cannot copy the parse into filters or into
several projections; all later expressions read the generator's output columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.decode import payload_text
from caseflow.functions.json_values import (
    first_failure,
    int_field_ok,
    int_field_value,
    int_fields_ok,
    required_int_ok,
)
from caseflow.schemas import (
    JSON_OPTIONS,
    HISTORY_INT_FIELDS,
    HISTORY_JSON_SCHEMA,
    KINDS,
    MOVEMENT_JSON_SCHEMA,
    REPORT_INT_FIELDS,
    REPORT_JSON_SCHEMA,
    REPORT_TEXT_FIELDS,
)

REASON = "reason"
# Where a record stands in its feed.
POSITION = ("partition", "offset")


def _parse_once(df: DataFrame, text: Column, schema: T.StructType | T.ArrayType, name: str) -> DataFrame:
    """Append the JSON value ``text`` as column ``name``, parsed once per row; null if it isn't one.

    The parser stops at the end of a value and would accept any text after it. So the text
    becomes the first of two array elements, and the second must follow it directly: a value whose
    first field holds a checksum of the text, which the text itself cannot foresee.
    """
    nested = isinstance(schema, T.ArrayType)
    first_field = (schema.elementType if nested else schema).names[0]
    checksum = F.xxhash64(text).cast("string")
    opening, closing = ('[{"', '"}]]') if nested else ('{"', '"}]')
    pair = F.concat(F.lit("["), text, F.lit(f',{opening}{first_field}":"'), checksum, F.lit(closing))
    parsed = F.from_json(pair, T.ArrayType(schema), JSON_OPTIONS)
    elements = df.select("*", F.inline(F.array(F.struct(parsed.alias("_pair"), checksum.alias("_checksum")))))
    last = F.get("_pair", F.lit(1))
    whole = (F.size("_pair") == 2) & ((F.get(last, F.lit(0)) if nested else last)[first_field] == F.col("_checksum"))
    return elements.withColumn(name, F.when(whole, F.get("_pair", F.lit(0)))).drop("_pair", "_checksum")


def _envelope_problem(value: Column, parsed: Column) -> Column:
    """Why a payload is not a JSON object, or null when it is one."""
    return (
        F.when(value.isNull(), F.lit("null value"))
        .when(~F.is_valid_utf8(value), F.lit("value is not UTF-8"))
        .when(F.length(value) == 0, F.lit("empty value"))
        .when(parsed.isNull(), F.lit("not a JSON object"))
    )


def fail_on_reject(df: DataFrame, feed: str) -> DataFrame:
    """Keep rows without a reason; raise an error at the first row that has one."""
    message = F.concat(
        F.lit(f"invalid {feed} record at "),
        F.coalesce(F.col("topic"), F.lit("?")),
        F.lit("/"),
        F.col("partition").cast("string"),
        F.lit("/"),
        F.col("offset").cast("string"),
        F.lit(": "),
        F.col(REASON),
    )
    return df.where(F.when(F.col(REASON).isNull(), F.lit(True)).otherwise(F.raise_error(message)))


# ----------------------------------------------------------------------------------------
# Region reports
# ----------------------------------------------------------------------------------------


def classify_region(envelope: DataFrame) -> DataFrame:
    """Envelope columns, the report's text fields and ``reason`` (null for a valid report).

    A report is valid when its value is UTF-8 text holding a JSON object and each count and
    id field is absent, JSON null, "" or a decimal 32-bit integer (a JSON number or a quoted
    one). Field names match exactly.
    """
    value = F.col("value")
    df = _parse_once(envelope, payload_text(value), REPORT_JSON_SCHEMA, "_report")
    report = F.col("_report")
    reason = F.coalesce(
        _envelope_problem(value, report),
        first_failure([(int_field_ok(report[f]), f"invalid {f}") for f in REPORT_INT_FIELDS]),
    )
    fields = [report[f].alias(f) for f in REPORT_TEXT_FIELDS + REPORT_INT_FIELDS]
    return df.select(*envelope.columns, *fields, reason.alias(REASON))


def region_reports(classified: DataFrame, strict: bool = False, keep: Sequence[str] = POSITION) -> DataFrame:
    """Typed valid reports: ``keep`` columns, six text fields, seven int fields (0 if absent)."""
    df = fail_on_reject(classified, "region") if strict else classified.where(F.col(REASON).isNull())
    ints = [int_field_value(F.col(f)).alias(f) for f in REPORT_INT_FIELDS]
    return df.select(*keep, *REPORT_TEXT_FIELDS, *ints)


def region_rejects(classified: DataFrame) -> DataFrame:
    """Rejected region records: topic, partition, offset, value unchanged, reason."""
    return classified.where(F.col(REASON).isNotNull()).select(
        "topic", "partition", "offset", "value", REASON
    )


def parse_region_report(envelope: DataFrame, strict: bool = False, keep: Sequence[str] = POSITION) -> DataFrame:
    """Valid region reports parsed into the thirteen typed report fields."""
    return region_reports(classify_region(envelope), strict, keep)


# ----------------------------------------------------------------------------------------
# Nested histories
# ----------------------------------------------------------------------------------------


def _entry_ok(entry: Column) -> Column:
    return int_fields_ok([entry[f] for f in HISTORY_INT_FIELDS])


def classify_history(provinces: DataFrame) -> DataFrame:
    """Province reports with their parsed history ``_history`` and ``history_reason``.

    A history is the report's statisticsData when that text is a JSON array of objects
    whose count fields follow the report rule; otherwise the report has no history and
    ``history_reason`` says why. An empty array is a valid, empty history.
    """
    text = F.col("statisticsData")
    df = _parse_once(provinces, text, HISTORY_JSON_SCHEMA, "_history")
    history = F.col("_history")
    reason = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(text == F.lit(""), F.lit("empty history text"))
        .when(~text.rlike(r"^\s*\["), F.lit("history is not a JSON array"))
        .when(history.isNull(), F.lit("history is not a JSON array of objects"))
        .when(~F.forall(history, lambda e: e.isNotNull()), F.lit("history holds a non-object element"))
        .when(~F.forall(history, _entry_ok), F.lit("history holds an invalid count or id"))
    )
    return df.withColumn("history_reason", reason)


def history_rejects(classified_history: DataFrame) -> DataFrame:
    """Province reports whose history cannot be used: partition, offset, statisticsData, reason."""
    return classified_history.where(F.col("history_reason").isNotNull()).select(
        "partition", "offset", "statisticsData", F.col("history_reason").alias(REASON)
    )


def usable_history(classified_history: DataFrame) -> Column:
    """The parsed history when it is usable, else null; entry fields are still text.

    Entries are converted to ints only after they are exploded (:func:`history_entries`),
    where the conversion runs in generated code rather than inside a per-array lambda.
    """
    return F.when(F.col("history_reason").isNull(), F.col("_history"))


def history_entries(with_history: DataFrame, keep: list[str] | None = None, history: str = "history") -> DataFrame:
    """One row per entry of a usable ``history`` column: ``keep`` columns, pos, then the entry.

    The entry columns are dateId (text; a number as its digits), the entry's own
    provinceShortName and the eleven int fields (absent, null or "" is 0).
    """
    keep = keep or ["partition", "offset"]
    # For a plain posexplode the optimizer adds a filter on the array's size, which checks the whole history again.
    exploded = with_history.select(*keep, F.posexplode_outer(history).alias("pos", "_entry")).where("pos is not null")
    entry = F.col("_entry")
    ints = [int_field_value(entry[f]).alias(f) for f in HISTORY_INT_FIELDS]
    return exploded.select(
        *keep,
        "pos",
        entry["dateId"].alias("dateId"),
        entry["provinceShortName"].alias("provinceShortName"),
        *ints,
    )


def parse_history_array(provinces: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """History entries of province reports: ``keep`` columns, pos, then the typed entry."""
    classified = classify_history(provinces)
    return history_entries(classified.withColumn("history", usable_history(classified)), keep)


# ----------------------------------------------------------------------------------------
# Supply movements
# ----------------------------------------------------------------------------------------


def classify_supply(envelope: DataFrame) -> DataFrame:
    """Envelope columns, ``name``, ``kind``, ``count`` (text) and ``reason`` (null when valid).

    A movement is valid when its value is a JSON object whose "from" is exactly one of the
    five kinds and whose "count" is a decimal 32-bit integer, as a JSON number or quoted.
    A missing name is allowed and gives a null name.
    """
    value = F.col("value")
    df = _parse_once(envelope, payload_text(value), MOVEMENT_JSON_SCHEMA, "_movement")
    movement = F.col("_movement")
    kind = movement["from"]
    count = movement["count"]
    reason = F.coalesce(
        _envelope_problem(value, movement),
        F.when(kind.isNull(), F.lit("missing kind")),
        F.when(~kind.isin(*KINDS), F.lit("unknown kind")),
        F.when(count.isNull(), F.lit("missing count")),
        F.when(~required_int_ok(count), F.lit("invalid count")),
    )
    return df.select(
        *envelope.columns,
        movement["name"].alias("name"),
        kind.alias("kind"),
        count.alias("count"),
        reason.alias(REASON),
    )


def supply_movements(classified: DataFrame, strict: bool = False, keep: Sequence[str] = POSITION) -> DataFrame:
    """Valid movements: ``keep`` columns, name, kind, count (int)."""
    df = fail_on_reject(classified, "supply") if strict else classified.where(F.col(REASON).isNull())
    return df.select(*keep, "name", "kind", F.col("count").cast("int").alias("count"))


def supply_rejects(classified: DataFrame) -> DataFrame:
    """Rejected supply records: topic, partition, offset, value unchanged, reason."""
    return classified.where(F.col(REASON).isNotNull()).select(
        "topic", "partition", "offset", "value", REASON
    )


def parse_movement(envelope: DataFrame, strict: bool = False, keep: Sequence[str] = POSITION) -> DataFrame:
    """Valid supply movements: ``keep`` columns, name, kind, count."""
    return supply_movements(classify_supply(envelope), strict, keep)
