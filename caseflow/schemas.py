"""Record schemas, column lists and the fixed vocabularies of both feeds.

Every feed arrives in a message envelope (the subset of a Kafka record the jobs use).
Payload fields are read from JSON as text first, so that a number and a quoted number
parse alike and invalid values can be told apart from absent ones; the parsers in
``caseflow.functions.parsing`` then turn them into typed columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ----------------------------------------------------------------------------------------
# Envelope
# ----------------------------------------------------------------------------------------

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Strict JSON: no single quotes, no NaN/Infinity tokens, no comments, no leading zeros.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

# ----------------------------------------------------------------------------------------
# Region reports (province and city reports share one record type)
# ----------------------------------------------------------------------------------------

# The five case measures, in the order the result tables list them.
MEASURES = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]

REPORT_TEXT_FIELDS = [
    "datetime",
    "provinceName",
    "provinceShortName",
    "cityName",
    "cities",
    "statisticsData",
]
REPORT_INT_FIELDS = MEASURES + ["locationId", "pid"]

REPORT_JSON_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in REPORT_TEXT_FIELDS + REPORT_INT_FIELDS]
)

REPORT_COLUMNS = ["partition", "offset"] + REPORT_TEXT_FIELDS + REPORT_INT_FIELDS

# ----------------------------------------------------------------------------------------
# History entries (the JSON array held in a province report's statisticsData)
# ----------------------------------------------------------------------------------------

HISTORY_INT_FIELDS = [
    "locationId",
    "confirmedCount",
    "currentConfirmedCount",
    "confirmedIncr",
    "curedCount",
    "currentConfirmedIncr",
    "curedIncr",
    "suspectedCount",
    "suspectedCountIncr",
    "deadCount",
    "deadIncr",
]
HISTORY_JSON_SCHEMA = T.ArrayType(
    T.StructType(
        [T.StructField("dateId", T.StringType()), T.StructField("provinceShortName", T.StringType())]
        + [T.StructField(f, T.StringType()) for f in HISTORY_INT_FIELDS]
    )
)
HISTORY_COLUMNS = ["dateId", "provinceShortName"] + HISTORY_INT_FIELDS

# The five columns of the national trend.
TREND_MEASURES = ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]

# City label of the imported-case bucket ("imported from abroad").
IMPORTED_LABEL = "境外输入"

# ----------------------------------------------------------------------------------------
# Supply movements
# ----------------------------------------------------------------------------------------

MOVEMENT_JSON_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("from", T.StringType()),
        T.StructField("count", T.StringType()),
    ]
)

# Kinds of movement and the balance column each one feeds, with its sign:
# purchased, allocated, donated add to stock; consumed and demanded subtract from it.
KIND_COLUMNS = [
    ("采购", "cg", 1),
    ("下拨", "xb", 1),
    ("捐赠", "jz", 1),
    ("消耗", "xh", -1),
    ("需求", "xq", -1),
]
KINDS = [kind for kind, _, _ in KIND_COLUMNS]
FLOW_COLUMNS = [column for _, column, _ in KIND_COLUMNS]
BALANCE_COLUMNS = FLOW_COLUMNS + ["kc"]

BALANCE_DDL = "name string, cg bigint, xb bigint, jz bigint, xh bigint, xq bigint, kc bigint"

# ----------------------------------------------------------------------------------------
# Result tables and the position ledger
# ----------------------------------------------------------------------------------------

NATIONAL_SUMMARY_DDL = "datetime string, " + ", ".join(f"{m} bigint" for m in MEASURES)
PROVINCE_SNAPSHOT_DDL = "datetime string, locationId int, provinceShortName string, " + ", ".join(
    f"{m} int" for m in MEASURES
)
NATIONAL_TREND_DDL = "dateId string, " + ", ".join(f"{m} bigint" for m in TREND_MEASURES)
IMPORTED_TOTALS_DDL = "datetime string, provinceShortName string, pid int, confirmedCount bigint"
CITY_CASES_DDL = (
    "datetime string, pid int, locationId int, cityName string, provinceShortName string, confirmedCount int"
)
LEDGER_DDL = "topic string, partition int, groupid string, offset bigint"
REJECT_DDL = "topic string, partition int, offset bigint, value binary, reason string"
HISTORY_REJECT_DDL = "partition int, offset bigint, statisticsData string, reason string"

NATIONAL_SUMMARY_KEYS = ["datetime"]
PROVINCE_SNAPSHOT_KEYS = ["datetime", "locationId"]
NATIONAL_TREND_KEYS = ["dateId"]
IMPORTED_TOTALS_KEYS = ["datetime", "provinceShortName", "pid"]
CITY_CASES_KEYS = ["datetime", "pid", "locationId", "cityName"]
BALANCE_KEYS = ["name"]
LEDGER_KEYS = ["topic", "partition", "groupid"]
