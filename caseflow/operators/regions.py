"""Region results: the province/city split, the four results and the history unnest.

Every function maps a DataFrame of typed reports (see ``caseflow.functions.parsing``) to
a DataFrame and works alike on batch and streaming input, except the global sort in
:func:`imported_ranking`, which a stream can only do in complete mode.

Repeated and corrected reports all add to the sums: the feed carries no identity that
would let a re-sent report be recognised, so every message counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.parsing import history_entries, parse_history_array
from caseflow.schemas import HISTORY_INT_FIELDS, IMPORTED_LABEL, MEASURES, TREND_MEASURES

SNAPSHOT_COLUMNS = ["datetime", "locationId", "provinceShortName", *MEASURES]


def province_filter(reports: DataFrame) -> DataFrame:
    """Province reports: statisticsData present and not JSON null ("" and bad text pass)."""
    return reports.where(F.col("statisticsData").isNotNull())


def city_filter(reports: DataFrame) -> DataFrame:
    """City reports: every other valid report, whatever its cityName."""
    return reports.where(F.col("statisticsData").isNull())


def imported_filter(reports: DataFrame, label: str = IMPORTED_LABEL) -> DataFrame:
    """City reports whose cityName equals ``label`` exactly; a null name never matches."""
    return city_filter(reports).where(F.col("cityName") == F.lit(label))


def province_snapshot(provinces: DataFrame) -> DataFrame:
    """Each province report's date, id, short name and five counts (no grouping)."""
    return provinces.select(*SNAPSHOT_COLUMNS)


def latest_province_snapshot(provinces: DataFrame) -> DataFrame:
    """One snapshot row per (datetime, locationId): the report with the greatest
    (partition, offset) wins. As a streaming aggregation this is batching-independent.

    The maximum of a struct compares its fields in order, so (partition, offset) decide and
    the report's values ride along; partial aggregation keeps one candidate per task.
    """
    values = ["provinceShortName", *MEASURES]
    latest = provinces.groupBy("datetime", "locationId").agg(
        F.max(F.struct("partition", "offset", *values)).alias("_latest")
    )
    return latest.select("datetime", "locationId", *[F.col("_latest")[c].alias(c) for c in values])


def latest_city_cases(cities: DataFrame) -> DataFrame:
    """Confirmed cases per (datetime, pid, locationId, cityName), from the report last to arrive.

    Arrival goes by (timestamp, partition, offset), so any batching of a stream gives the same rows.
    """
    keys = ["datetime", "pid", "locationId", "cityName"]
    latest = cities.groupBy(*keys).agg(
        F.max(F.struct("timestamp", "partition", "offset", "provinceShortName", "confirmedCount")).alias("_latest")
    )
    return latest.select(*keys, "_latest.provinceShortName", "_latest.confirmedCount")


def history_unnest(provinces: DataFrame) -> DataFrame:
    """One row per history entry of every province report, labelled with the parent.

    The entry's own provinceShortName and locationId are replaced by the parent report's.
    Reports whose history cannot be parsed, or is empty, give no rows.
    """
    parents = provinces.select(
        "partition",
        "offset",
        "statisticsData",
        F.col("provinceShortName").alias("_parentName"),
        F.col("locationId").alias("_parentId"),
    )
    return label_history(parse_history_array(parents, keep=["_parentName", "_parentId"]))


def unnest_stored_history(provinces: DataFrame, history: str = "history") -> DataFrame:
    """Like :func:`history_unnest` for reports whose validated history is already an array column."""
    parents = provinces.select(
        F.col("provinceShortName").alias("_parentName"), F.col("locationId").alias("_parentId"), history
    )
    return label_history(history_entries(parents, keep=["_parentName", "_parentId"], history=history))


def label_history(entries: DataFrame) -> DataFrame:
    """History entries with the parent's short name and id in place of the entry's own."""
    counts = [f for f in HISTORY_INT_FIELDS if f != "locationId"]
    return entries.select(
        "dateId",
        F.col("_parentName").alias("provinceShortName"),
        F.col("_parentId").alias("locationId"),
        *counts,
    )


def province_daily_increments(provinces: DataFrame) -> DataFrame:
    """Per province and report date: the latest snapshot's counts and their change since the
    province's previous report date.

    Dates are compared as text (chronological for ISO dates); reports without a date are
    left out. The snapshot is reduced to one row per (datetime, locationId) first, so the
    window per province holds one row per report date. The first date's changes are null.
    """
    from pyspark.sql import Window

    snapshot = latest_province_snapshot(provinces.where(F.col("datetime").isNotNull()))
    previous = Window.partitionBy("locationId").orderBy("datetime")
    changes = [
        (F.col(m).cast("bigint") - F.lag(F.col(m).cast("bigint")).over(previous)).alias(f"{m}Change")
        for m in MEASURES
    ]
    return snapshot.select("datetime", "locationId", "provinceShortName", *MEASURES, *changes)


def latest_province_history(provinces: DataFrame) -> DataFrame:
    """Per province (locationId), the daily history carried by its latest report.

    The latest report is the one with the greatest (partition, offset); a max over a struct
    picks it with partial aggregation, so only one candidate per province and task reaches the
    shuffle, and only the winners' histories are parsed. Columns: locationId,
    provinceShortName (of that report), datetime (of that report), then the history entries.
    """
    latest = provinces.groupBy("locationId").agg(
        F.max(F.struct("partition", "offset", "datetime", "provinceShortName", "statisticsData")).alias("_r")
    )
    winners = latest.select(
        F.col("locationId").alias("_parentId"),
        F.col("_r.provinceShortName").alias("_parentName"),
        F.col("_r.datetime").alias("_parentDate"),
        F.col("_r.statisticsData").alias("statisticsData"),
    )
    entries = parse_history_array(winners, keep=["_parentId", "_parentName", "_parentDate"])
    counts = [f for f in HISTORY_INT_FIELDS if f != "locationId"]
    return entries.select(
        F.col("_parentId").alias("locationId"),
        F.col("_parentName").alias("provinceShortName"),
        F.col("_parentDate").alias("datetime"),
        "pos",
        "dateId",
        *counts,
    )


def _sums(columns: list[str]) -> list:
    return [F.sum(F.col(c).cast("bigint")).alias(c) for c in columns]


def national_summary(provinces: DataFrame) -> DataFrame:
    """Sum of the five measures of province reports per report date (null date kept)."""
    return provinces.groupBy("datetime").agg(*_sums(MEASURES))


def national_trend(history: DataFrame) -> DataFrame:
    """Sum of confirmedIncr and four cumulative counts per history dateId (null kept)."""
    return history.groupBy("dateId").agg(*_sums(TREND_MEASURES))


def imported_totals(imported: DataFrame) -> DataFrame:
    """Imported cases per (datetime, provinceShortName, pid); null keys form their own groups."""
    return imported.groupBy("datetime", "provinceShortName", "pid").agg(*_sums(["confirmedCount"]))


def imported_ranking(totals: DataFrame) -> DataFrame:
    """Imported totals, largest first across all dates; ties by the three keys, nulls first."""
    return totals.orderBy(
        F.col("confirmedCount").desc(),
        F.col("datetime").asc_nulls_first(),
        F.col("provinceShortName").asc_nulls_first(),
        F.col("pid").asc_nulls_first(),
    )
