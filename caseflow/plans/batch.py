"""Batch plans over a folder of feed tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``region_feed``, ``supply_feed``, ``offset_ledger`` and ``stock_board``
as Parquet. Each plan reads only the tables and columns it needs; the whole feed is one
batch. The streaming counterparts live in ``caseflow.plans.streams``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow import paths
from caseflow.functions import parsing
from caseflow.functions.decode import payload_decode
from caseflow.operators import epidemics, monitoring, offsets, regions, supplies
from caseflow.schemas import BALANCE_DDL, LEDGER_DDL
from caseflow.sinks.keyed_table import KeyedTable
from caseflow.sources.feeds import read_feed, read_ledger

SUPPLY_GROUP = "stock-sync"
SUPPLY_TOPIC = "relief_supplies"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def region_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table_path(folder, "region_feed"))


def supply_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table_path(folder, "supply_feed"))


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.parse_region_report(region_feed(spark, folder))


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    return supplies.movement_route(parsing.parse_movement(supply_feed(spark, folder)))


# ---- decoding and parsing -------------------------------------------------------------


def payload_decode_plan(spark: SparkSession, folder: str) -> DataFrame:
    return payload_decode(region_feed(spark, folder))


def parse_region_report_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _reports(spark, folder)


def parse_history_array_plan(spark: SparkSession, folder: str) -> DataFrame:
    provinces = regions.province_filter(_reports(spark, folder))
    return parsing.parse_history_array(provinces)


def parse_movement_plan(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.parse_movement(supply_feed(spark, folder))


def region_rejects_plan(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.region_rejects(parsing.classify_region(region_feed(spark, folder)))


def supply_rejects_plan(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.supply_rejects(parsing.classify_supply(supply_feed(spark, folder)))


def history_rejects_plan(spark: SparkSession, folder: str) -> DataFrame:
    provinces = regions.province_filter(_reports(spark, folder))
    return parsing.history_rejects(parsing.classify_history(provinces))


# ---- region results -------------------------------------------------------------------


def province_filter_plan(spark: SparkSession, folder: str) -> DataFrame:
    return regions.province_filter(_reports(spark, folder)).select("partition", "offset")


def city_filter_plan(spark: SparkSession, folder: str) -> DataFrame:
    return regions.city_filter(_reports(spark, folder)).select("partition", "offset", "cityName")


def imported_filter_plan(spark: SparkSession, folder: str) -> DataFrame:
    return regions.imported_filter(_reports(spark, folder)).select(
        "partition", "offset", "datetime", "provinceShortName", "pid", "confirmedCount"
    )


def province_snapshot_plan(spark: SparkSession, folder: str) -> DataFrame:
    return regions.province_snapshot(regions.province_filter(_reports(spark, folder)))


def history_unnest_plan(spark: SparkSession, folder: str) -> DataFrame:
    return regions.history_unnest(regions.province_filter(_reports(spark, folder)))


def national_summary_plan(spark: SparkSession, folder: str) -> DataFrame:
    return regions.national_summary(regions.province_filter(_reports(spark, folder)))


def national_trend_plan(spark: SparkSession, folder: str) -> DataFrame:
    return regions.national_trend(history_unnest_plan(spark, folder))


def imported_totals_plan(spark: SparkSession, folder: str) -> DataFrame:
    return regions.imported_totals(regions.imported_filter(_reports(spark, folder)))


def imported_ranking_plan(spark: SparkSession, folder: str) -> DataFrame:
    return regions.imported_ranking(imported_totals_plan(spark, folder))


def province_daily_increments_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Each province's counts per report date and their change since its previous report date."""
    return regions.province_daily_increments(regions.province_filter(_reports(spark, folder)))


def province_history_latest_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Each province's daily history as carried by its latest report, for its time series."""
    return regions.latest_province_history(regions.province_filter(_reports(spark, folder)))


def _arrived_reports(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.parse_region_report(region_feed(spark, folder), keep=epidemics.ARRIVAL)


def situation_report_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The daily national bulletin, each province counted once with its newest figures."""
    return epidemics.situation_report(regions.province_filter(_arrived_reports(spark, folder)))


def epidemic_curve_plan(spark: SparkSession, folder: str) -> DataFrame:
    """New cases per province and day, their seven-day average and weekly growth."""
    return epidemics.epidemic_curve(regions.province_filter(_arrived_reports(spark, folder)))


def city_total_check_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Each province's confirmed cases against the sum of its cities, per report date."""
    return epidemics.city_total_check(_arrived_reports(spark, folder))


def _arrived_provinces(spark: SparkSession, folder: str) -> DataFrame:
    return regions.province_filter(_arrived_reports(spark, folder))


def outbreak_alerts_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a province's new cases rise far above those of the week before."""
    return epidemics.outbreak_alerts(_arrived_provinces(spark, folder))


def bulletin_revisions_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How each day's national figures changed as late and corrected reports came in."""
    return epidemics.bulletin_revisions(_arrived_provinces(spark, folder))


def report_contradictions_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Province reports whose figures contradict each other, the day before or their own history."""
    return epidemics.report_contradictions(_arrived_provinces(spark, folder))


def case_forecast_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Expected new cases per province for the two weeks after its newest history day."""
    return epidemics.case_forecast(epidemic_curve_plan(spark, folder))


# ---- supply results -------------------------------------------------------------------


def movement_route_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _routed(spark, folder)


def supply_batch_totals_plan(spark: SparkSession, folder: str) -> DataFrame:
    return supplies.supply_batch_totals(_routed(spark, folder))


def supply_balance_plan(spark: SparkSession, folder: str) -> DataFrame:
    return supplies.supply_balance(_routed(spark, folder))


def batch_preview_plan(spark: SparkSession, folder: str) -> DataFrame:
    return supplies.batch_preview(_routed(spark, folder))


def _stored_balances(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BALANCE_DDL.replace("bigint", "int")).parquet(table_path(folder, "stock_board"))


def stock_audit_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored balances against a replay of the whole feed, item by item."""
    return supplies.stock_audit(_stored_balances(spark, folder), supplies.supply_balance(_routed(spark, folder)))


def stock_shortages_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which an item's stock was below zero."""
    movements = parsing.parse_movement(supply_feed(spark, folder), keep=["timestamp"])
    return supplies.stock_shortages(supplies.movement_route(movements, keep=["timestamp"]))


def burn_rate_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Daily use of each relief item, in all and per patient, and how long its stock will last."""
    movements = parsing.parse_movement(supply_feed(spark, folder), keep=["timestamp"])
    provinces = _arrived_provinces(spark, folder)
    return supplies.burn_rate(supplies.movement_route(movements, keep=["timestamp"]), lambda today: epidemics.patients_on(provinces, today))


def merged_stock_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Stock per real item, with the spellings under which it was booked."""
    return supplies.merged_stock(supplies.supply_balance(_routed(spark, folder)))


def keyed_upsert_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored balance table after merging fresh all-time totals into it by name."""
    stored = _stored_balances(spark, folder)
    table = KeyedTable(paths.new_run_dir(spark, "balances"), ["name"], BALANCE_DDL)
    table.upsert(stored)
    table.upsert(supplies.supply_balance(_routed(spark, folder)))
    return table.read(spark)


# ---- positions ------------------------------------------------------------------------


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, table_path(folder, "offset_ledger"))


def offset_lookup_plan(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.offset_lookup(_ledger(spark, folder), SUPPLY_GROUP, SUPPLY_TOPIC)


def resume_from_offsets_plan(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.resume_from_offsets(supply_feed(spark, folder), _ledger(spark, folder), SUPPLY_GROUP, SUPPLY_TOPIC)


def resumed_supply_balance_plan(spark: SparkSession, folder: str) -> DataFrame:
    resumed = resume_from_offsets_plan(spark, folder)
    return supplies.supply_balance(supplies.movement_route(parsing.parse_movement(resumed)))


def offset_ranges_plan(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.offset_ranges(supply_feed(spark, folder).select("topic", "partition", "offset"))


def offset_commit_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The position ledger after storing the next offset of every consumed partition."""
    ranges = offsets.offset_ranges(supply_feed(spark, folder).select("topic", "partition", "offset"))
    table = KeyedTable(paths.new_run_dir(spark, "ledger"), ["topic", "partition", "groupid"], LEDGER_DDL, files=1)
    table.upsert(_ledger(spark, folder))
    table.upsert(offsets.next_positions(ranges, SUPPLY_GROUP))
    return table.read(spark)


def nonempty_batch_guard_plan(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.nonempty_batch_guard(supply_feed(spark, folder).select("offset"))


# ---- monitoring -----------------------------------------------------------------------


def reject_summary_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records of both feeds per reason, to watch the feeds' data quality."""
    return monitoring.reject_summary({
        "region_feed": parsing.region_rejects(parsing.classify_region(region_feed(spark, folder))),
        "supply_feed": parsing.supply_rejects(parsing.classify_supply(supply_feed(spark, folder))),
    })


def ledger_lag_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How far each stored consumer position trails the end of the supply feed."""
    return monitoring.ledger_lag(supply_feed(spark, folder), _ledger(spark, folder))
