"""Batch plans compared with the reference SQL, run by DuckDB over the same tables."""

import collections

import duckdb
import pytest

from caseflow.plans import batch, reference_sql as sql, streams

TABLES = ["region_feed", "supply_feed", "offset_ledger", "stock_board"]

PAIRS = {
    "parse_region_report": sql.PARSE_REGION_REPORT_SQL,
    "parse_history_array": sql.PARSE_HISTORY_ARRAY_SQL,
    "parse_movement": sql.PARSE_MOVEMENT_SQL,
    "province_filter": sql.PROVINCE_FILTER_SQL,
    "city_filter": sql.CITY_FILTER_SQL,
    "imported_filter": sql.IMPORTED_FILTER_SQL,
    "province_snapshot": sql.PROVINCE_SNAPSHOT_SQL,
    "history_unnest": sql.HISTORY_UNNEST_SQL,
    "movement_route": sql.MOVEMENT_ROUTE_SQL,
    "national_summary": sql.NATIONAL_SUMMARY_SQL,
    "national_trend": sql.NATIONAL_TREND_SQL,
    "imported_totals": sql.IMPORTED_TOTALS_SQL,
    "supply_balance": sql.SUPPLY_TOTALS_SQL,
    "batch_preview": sql.BATCH_PREVIEW_SQL,
    "keyed_upsert": sql.KEYED_UPSERT_SQL,
    "payload_decode": sql.PAYLOAD_DECODE_SQL,
    "offset_lookup": sql.OFFSET_LOOKUP_SQL,
    "offset_ranges": sql.OFFSET_RANGES_SQL,
    "offset_commit": sql.OFFSET_COMMIT_SQL,
    "resumed_supply_balance": sql.RESUMED_SUPPLY_BALANCE_SQL,
    "nonempty_batch_guard": sql.NONEMPTY_BATCH_GUARD_SQL,
    "ledger_lag": sql.LEDGER_LAG_SQL,
    "situation_report": sql.SITUATION_REPORT_SQL,
    "city_total_check": sql.CITY_TOTAL_CHECK_SQL,
    "epidemic_curve": sql.EPIDEMIC_CURVE_SQL,
    "stock_audit": sql.STOCK_AUDIT_SQL,
    "outbreak_alerts": sql.OUTBREAK_ALERTS_SQL,
    "bulletin_revisions": sql.BULLETIN_REVISIONS_SQL,
    "report_contradictions": sql.REPORT_CONTRADICTIONS_SQL,
    "burn_rate": sql.BURN_RATE_SQL,
    "stock_shortages": sql.STOCK_SHORTAGES_SQL,
    "province_history_latest": sql.PROVINCE_HISTORY_LATEST_SQL,
    "province_daily_increments": sql.PROVINCE_DAILY_INCREMENTS_SQL,
}


def _duck(folder, query):
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con.sql(query).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_plan_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    got = collections.Counter(tuple(r) for r in getattr(batch, f"{name}_plan")(spark, path).collect())
    want = collections.Counter(_duck(path, PAIRS[name]))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, query", [
    ("city_case_map", sql.CITY_CASE_MAP_SQL), ("supply_subscription_start", sql.SUPPLY_SUBSCRIPTION_START_SQL),
    ("live_boards", sql.LIVE_BOARDS_SQL), ("balance_recovery", sql.KEYED_BALANCES_SQL), ("feed_archive", sql.FEED_ARCHIVE_SQL),
])
def test_stream_matches_reference_sql(spark, data_dir, folder, name, query):
    path = f"{data_dir}/{folder}"
    got = collections.Counter(tuple(r) for r in getattr(streams, f"{name}_plan")(spark, path).collect())
    assert got == collections.Counter(_duck(path, query))


def test_ranking_order_matches_reference_sql(spark, data_dir):
    path = f"{data_dir}/odd"
    got = [tuple(r) for r in batch.imported_ranking_plan(spark, path).collect()]
    assert got == _duck(path, sql.IMPORTED_RANKING_SQL)
