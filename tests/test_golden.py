"""Hand-worked inputs and results for the five results.

The supply messages are ten sample movements; the region reports
are made up for the test (provinces Alpha and Beta), each line exercising one rule.
"""

import json

from feed_rows import envelope, rows_of

from caseflow.functions import parsing
from caseflow.operators import regions, supplies

# Made up for the test: every kind once, two kinds that cancel out, a negative count and a total past 32 bits.
SAMPLE_MOVEMENTS = [
    ("tent/pc", "采购", 40),
    ("tent/pc", "下拨", 5),
    ("tent/pc", "捐赠", 3),
    ("tent/pc", "消耗", 30),
    ("tent/pc", "需求", 20),
    ("blanket/pc", "捐赠", 12),
    ("blanket/pc", "消耗", 12),
    ("lamp/box", "采购", -4),
    ("water/l", "下拨", 2147483647),
    ("water/l", "下拨", 2147483647),
]

EXPECTED_BALANCES = [
    ("tent/pc", 40, 5, 3, -30, -20, -2),
    ("blanket/pc", 0, 0, 12, -12, 0, 0),
    ("lamp/box", -4, 0, 0, 0, 0, -4),
    ("water/l", 0, 4294967294, 0, 0, 0, 4294967294),
]

BALANCE = ["name", "cg", "xb", "jz", "xh", "xq", "kc"]


def movement_payloads():
    return [json.dumps({"name": n, "from": k, "count": c}, ensure_ascii=False) for n, k, c in SAMPLE_MOVEMENTS]


def test_supply_balance_golden(spark):
    feed = envelope(spark, movement_payloads())
    routed = supplies.movement_route(parsing.parse_movement(feed))
    assert rows_of(supplies.supply_balance(routed), *BALANCE) == sorted(EXPECTED_BALANCES)


def test_stock_is_sum_of_flows(spark):
    routed = supplies.movement_route(parsing.parse_movement(envelope(spark, movement_payloads())))
    for row in routed.collect():
        assert row["kc"] == row["cg"] + row["xb"] + row["jz"] + row["xh"] + row["xq"]
        assert sum(1 for c in ("cg", "xb", "jz", "xh", "xq") if row[c] != 0) == 1


# Made up for the test: nine region reports on one partition, offsets 0-8.
REGION_LINES = [
    '{"datetime":"2022-03-01","provinceShortName":"Alpha","locationId":1,"currentConfirmedCount":10,"confirmedCount":100,"suspectedCount":1,"curedCount":85,"deadCount":5,"statisticsData":"[{\\"dateId\\":20220228,\\"provinceShortName\\":\\"X\\",\\"locationId\\":99,\\"confirmedIncr\\":4,\\"confirmedCount\\":94,\\"suspectedCount\\":1,\\"curedCount\\":80,\\"deadCount\\":5},{\\"dateId\\":20220301,\\"confirmedIncr\\":6,\\"confirmedCount\\":100,\\"suspectedCount\\":1,\\"curedCount\\":85,\\"deadCount\\":5}]"}',
    '{"datetime":"2022-03-01","provinceShortName":"Beta","locationId":2,"currentConfirmedCount":20,"confirmedCount":50,"curedCount":28,"deadCount":2,"statisticsData":"[{\\"dateId\\":\\"20220301\\",\\"confirmedIncr\\":3,\\"confirmedCount\\":50,\\"curedCount\\":28,\\"deadCount\\":2}]"}',
    '{"datetime":"2022-03-02","provinceShortName":"Alpha","locationId":1,"currentConfirmedCount":12,"confirmedCount":107,"suspectedCount":0,"curedCount":90,"deadCount":5,"statisticsData":"[{\\"dateId\\":20220301,\\"confirmedIncr\\":6,\\"confirmedCount\\":100,\\"suspectedCount\\":1,\\"curedCount\\":85,\\"deadCount\\":5},{\\"dateId\\":20220302,\\"confirmedIncr\\":7,\\"confirmedCount\\":107,\\"curedCount\\":90,\\"deadCount\\":5}]"}',
    '{"datetime":"2022-03-01","provinceShortName":"Beta","locationId":2,"currentConfirmedCount":21,"confirmedCount":"51","curedCount":28,"deadCount":2,"statisticsData":"[]"}',
    '{"datetime":"2022-03-01","provinceShortName":"Alpha","cityName":"境外输入","pid":1,"confirmedCount":7}',
    '{"datetime":"2022-03-01","provinceShortName":"Beta","cityName":"境外输入","pid":2,"confirmedCount":9,"statisticsData":null}',
    '{"datetime":"2022-03-01","provinceShortName":"Alpha","cityName":"Town","pid":1,"confirmedCount":93}',
    '{"datetime":"2022-03-01","provinceShortName":"Alpha","cityName":"境外输入","pid":1,"confirmedCount":7}',
    '{"datetime":"2022-03-02","provinceShortName":"Alpha","cityName":"境外输入","pid":1,"confirmedCount":11}',
]

MEASURES = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]


def region_reports(spark):
    return parsing.parse_region_report(envelope(spark, REGION_LINES))


def test_national_summary_golden(spark):
    provinces = regions.province_filter(region_reports(spark))
    assert rows_of(regions.national_summary(provinces), "datetime", *MEASURES) == [
        ("2022-03-01", 51, 201, 1, 141, 9),
        ("2022-03-02", 12, 107, 0, 90, 5),
    ]


def test_province_snapshot_rows_and_latest(spark):
    provinces = regions.province_filter(region_reports(spark))
    assert regions.province_snapshot(provinces).count() == 4
    latest = regions.latest_province_snapshot(provinces)
    assert rows_of(latest, "datetime", "locationId", "provinceShortName", *MEASURES) == [
        ("2022-03-01", 1, "Alpha", 10, 100, 1, 85, 5),
        ("2022-03-01", 2, "Beta", 21, 51, 0, 28, 2),
        ("2022-03-02", 1, "Alpha", 12, 107, 0, 90, 5),
    ]


def test_national_trend_golden(spark):
    history = regions.history_unnest(regions.province_filter(region_reports(spark)))
    names = {(r["provinceShortName"], r["locationId"]) for r in history.collect()}
    assert names == {("Alpha", 1), ("Beta", 2)}
    trend = regions.national_trend(history)
    assert rows_of(trend, "dateId", "confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount") == [
        ("20220228", 4, 94, 1, 80, 5),
        ("20220301", 15, 250, 2, 198, 12),
        ("20220302", 7, 107, 0, 90, 5),
    ]


def test_imported_ranking_golden(spark):
    totals = regions.imported_totals(regions.imported_filter(region_reports(spark)))
    ranked = [tuple(r) for r in regions.imported_ranking(totals).collect()]
    assert ranked == [
        ("2022-03-01", "Alpha", 1, 14),
        ("2022-03-02", "Alpha", 1, 11),
        ("2022-03-01", "Beta", 2, 9),
    ]


def test_split_partitions_valid_reports(spark):
    reports = region_reports(spark)
    provinces = {r["offset"] for r in regions.province_filter(reports).collect()}
    cities = {r["offset"] for r in regions.city_filter(reports).collect()}
    assert provinces == {0, 1, 2, 3}
    assert cities == {4, 5, 6, 7, 8}
