"""Record rules: what is rejected, what becomes 0 and how text fields are kept.

All payloads here are made up for the test, including the malformed ones.
"""

import json

import pytest
from feed_rows import envelope, rows_of
from pyspark.errors import PySparkException

from caseflow.functions import parsing
from caseflow.functions.decode import payload_decode
from caseflow.operators import regions, supplies

MALFORMED = ["{bad", "", None, "null", '[{"n":1}]', '{"a":1', "5", '"text"', "{'a':1}"]


@pytest.mark.parametrize("payload", MALFORMED)
def test_malformed_region_payload_is_rejected(spark, payload):
    classified = parsing.classify_region(envelope(spark, [payload]))
    assert parsing.region_reports(classified).count() == 0
    rejects = parsing.region_rejects(classified).collect()
    assert len(rejects) == 1 and rejects[0]["reason"]


@pytest.mark.parametrize("payload", MALFORMED)
def test_malformed_supply_payload_is_rejected(spark, payload):
    classified = parsing.classify_supply(envelope(spark, [payload]))
    assert parsing.supply_movements(classified).count() == 0
    assert parsing.supply_rejects(classified).count() == 1


def test_invalid_utf8_is_rejected(spark):
    classified = parsing.classify_region(envelope(spark, [b'\xff{"datetime":"x"}']))
    assert [r["reason"] for r in parsing.region_rejects(classified).collect()] == ["value is not UTF-8"]


@pytest.mark.parametrize("value", ['"x"', "1.9", "3000000000", '"1e3"', "1e3", '" 5"', '"+5"', "true", "[1]"])
def test_invalid_count_rejects_region_report(spark, value):
    payload = '{"datetime":"d","cityName":"c","confirmedCount":%s}' % value
    classified = parsing.classify_region(envelope(spark, [payload]))
    assert parsing.region_reports(classified).count() == 0
    assert [r["reason"] for r in parsing.region_rejects(classified).collect()] == ["invalid confirmedCount"]


@pytest.mark.parametrize("value, expected", [('""', 0), ("null", 0), ('"51"', 51), ("-3", -3), ('"007"', 7),
                                             ("2147483647", 2147483647), ('"-2147483648"', -2147483648)])
def test_accepted_count_values(spark, value, expected):
    payload = '{"datetime":"d","pid":%s}' % value
    reports = parsing.parse_region_report(envelope(spark, [payload])).collect()
    assert [r["pid"] for r in reports] == [expected]


def test_empty_object_is_city_of_zeros(spark):
    reports = parsing.parse_region_report(envelope(spark, ["{}"]))
    row = reports.collect()[0]
    assert row["statisticsData"] is None and row["cityName"] is None and row["datetime"] is None
    assert all(row[c] == 0 for c in ["confirmedCount", "pid", "locationId"])
    assert regions.imported_filter(reports).count() == 0


def test_field_names_match_exactly(spark):
    payload = '{"datetime":"d","ConfirmedCount":"bad","confirmedcount":5,"confirmedCount":3}'
    rows = parsing.parse_region_report(envelope(spark, [payload])).collect()
    assert [r["confirmedCount"] for r in rows] == [3]


def test_text_fields_are_kept_exactly(spark):
    payload = '{"datetime":20230201,"provinceShortName":"Brékakaka ","cityName":"境外输入 "}'
    row = parsing.parse_region_report(envelope(spark, [payload])).collect()[0]
    assert row["datetime"] == "20230201"
    assert row["provinceShortName"] == "Brékakaka "
    assert row["cityName"] == "境外输入 "


@pytest.mark.parametrize("history", ['""', '"[{"', '"{\\"dateId\\":1}"', '"[1,{}]"', '"[null]"',
                                     '"[{\\"confirmedIncr\\":\\"x\\"}]"', "5", "{}"])
def test_unusable_history_counts_in_summary_but_gives_no_rows(spark, history):
    payload = '{"datetime":"d","locationId":1,"confirmedCount":4,"statisticsData":%s}' % history
    provinces = regions.province_filter(parsing.parse_region_report(envelope(spark, [payload])))
    assert [r["confirmedCount"] for r in regions.national_summary(provinces).collect()] == [4]
    assert regions.history_unnest(provinces).count() == 0
    assert parsing.history_rejects(parsing.classify_history(provinces)).count() == 1


def test_empty_history_is_valid_and_not_rejected(spark):
    provinces = regions.province_filter(
        parsing.parse_region_report(envelope(spark, ['{"datetime":"d","statisticsData":"[]"}'])))
    assert provinces.count() == 1
    assert regions.history_unnest(provinces).count() == 0
    assert parsing.history_rejects(parsing.classify_history(provinces)).count() == 0


def test_history_given_as_array_equals_history_as_text(spark):
    entries = [{"dateId": 20230201, "confirmedIncr": 2, "confirmedCount": "7"}, {"dateId": "20230202"}]
    as_text = '{"datetime":"d","provinceShortName":"P","locationId":3,"statisticsData":%s}' % json.dumps(
        json.dumps(entries))
    as_array = '{"datetime":"d","provinceShortName":"P","locationId":3,"statisticsData":%s}' % json.dumps(entries)
    results = []
    for payload in (as_text, as_array):
        provinces = regions.province_filter(parsing.parse_region_report(envelope(spark, [payload])))
        results.append(rows_of(regions.history_unnest(provinces), "dateId", "provinceShortName", "locationId",
                               "confirmedIncr", "confirmedCount"))
    assert results[0] == results[1] == [("20230201", "P", 3, 2, 7), ("20230202", "P", 3, 0, 0)]


def test_missing_datetime_is_its_own_group(spark):
    payloads = ['{"confirmedCount":2,"statisticsData":"[]"}', '{"confirmedCount":3,"statisticsData":"[]"}']
    provinces = regions.province_filter(parsing.parse_region_report(envelope(spark, payloads)))
    assert rows_of(regions.national_summary(provinces), "datetime", "confirmedCount") == [(None, 5)]


@pytest.mark.parametrize("payload", [
    '{"name":"a","from":"调拨","count":1}', '{"name":"a","from":"采购 ","count":1}', '{"name":"a","count":1}',
    '{"name":"a","from":"采购"}', '{"name":"a","from":"采购","count":null}', '{"name":"a","from":"采购","count":""}',
    '{"name":"a","from":"采购","count":1.5}', '{"name":"a","from":"采购","count":3000000000}',
    '{"name":"a","from":"采购","count":"x"}',
])
def test_unroutable_movement_is_rejected(spark, payload):
    classified = parsing.classify_supply(envelope(spark, [payload]))
    assert parsing.supply_movements(classified).count() == 0
    assert parsing.supply_rejects(classified).count() == 1


def test_missing_name_is_not_a_reason(spark):
    movements = parsing.parse_movement(envelope(spark, ['{"from":"采购","count":"4"}']))
    assert [(r["name"], r["kind"], r["count"]) for r in movements.collect()] == [(None, "采购", 4)]


def test_negative_consumption_and_wide_sums(spark):
    payloads = ['{"name":"a","from":"消耗","count":-5}',
                '{"name":"b","from":"采购","count":2147483647}', '{"name":"b","from":"采购","count":"2147483647"}',
                '{"name":"c","from":"需求","count":-2147483648}']
    routed = supplies.movement_route(parsing.parse_movement(envelope(spark, payloads)))
    totals = {r["name"]: r for r in supplies.supply_balance(routed).collect()}
    assert (totals["a"]["xh"], totals["a"]["kc"]) == (5, 5)
    assert totals["b"]["cg"] == 4294967294
    assert totals["c"]["xq"] == 2147483648


def test_rejects_and_valid_records_partition_the_feed(spark, data_dir):
    from caseflow.sources.feeds import read_feed

    for feed, classify in (("region_feed", parsing.classify_region), ("supply_feed", parsing.classify_supply)):
        table = read_feed(spark, f"{data_dir}/odd/{feed}.parquet")
        classified = classify(table)
        valid = classified.where("reason IS NULL").count()
        rejected = classified.where("reason IS NOT NULL").count()
        assert valid + rejected == table.count()
        assert rejected > 0


def test_strict_mode_fails_on_first_invalid_record(spark):
    with pytest.raises(PySparkException, match="invalid region record"):
        parsing.parse_region_report(envelope(spark, ['{"datetime":"d"}', "{bad"]), strict=True).collect()
    with pytest.raises(PySparkException, match="invalid supply record"):
        parsing.parse_movement(envelope(spark, ['{"from":"XH","count":1}']), strict=True).collect()
    ok = parsing.parse_movement(envelope(spark, ['{"from":"采购","count":1}']), strict=True)
    assert ok.count() == 1


def test_payload_decode_keeps_text(spark):
    decoded = payload_decode(envelope(spark, [" {x} ", "", None]))
    assert rows_of(decoded, "offset", "json") == [(0, " {x} "), (1, ""), (2, None)]


@pytest.mark.parametrize("after", [" junk", '{"x":1}', "]", ',{"name":"1"}', ',{"name":"1"}] x'])
def test_text_after_an_object_rejects_it(spark, after):
    movement = parsing.classify_supply(envelope(spark, ['{"name":"a","from":"采购","count":5}' + after]))
    report = parsing.classify_region(envelope(spark, ['{"datetime":"d"}' + after]))
    assert [r["reason"] for r in movement.collect() + report.collect()] == ["not a JSON object"] * 2


def test_text_after_a_history_array_rejects_it(spark):
    payload = '{"datetime":"d","locationId":1,"statisticsData":"[{\\"dateId\\":1}] junk"}'
    provinces = regions.province_filter(parsing.parse_region_report(envelope(spark, [payload])))
    assert parsing.history_rejects(parsing.classify_history(provinces)).count() == 1


@pytest.mark.parametrize("count", ["12\\n", "5\\r\\n"])
def test_quoted_number_with_a_line_end_is_invalid(spark, count):
    classified = parsing.classify_supply(envelope(spark, ['{"name":"a","from":"采购","count":"%s"}' % count]))
    assert [r["reason"] for r in classified.collect()] == ["invalid count"]
