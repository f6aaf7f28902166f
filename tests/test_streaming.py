"""Streams over Parquet feeds: restart from checkpoints, ledger commits, audit, modes."""

import json

from feed_rows import envelope, rows_of
from test_golden import REGION_LINES, SAMPLE_MOVEMENTS

from caseflow.functions import parsing
from caseflow.operators import regions
from caseflow.sources.feeds import read_feed, stream_feed
from caseflow.streaming import region_job
from caseflow.streaming.runner import await_all

BALANCE = ["name", "cg", "xb", "jz", "xh", "xq", "kc"]


def _movements(spark, first, last):
    payloads = [json.dumps({"name": n, "from": k, "count": c}, ensure_ascii=False)
                for n, k, c in SAMPLE_MOVEMENTS[first:last]]
    return envelope(spark, payloads, topic="relief_supplies", partition=0, first_offset=first)


def test_region_job_restart_equals_one_run(spark, scratch):
    source = f"{scratch}/source"
    tables = region_job.RegionTables(f"{scratch}/tables", files=4)
    for first, last in ((0, 4), (4, 9)):
        envelope(spark, REGION_LINES[first:last], topic="case_reports", first_offset=first) \
            .write.mode("append").parquet(source)
        region_job.run_region_job(stream_feed(spark, source), tables, f"{scratch}/checkpoints")
    measures = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
    assert rows_of(tables.national_summary.read(spark), "datetime", *measures) == [
        ("2022-03-01", 51, 201, 1, 141, 9), ("2022-03-02", 12, 107, 0, 90, 5)]
    assert rows_of(tables.province_snapshot.read(spark), "datetime", "locationId", "confirmedCount") == [
        ("2022-03-01", 1, 100), ("2022-03-01", 2, 51), ("2022-03-02", 1, 107)]
    assert rows_of(tables.national_trend.read(spark), "dateId", "confirmedIncr") == [
        ("20220228", 4), ("20220301", 15), ("20220302", 7)]
    ranked = [tuple(r) for r in regions.imported_ranking(tables.imported_totals.read(spark)).collect()]
    assert ranked == [("2022-03-01", "Alpha", 1, 14), ("2022-03-02", "Alpha", 1, 11), ("2022-03-01", "Beta", 2, 9)]


def test_append_and_complete_modes(spark, scratch):
    source = f"{scratch}/source"
    envelope(spark, REGION_LINES, topic="case_reports").write.parquet(source)
    await_all([region_job.start_snapshot_log(stream_feed(spark, source), f"{scratch}/log", f"{scratch}/ck1")])
    assert spark.read.parquet(f"{scratch}/log").count() == 4
    from caseflow.sinks.append_table import BatchAppendTable

    emissions = BatchAppendTable(f"{scratch}/emissions", "dateId string, confirmedIncr bigint, "
                                 "confirmedCount bigint, suspectedCount bigint, curedCount bigint, deadCount bigint")
    await_all([region_job.start_trend_emissions(stream_feed(spark, source), emissions, f"{scratch}/ck2")])
    assert rows_of(emissions.read(spark), "dateId", "confirmedCount") == [
        ("20220228", 94), ("20220301", 250), ("20220302", 107)]


def test_region_intake_quarantines_and_keeps_history_text(spark, data_dir, scratch):
    feed_path = f"{data_dir}/odd/region_feed.parquet"
    tables = region_job.RegionTables(f"{scratch}/tables")
    region_job.run_region_job(stream_feed(spark, feed_path), tables, f"{scratch}/ck")
    feed = read_feed(spark, feed_path)
    classified = parsing.classify_region(feed)
    assert rows_of(tables.rejects(spark), "partition", "offset", "reason") == rows_of(
        parsing.region_rejects(classified), "partition", "offset", "reason")
    provinces = regions.province_filter(parsing.region_reports(classified))
    assert rows_of(tables.history_rejects(spark), "partition", "offset", "statisticsData", "reason") == rows_of(
        parsing.history_rejects(parsing.classify_history(provinces)), "partition", "offset", "statisticsData",
        "reason")
    batch_trend = regions.national_trend(regions.history_unnest(provinces)).where("dateId IS NOT NULL")
    assert rows_of(tables.national_trend.read(spark), "dateId", "confirmedIncr", "deadCount") == rows_of(
        batch_trend, "dateId", "confirmedIncr", "deadCount")
