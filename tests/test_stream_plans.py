"""Streaming plans without reference SQL, checked against the feed tables directly."""

from feed_rows import rows_of

from caseflow.functions import parsing
from caseflow.operators import regions
from caseflow.plans import batch, streams
from caseflow.sources.feeds import read_feed

ENVELOPE = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _feed(spark, data_dir, name):
    return read_feed(spark, f"{data_dir}/sf0.001/{name}.parquet")


def test_topic_source_is_an_exact_round_trip(spark, data_dir):
    got = streams.topic_source_plan(spark, f"{data_dir}/sf0.001")
    assert got.columns == ENVELOPE
    want = _feed(spark, data_dir, "region_feed")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_message_audit_holds_every_record_once(spark, data_dir):
    got = streams.message_audit_plan(spark, f"{data_dir}/sf0.001")
    want = _feed(spark, data_dir, "supply_feed")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_rejects_equal_batch_rejects(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for plan, classified, reject in (
        (streams.region_rejects_plan, parsing.classify_region(_feed(spark, data_dir, "region_feed")),
         parsing.region_rejects),
        (streams.supply_rejects_plan, parsing.classify_supply(_feed(spark, data_dir, "supply_feed")),
         parsing.supply_rejects),
    ):
        got = plan(spark, folder)
        assert got.exceptAll(reject(classified)).count() == 0
        assert reject(classified).exceptAll(got).count() == 0


def test_region_job_counts_match_batch_results(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = dict(rows_of(streams.region_job_plan(spark, folder), "result", "rows"))
    reports = batch._reports(spark, folder)
    provinces = regions.province_filter(reports)
    assert counts["national_summary"] == regions.national_summary(provinces).where("datetime IS NOT NULL").count()
    assert counts["national_trend"] == batch.national_trend_plan(spark, folder).where("dateId IS NOT NULL").count()
    assert counts["rejects"] == batch.region_rejects_plan(spark, folder).count()
    assert counts["history_rejects"] == batch.history_rejects_plan(spark, folder).count()


def test_console_keeps_every_row(spark, data_dir):
    shown = streams.console_sink_plan(spark, f"{data_dir}/sf0.001")
    per_batch = rows_of(shown.groupBy("result", "batch_id").count(), "result", "count")
    assert {result for result, _ in per_batch} == {"national_summary", "province_snapshot", "national_trend",
                                                     "imported_totals"}
    trend = batch.national_trend_plan(spark, f"{data_dir}/sf0.001")
    assert dict(per_batch)["national_trend"] == trend.count() > 20


def test_trigger_and_all_results_plans_fill_their_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    supply_rows = batch.supply_balance_plan(spark, folder).where("name IS NOT NULL").count()
    triggered = dict(rows_of(streams.micro_batch_trigger_plan(spark, folder), "result", "rows"))
    assert triggered["supply_balances"] == supply_rows
    every = dict(rows_of(streams.multi_result_start_plan(spark, folder), "result", "rows"))
    assert every["supply_balances"] == supply_rows
    assert every["supply_audit"] == _feed(spark, data_dir, "supply_feed").count()
    assert every["national_summary"] == triggered["national_summary"]
