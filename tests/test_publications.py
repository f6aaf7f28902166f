"""Tables written by streams: what is shown after failures, replays, many batches and lost tables."""

import json
from datetime import date, datetime, timezone
from types import SimpleNamespace

import pytest
from feed_rows import envelope, rows_of
from pyspark.sql import functions as F
from test_golden import REGION_LINES, SAMPLE_MOVEMENTS

from caseflow.schemas import LEDGER_DDL
from caseflow.sinks.keyed_table import KeyedTable, Part, publish
from caseflow.sources.feeds import stream_feed
from caseflow.streaming import archive, boards, region_job
from caseflow.streaming.positions import PositionListener, end_positions
from caseflow.streaming.runner import await_all

BALANCE = ["name", "cg", "xb", "jz", "xh", "xq", "kc"]


def _table(path, **options):
    return KeyedTable(path, ["k"], "k int, v string", files=1, **options)


def _rows(spark, **values):
    return spark.createDataFrame([(int(k[1:]), v) for k, v in values.items()], "k int, v string")


def _add_movements(spark, source, first, last):
    payloads = [json.dumps({"name": n, "from": k, "count": c}, ensure_ascii=False) for n, k, c in SAMPLE_MOVEMENTS[first:last]]
    envelope(spark, payloads, topic="relief_supplies", first_offset=first).write.mode("append").parquet(source)


def test_a_batch_writes_only_its_changed_rows(spark, scratch):
    table = _table(f"{scratch}/t")
    table.upsert(spark.range(1000).select(F.col("id").cast("int").alias("k"), F.lit("old").alias("v")))
    table.upsert(_rows(spark, k5="new"), batch_id=1)
    before = table.folders(spark)
    table.upsert(_rows(spark, k5="other"), batch_id=1)
    assert table.folders(spark) == before and [spark.read.parquet(f).count() for f in before] == [1000, 1]
    assert rows_of(table.read(spark).where("v <> 'old'"), "k", "v") == [(5, "new")] and table.read(spark).count() == 1000


def test_many_batches_are_merged_into_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr("caseflow.sinks.keyed_table.MERGED_TOGETHER", 3)
    table = _table(f"{scratch}/t")
    for batch in range(14):
        table.upsert(_rows(spark, **{f"k{batch % 5}": str(batch), "k9": str(batch)}), batch, "s")
    # Nine batches, three, and two single ones.
    assert len(table.folders(spark)) == 4
    assert rows_of(table.read(spark), "k", "v") == [(0, "10"), (1, "11"), (2, "12"), (3, "13"), (4, "9"), (9, "13")]
    table.upsert(_rows(spark, k9="replayed"), 13, "s")
    table.merge_all(spark)
    assert len(table.folders(spark)) == 1 and ("9", "13") == tuple(r[0] for r in table.read(spark).where("k in (4, 9)").orderBy("k").select("v").collect())


def test_an_interrupted_merge_or_batch_is_not_shown(spark, scratch):
    table = _table(f"{scratch}/t")
    table.upsert(_rows(spark, k1="a"), 0)
    table.append(_rows(spark, k1="never shown", k2="never shown"), Part(0, 7, "unfinished"))
    assert rows_of(table.read(spark), "k", "v") == [(1, "a")]


class FailingTable(KeyedTable):
    """Fails when it is written, for the test."""

    def append(self, rows, part):
        raise OSError("made up for the test")


def test_a_failure_between_two_tables_changes_neither(spark, scratch):
    one, two = (_table(f"{scratch}/{name}", log=f"{scratch}/log") for name in ("one", "two"))
    publish([(one, _rows(spark, k1="a")), (two, _rows(spark, k1="b"))], 0)
    failing = FailingTable(two.path, two.keys, two.schema, log=two.log)
    with pytest.raises(OSError):
        publish([(one, _rows(spark, k1="new")), (failing, _rows(spark, k1="new"))], 1)
    assert (one.read(spark).first()["v"], two.read(spark).first()["v"]) == ("a", "b")
    publish([(one, _rows(spark, k1="new")), (two, _rows(spark, k1="new"))], 1)
    assert one.read(spark).first() == two.read(spark).first() == (1, "new")
    with pytest.raises(ValueError, match="same log"):
        publish([(one, _rows(spark, k1="x")), (_table(f"{scratch}/three"), _rows(spark, k1="x"))])


def test_boards_are_printed_whole_and_in_order_after_every_batch(spark, scratch):
    source, lines = f"{scratch}/source", []
    tables = region_job.RegionTables(f"{scratch}/tables")
    for first, last in ((0, 5), (5, 9)):
        envelope(spark, REGION_LINES[first:last], topic="case_reports", first_offset=first).write.mode("append").parquet(source)
        await_all([region_job.start_region_intake(stream_feed(spark, source), tables, f"{scratch}/ck")])
        await_all(boards.start_live_boards(spark, tables, f"{scratch}/ck", show=lines.append).values())
    printed = {}
    for line in lines:
        if line.startswith("--------"):
            title = line.strip("- ")
            printed[title] = []
        else:
            printed[title].append(line.split(" | "))
    assert set(printed) == {f"{board}: batch {batch}" for board in boards.BOARDS for batch in (0, 1)}
    ranking = printed["imported_ranking: batch 1"]
    cells = [dict(zip(ranking[0], row)) for row in ranking[1:]]
    assert [(c["datetime"], c["provinceShortName"], c["confirmedCount"], c["position"]) for c in cells] == [
        ("2022-03-01", "Alpha", "14", "1"), ("2022-03-02", "Alpha", "11", "2"), ("2022-03-01", "Beta", "9", "3")]
    # Days that the second batch did not change are printed again.
    assert len(printed["national_trend: batch 1"]) >= len(printed["national_trend: batch 0"]) > 2
    shown = boards.shown_boards(spark, tables)
    assert rows_of(shown.where("board = 'imported_ranking'"), "position", "confirmedCount") == [(1, 14), (2, 11), (3, 9)]
    assert shown.where("board = 'national_trend'").count() == 3


def test_positions_follow_the_progress_of_a_kafka_query(spark, scratch):
    # Progress reports made up for the test.
    def event(batch, ends, query="q"):
        sources = [SimpleNamespace(description="KafkaV2[Subscribe[s]]", endOffset=ends), SimpleNamespace(description="FileStreamSource[x]", endOffset='{"logOffset":3}')]
        return SimpleNamespace(progress=SimpleNamespace(id=query, batchId=batch, sources=sources))

    ledger = KeyedTable(f"{scratch}/ledger", ["topic", "partition", "groupid"], LEDGER_DDL)
    listener = PositionListener(spark, ledger, "g", "q")
    listener.onQueryProgress(event(0, None))
    listener.onQueryProgress(event(0, '{"s":{"0":5,"1":3000000000}}'))
    listener.onQueryProgress(event(1, '{"s":{"0":9}}'))
    listener.onQueryProgress(event(1, '{"s":{"0":9}}'))
    listener.onQueryProgress(event(2, '{"s":{"0":99}}', query="another"))
    assert rows_of(ledger.read(spark), "topic", "partition", "groupid", "offset") == [("s", 0, "g", 9), ("s", 1, "g", 3000000000)]
    assert end_positions(event(0, "null").progress, "g") == []


def test_a_large_day_is_written_by_several_tasks(spark, scratch):
    kept, size = archive.feed_archive(f"{scratch}/archive", files=1), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    # Made-up payloads that hardly compress, 1.3 MB in all.
    messages = spark.range(0, 20_000, 1, 8).select(
        F.lit("s").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(None).cast("binary").alias("key"),
        F.lit(datetime(2023, 5, 1, tzinfo=timezone.utc)).alias("timestamp"), F.sha2(F.col("id").cast("string"), 256).cast("binary").alias("value"),
        F.lit(date(2023, 5, 1)).alias("day"))
    spark.conf.set(size, "256k")
    try:
        kept.upsert(messages)
    finally:
        spark.conf.unset(size)
    stored = kept.read(spark)
    assert stored.exceptAll(messages.select(*stored.columns)).count() == 0 and stored.count() == 20_000
    assert max(r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()) < 10_000


def test_copies_are_dropped_in_more_tasks_when_a_batch_is_larger(spark):
    # Made-up messages of about 1.1 kB, each sent twice.
    once = spark.range(2_000).select(
        F.lit("s").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(None).cast("binary").alias("key"),
        F.lit(datetime(2023, 5, 1, tzinfo=timezone.utc)).alias("timestamp"), F.repeat(F.lit("x"), 1_000).cast("binary").alias("value"))
    kept = archive.unique_messages(once.unionByName(once), task_bytes=100_000)
    assert sorted(kept.collect(), key=lambda r: r["offset"]) == sorted(once.collect(), key=lambda r: r["offset"])
    assert max(r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()) < 100
    assert archive.unique_messages(once.limit(0)).count() == 0
