"""Ledger lookups, resume filtering, offset ranges and commits; keyed and append sinks.

Ledger rows and balances here are made up for the test.
"""

from feed_rows import envelope, rows_of

from caseflow.operators import offsets, supplies
from caseflow.sinks.append_table import BatchAppendTable
from caseflow.sinks.keyed_table import KeyedTable

LEDGER_DDL = "topic string, partition int, groupid string, offset bigint"


def ledger(spark):
    return spark.createDataFrame(
        [
            ("s", 0, "g", 2),
            ("s", 1, "g", 3000000000),
            ("S", 0, "g", 9),          # differs from the topic only in case
            ("s", 7, "g", 1),          # a partition the feed does not have
            ("s", 0, "other", 0),      # another consumer group
            ("r", 0, "g", 5),          # another topic
        ],
        LEDGER_DDL,
    )


def feed(spark):
    part0 = envelope(spark, ["a", "b", "c", "d"], topic="s", partition=0)
    part1 = envelope(spark, ["e", "f"], topic="s", partition=1, first_offset=2999999999)
    part2 = envelope(spark, ["g"], topic="s", partition=2, first_offset=10)
    return part0.unionByName(part1).unionByName(part2)


def test_offset_lookup_matches_group_and_topic_exactly(spark):
    assert rows_of(offsets.offset_lookup(ledger(spark), "g", "s"), "partition", "offset") == [
        (0, 2), (1, 3000000000), (7, 1)
    ]


def test_resume_keeps_records_at_or_after_stored_offsets(spark):
    resumed = offsets.resume_from_offsets(feed(spark), ledger(spark), "g", "s")
    assert rows_of(resumed, "partition", "offset") == [(0, 2), (0, 3), (1, 3000000000), (2, 10)]


def test_offset_ranges_and_commit(spark):
    ranges = offsets.offset_ranges(feed(spark))
    assert rows_of(ranges, "partition", "from_offset", "until_offset") == [
        (0, 0, 4), (1, 2999999999, 3000000001), (2, 10, 11)
    ]
    committed = offsets.offset_commit(ledger(spark), ranges, "g")
    assert rows_of(committed, "topic", "partition", "groupid", "offset") == sorted([
        ("s", 0, "g", 4), ("s", 1, "g", 3000000001), ("s", 2, "g", 11),
        ("S", 0, "g", 9), ("s", 7, "g", 1), ("s", 0, "other", 0), ("r", 0, "g", 5),
    ])


def test_nonempty_batch_guard(spark):
    assert [tuple(r) for r in offsets.nonempty_batch_guard(feed(spark)).collect()] == [(7, True)]
    empty = feed(spark).where("offset < 0")
    assert [tuple(r) for r in offsets.nonempty_batch_guard(empty).collect()] == [(0, False)]


BALANCE_DDL = "name string, cg bigint, xb bigint, jz bigint, xh bigint, xq bigint, kc bigint"


def test_merge_balances_replaces_whole_rows(spark):
    stored = spark.createDataFrame(
        [("a", 1, 1, 1, -1, -1, 99), ("b", None, 2, 0, 0, 0, 2)],
        "name string, cg int, xb int, jz int, xh int, xq int, kc int",
    )
    fresh = spark.createDataFrame([("a", 5, 0, 0, 0, 0, 5), (None, 1, 0, 0, 0, 0, 1), ("c", 0, 0, 0, -2, 0, -2)],
                                  BALANCE_DDL)
    merged = rows_of(supplies.merge_balances(stored, fresh), "name", "cg", "kc")
    assert merged == [("a", 5, 5), ("b", None, 2), ("c", 0, -2)]


def test_keyed_table_upsert_is_idempotent_and_refuses_null_keys(spark, scratch):
    table = KeyedTable(f"{scratch}/balances", ["name"], BALANCE_DDL, files=4)
    first = spark.createDataFrame([("a", 1, 0, 0, 0, 0, 1), ("b", 2, 0, 0, 0, 0, 2), (None, 9, 0, 0, 0, 0, 9)],
                                  BALANCE_DDL)
    table.upsert(first, batch_id=0, stream_tag="t")
    table.upsert(first, batch_id=0, stream_tag="t")  # a replayed batch
    assert rows_of(table.read(spark), "name", "cg") == [("a", 1), ("b", 2)]
    second = spark.createDataFrame([("b", 7, 0, 0, 0, 0, 7), ("c", 3, 0, 0, 0, 0, 3)], BALANCE_DDL)
    table.upsert(second, batch_id=1, stream_tag="t")
    table.upsert(second, batch_id=2, stream_tag="t")  # the same rows written again
    assert rows_of(table.read(spark), "name", "cg") == [("a", 1), ("b", 7), ("c", 3)]
    assert table.refused(first).count() == 1


def test_a_replayed_batch_changes_nothing(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ["name"], BALANCE_DDL, files=2)
    table.upsert(spark.createDataFrame([("a", 1, 0, 0, 0, 0, 1)], BALANCE_DDL), batch_id=0, stream_tag="t")
    batch = spark.createDataFrame([("a", 2, 0, 0, 0, 0, 2)], BALANCE_DDL)
    table.upsert(batch, batch_id=1, stream_tag="t")
    # A replay of batch 1 whose rows differ (they cannot, for a replay) must not be written.
    table.upsert(spark.createDataFrame([("z", 5, 0, 0, 0, 0, 5)], BALANCE_DDL), batch_id=1, stream_tag="t")
    assert rows_of(table.read(spark), "name", "cg") == [("a", 2)]


def test_batches_may_differ_in_their_number_of_files(spark, scratch):
    rows = spark.createDataFrame([(str(i), i, 0, 0, 0, 0, i) for i in range(8)], BALANCE_DDL)
    KeyedTable(f"{scratch}/t", ["name"], BALANCE_DDL, files=4).upsert(rows)
    wider = KeyedTable(f"{scratch}/t", ["name"], BALANCE_DDL, files=64)
    wider.upsert(rows.where("name < '4'").withColumn("cg", rows["cg"] + 10))
    assert rows_of(wider.read(spark), "name", "cg") == [(str(i), i + 10 if i < 4 else i) for i in range(8)]


def test_keyed_table_empty_before_first_write(spark, scratch):
    table = KeyedTable(f"{scratch}/none", ["name"], BALANCE_DDL)
    assert table.read(spark).count() == 0
    assert table.read(spark).columns == ["name", "cg", "xb", "jz", "xh", "xq", "kc"]


def test_batch_append_table_writes_each_batch_once(spark, scratch):
    table = BatchAppendTable(f"{scratch}/audit", "topic string, partition int, offset bigint")
    rows = spark.createDataFrame([("s", 0, 1), ("s", 0, 2)], "topic string, partition int, offset bigint")
    table.append(rows, 0)
    table.append(rows, 0)
    table.append(rows.limit(1), 1)
    assert table.read(spark).count() == 3
    assert rows_of(table.read(spark, with_batch=True), "batch_id", "offset") == [(0, 1), (0, 2), (1, 1)]


def test_ledger_lag_and_reject_summary(spark):
    from caseflow.functions import parsing
    from caseflow.operators import monitoring

    lag = monitoring.ledger_lag(feed(spark), ledger(spark))
    assert rows_of(lag, "groupid", "topic", "partition", "lag") == sorted([
        ("g", "s", 0, 2), ("g", "s", 1, 1), ("other", "s", 0, 4)])
    bad = envelope(spark, ["{bad", None, '{"from":"x","count":1}', '{"from":"采购","count":1}'])
    summary = monitoring.reject_summary({"supply": parsing.supply_rejects(parsing.classify_supply(bad))})
    assert rows_of(summary, "feed", "reason", "records") == [
        ("supply", "not a JSON object", 1), ("supply", "null value", 1), ("supply", "unknown kind", 1)]
