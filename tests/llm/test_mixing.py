"""Mixing by a curriculum, on small tables made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import mixing
from caseflow.llm.ranges import running_totals

SCHEDULE = "source string, schedule array<struct<time:double,weight:double>>"


def _plan(spark, rows, schedules, **options):
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    return mixing.curriculum(sized, spark.createDataFrame(schedules, SCHEDULE), **options).collect()


def test_running_totals_equal_a_plain_sum(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), None if g == 0 else f"g{g}", int(a)) for i, (g, a) in enumerate(zip(rng.choice(5, 500, p=[0.1, 0.6, 0.1, 0.1, 0.1]), rng.integers(0, 9, 500)))]
    table = spark.createDataFrame(rows, "id long, name string, amount long")
    for nulls_last in (False, True):
        names = sorted({r[1] for r in rows}, key=lambda n: ((n is None) == nulls_last, n or ""))
        so_far, want = dict.fromkeys(names, 0), {}
        for i, name, amount in rows:
            want[i] = (so_far[name], sum(r[2] for r in rows if r[1] == name), names.index(name))
            so_far[name] += amount
        found = running_totals(table, "name", ["id"], "amount", nulls_last=nulls_last).collect()
        assert {r["id"]: (r["before"], r["group_total"], r["group_number"]) for r in found} == want


def test_targets_are_reshared_until_none_is_above_its_limit(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 890, 1.0), ("d", 0, 4.0), ("e", 50, 0.0)], "source string, source_size long, weight double")
    found = {r["source"]: r["target"] for r in mixing.with_targets(sources, 1050).collect()}
    assert found == pytest.approx({"a": 30, "b": 300, "c": 720, "d": 0, "e": 0})
    assert sum(r["target"] for r in mixing.with_targets(sources, 10**6).collect()) == 30 + 300 + 3 * 890


def test_the_mix_follows_the_schedules_at_every_moment(spark):
    rows = [(i, "early" if i % 2 else "late", 10) for i in range(4000)]
    plan = _plan(spark, rows, [("early", [(0.0, 1.0), (1.0, 0.0)]), ("late", [(0.0, 0.0), (1.0, 1.0)])])
    positions = [r["position"] for r in plan]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    for start in (0.0, 0.3, 0.7):
        part = [r for r in plan if start <= r["position"] < start + 0.1]
        share = sum(r["source"] == "early" for r in part) / len(part)
        assert abs(share - (0.95 - start)) < 0.03


def test_every_document_is_used_up_to_three_times_and_sources_meet_their_targets(spark):
    rows = [(i, None if i % 3 == 0 else "x", i % 7) for i in range(60)] + [(5, "x", 4), (None, "x", 3), (100, "no schedule", 9), (101, "long", 500), (102, "empty", 0)]
    level = [(0.0, 1.0), (1.0, 1.0)]
    plan = _plan(spark, rows, [(None, [(0.0, 9.0), (1.0, 9.0)]), ("x", level), ("long", level), ("empty", level)], budget=700.0)
    assert sum(r["copy"] is None or r["copy"] == 0 for r in plan) == len(rows)
    for source in (None, "x", "long", "no schedule", "empty"):
        part = [r for r in plan if r["source"] == source]
        assert abs(sum(r["words"] for r in part) - part[0]["target"]) <= 0.5
        assert all(r["taken"] <= 3 * r["size"] and (r["copy"] or 0) < 3 for r in part)
    assert [r["position"] for r in plan if r["source"] == "no schedule"] == [None]
    again = _plan(spark, rows[::-1], [(None, [(0.0, 9.0), (1.0, 9.0)]), ("x", level), ("long", level), ("empty", level)], budget=700.0)
    assert sorted(map(str, again)) == sorted(map(str, plan))


def test_positions_invert_the_accumulated_schedule(spark):
    knots = [(0.0, 0.0), (1.0, 2.0), (1.0, 5.0), (2.0, 0.0), (3.0, 0.0), (4.0, -1.0), (5.0, 3.0)]
    area = lambda t: np.trapezoid(np.interp(grid := np.linspace(0, t, 20001), [k[0] + 1e-9 * i for i, k in enumerate(knots)], [max(k[1], 0) for k in knots]), grid)
    table = spark.createDataFrame([(knots, float(area(t)), t) for t in (0.0, 0.5, 0.99, 1.5, 4.5, 5.0)], "s array<struct<time:double,weight:double>>, demand double, want double")
    for row in table.select("want", mixing.position_of(F.col("demand"), mixing.accumulated(F.col("s"))).alias("found")).collect():
        assert row["found"] == pytest.approx(row["want"], abs=2e-2)


def test_words_are_parted_by_ascii_white_space_only(spark):
    texts = ["a b\tc\n\nd", " x　y z", "", None, " \x0b\x0c\r ", "w " * 5000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count("text")).collect()
    assert [r[0] for r in rows] == [4, 2, 0, 0, 0, 5000]


def test_no_documents_give_an_empty_curriculum(spark):
    assert _plan(spark, [], []) == [] == _plan(spark, [], [("x", [(0.0, 1.0), (1.0, 1.0)])])
