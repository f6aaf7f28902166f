"""Groups that hold most of the rows, on tables made up for the test."""

import time

import numpy as np
from pyspark.sql import functions as F

from caseflow.llm import components, quotations, simhash


def _groups(links, count):
    label = list(range(count))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in links:
        a, b = sorted((root(int(a)), root(int(b))))
        label[b] = a
    return [root(i) for i in range(count)]


def test_bucket_links_connect_the_same_groups_as_all_pairs():
    rng = np.random.default_rng(3)
    for spread in (3, 6, 9, 14):
        bucket = np.sort(rng.integers(0, 6, 400))
        bucket = np.unique(bucket, return_inverse=True)[1]
        flips = (rng.random((400, 37)) < spread / 37).astype(np.uint64) << np.arange(37, dtype=np.uint64)
        prints = flips.sum(axis=1, dtype=np.uint64)
        close = np.bitwise_count(prints[:, None] ^ prints) <= 4
        want = np.argwhere(close & (bucket[:, None] == bucket))
        found = list(zip(*simhash.bucket_links(bucket, prints, 4)))
        assert _groups(found, 400) == _groups(want, 400)
        assert len(found) < len(want) and all(close[a, b] and bucket[a] == bucket[b] for a, b in found)


def test_a_large_bucket_of_near_copies_needs_no_comparison_of_all_pairs():
    rng = np.random.default_rng(5)
    flips = np.uint64(1) << rng.integers(0, 37, (300_000, 4)).astype(np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(flips, axis=1))
    started = time.process_time()
    left, right = simhash.bucket_links(np.zeros(len(prints), np.int64), prints, 4)
    # All pairs would take minutes.
    assert time.process_time() - started < 30
    assert len(prints) > 50_000 and len(left) < 4 * len(prints)


def test_a_node_with_most_links_keeps_its_component(spark):
    star = spark.range(1, 20_000).select(F.lit(7_000).cast("long").alias("a"), F.col("id").alias("b"))
    chain = spark.range(30_000, 30_050).select("id", F.col("id") + 1)
    found = components.connected_components(star.union(chain), "a", "b")
    counts = {r["component"]: r["count"] for r in found.groupBy("component").count().collect()}
    assert counts == {1: 19_998, 30_000: 50}


def test_latest_authors_of_a_passage_that_most_messages_share(spark):
    rng = np.random.default_rng(9)
    rows = [((int(i // 2), int(i)), int(level), int(key)) for i, (level, key) in enumerate(zip(rng.integers(0, 3, 4000), rng.choice([1, 2, 3, 40], 4000, p=[0.9, 0.05, 0.04, 0.01])))]
    rows += [((5000, 9000), 0, 77), ((5000, 9000), 1, 77), ((5001, 9001), 1, 77), ((4999, 9002), 1, 77)]
    table = spark.createDataFrame(rows, "place struct<sent:long,key:long>, level int, key long")
    last, want = {}, []
    for place, level, key in sorted(rows, key=lambda r: (r[0], -r[1])):
        if level:
            want.append((place, level, last.get(key)))
        else:
            last[key] = place
    found = [(tuple(r["place"]), r["level"], r["origin"] and tuple(r["origin"])) for r in quotations.latest_authors(table).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
