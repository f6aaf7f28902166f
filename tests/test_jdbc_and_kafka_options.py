"""Statements and options for external systems, checked as text (no server runs here)."""

import json

from caseflow.operators.offsets import subscription_starts
from caseflow.sources.feeds import starting_offsets_json

BALANCE_DDL = "name string, cg bigint, xb bigint, jz bigint, xh bigint, xq bigint, kc bigint"


def test_starting_offsets_name_every_partition(spark):
    feed = spark.createDataFrame(
        [("relief_supplies", 0, 7), ("relief_supplies", 1, 3), ("relief_supplies", 2, 1), ("relief_supplies", 3, 8), ("other", 4, 1)],
        "topic string, partition int, offset bigint",
    )
    ledger = spark.createDataFrame(
        [("relief_supplies", 0, "g", 5), ("relief_supplies", 2, "g", 3000000000), ("relief_supplies", 9, "g", 1),
         ("relief_supplies", 1, "g", None), ("Relief_supplies", 3, "g", 2), ("relief_supplies", 3, "G", 2)],
        "topic string, partition int, groupid string, offset bigint",
    )
    starts = subscription_starts(feed, ledger, "g", "relief_supplies")
    offsets = json.loads(starting_offsets_json(starts, "relief_supplies"))
    assert offsets == {"relief_supplies": {"0": 5, "1": 0, "2": 3000000000, "3": 9}}
