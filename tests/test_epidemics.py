"""The case forecast against days held back from it, and shortages worked out by hand."""

import datetime as dt

from caseflow.operators import supplies
from caseflow.plans import batch

CURVE = "locationId int, day date, confirmedIncr int, average7 double, growth double"


def test_shortages_end_with_recovery(spark):
    moves = [(1, "a", -5), (1, "a", 4), (3, "a", -2), (4, "a", 9), (6, "a", -7), (1, "b", 1), (2, "b", -1), (2, None, -1)]
    rows = [(dt.datetime(2023, 1, day, 23, 59, 59), name, kc) for day, name, kc in moves]
    routed = spark.createDataFrame(rows, "timestamp timestamp, name string, kc bigint")
    got = supplies.stock_shortages(routed).orderBy("start_day").collect()
    assert [tuple(r) for r in got] == [
        ("a", dt.date(2023, 1, 1), dt.date(2023, 1, 4), -3), ("a", dt.date(2023, 1, 6), None, -1),
    ]


def test_spellings_of_an_item_share_its_stock(spark):
    from caseflow.operators import supplies

    # Items made up for the test.
    names = ["Mask/box", "Mask／box", " Mask/box", "Mask/box (size 3) new", "mask/box", "Hand gel", "Hand gel\u3000", None]
    totals = spark.createDataFrame([(n, *[i] * 6) for i, n in enumerate(names)], "name string, cg long, xb long, jz long, xh long, xq long, kc long")
    found = {r["item"]: (r["spellings"], r["kc"]) for r in supplies.merged_stock(totals).collect()}
    assert found == {"Mask/box": (sorted(names[:4]), 6), "mask/box": (["mask/box"], 4), "Hand gel": (names[5:7], 11)}
