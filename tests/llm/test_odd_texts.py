"""Texts that repeat a pattern very often, and entities that use up their form. All are made up for the test."""

import re
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from caseflow.llm import pii, quotations, syncmers


def _replaced(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r for r in pii.replace_entities(table).collect()}


def test_long_repeated_patterns_are_replaced(spark):
    many = 100_000
    texts = ["ann@" + "a." * many + "com", "Dr. " * many + "Ann Lee", "Dr. " * many, "Mrs. " + "Ann " * 30_000, "Mr. " + "von " * many + "Lee", "ann@" + "a." * many + "1"]
    rows = _replaced(spark, texts)
    assert [rows[i]["entities"] for i in range(6)] == [1, 2, 0, 30_000, 1, 0]
    assert all(len(rows[i]["text"]) > 0.9 * len(texts[i]) for i in range(6)) and rows[2]["text"] == texts[2]
    assert "Ann" not in rows[1]["text"] and "Ann" not in rows[3]["text"] and "Lee" not in rows[4]["text"]


def test_every_address_of_a_short_form_gets_another_one(spark):
    addresses = [f"{a}@{b}.de" for a, b in product(ascii_lowercase, repeat=2)]
    rows = _replaced(spark, addresses)
    found = {r["text"] for r in rows.values()}
    assert len(found) == len(addresses) and not found & set(addresses) and all(re.fullmatch(r"[a-z]+@[a-z]+\.de", f) for f in found)


def test_a_person_keeps_one_surrogate_whatever_the_title(spark):
    texts = ["Mrs. Jane Smith came.", "Dr. Jane Smith left.", "Prof. SMITH, Jane", "Mr. A. Lee and Mr. B. Lee and Mr. C. Lee", "Mr. Smith Lee", "Jane has no title here"]
    rows = _replaced(spark, texts)
    names = [re.findall(r"[\w-]+", rows[i]["text"]) for i in range(5)]
    assert names[0][1:3] == names[1][1:3] and names[2][1].capitalize() == names[0][2] == names[4][1]
    assert names[0][1] in pii.GIVEN["female latin"].split()
    initials = [names[3][1], names[3][5], names[3][9]]
    assert len(set(initials)) == 3 and all(a != b for a, b in zip(initials, "ABC")) and rows[5]["text"] == texts[5]


def test_texts_that_hold_marks_and_groups_stay_whole(spark):
    texts = ["\x01 $1 \\1 ann@example.com \x01", "$0", "5 apples", None, ""]
    rows = _replaced(spark, texts)
    assert rows[0]["text"].startswith("\x01 $1 \\1 ") and rows[0]["text"].endswith(" \x01") and "ann@" not in rows[0]["text"]
    assert [rows[i]["text"] for i in range(1, 5)] == texts[1:]


def test_columns_of_all_names_are_kept(spark):
    table = spark.createDataFrame([("ann@example.com", 1, "a", "b", 7)], "text string, row int, parts string, rest string, entities int")
    row = pii.replace_entities(table, count="found").first()
    assert (row["row"], row["parts"], row["rest"], row["entities"], row["found"]) == (1, "a", "b", 7, 1)


def test_very_deep_quotations_are_read(spark):
    rows = [(1, "hello there"), (2, ">" * 5000 + " hello there\nyes"), (3, "> " * 100_000), (4, "On " + "x " * 500 + "they wrote:\n> hello there\nok")]
    found = quotations.linked_conversations(spark.createDataFrame([(i, i, t) for i, t in rows], "message_id long, sent long, text string"))
    assert {r["message_id"]: (r["reply_to"], r["text"]) for r in found.collect()} == {1: (None, "hello there"), 2: (1, "yes"), 3: (None, ""), 4: (1, "ok")}


def test_repeated_words_count_in_the_likeness_of_fingerprints(spark):
    row = ("again " * 3000, "again " * 2000 + " ".join(f"w{i}" for i in range(1000)), " ".join(f"v{i}" for i in range(3000)))
    other = " ".join(row[2].split()[:2000] + row[1].split()[2000:])
    prints = spark.createDataFrame([(*row, other)], "a string, b string, c string, d string").select(*[syncmers.sketch(c).alias(c) for c in "abcd"])
    near = prints.select(syncmers.likeness(F.col("a"), F.col("b")), syncmers.likeness(F.col("c"), F.col("d"))).first()
    assert near[0] == pytest.approx(near[1], abs=0.1) and near[0] > 0.4


def test_fingerprints_as_text_show_places(spark):
    texts = ["one two three four five six", "one two three four five six", "zero two three four five six", ""]
    table = spark.createDataFrame([(t,) for t in texts], "text string").select(syncmers.sketch("text").alias("s"))
    found = [(r["s"], r["t"]) for r in table.select("s", syncmers.as_text(F.col("s")).alias("t")).collect()]
    assert found[0][1] == found[1][1] != found[2][1] and found[3] == ([], "")
    for anchors, text in found:
        places = [m.start() for m in re.finditer(r"\.|[0-9A-F]{8}", text)]
        kept = [i for i, at in enumerate(places) if text[at] != "."]
        assert kept == [a["place"] for a in anchors]
