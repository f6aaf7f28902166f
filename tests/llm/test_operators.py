"""Each operator on small tables made up for the test, odd rows included, against plain versions."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import bpe, licenses, packing, pii, quality, quotations, simhash, syncmers, topk, warc

TEXTS = ["", None, "one", "The cat sat on the mat, and the dog ran.", "The cat sat on the mat, and the dog ran.",
         "Ünïcode ΣΑΣ ＡＢ 1234 <|endoftext|> \x1c x", "word " * 3000, " \n\t "]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, "no id", "kept")], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)


def test_encoding_and_decoding_equal_the_library(docs, tokenizer):
    from tokenizers import Tokenizer

    library, source = Tokenizer.from_file(tokenizer), bpe.read_tokenizer(tokenizer)
    rows = bpe.decode(bpe.encode(docs, source), source).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_packing_places_every_piece_once_without_gaps(docs, tokenizer):
    source = bpe.read_tokenizer(tokenizer)
    rows = packing.pack_documents(docs.where("doc_id is not null"), source, capacity=64).collect()
    assert sum(r["length"] for r in rows) == sum(len(r["ids"]) + 1 for r in bpe.encode(docs.where("doc_id is not null"), source).collect())
    bins = {}
    for row in rows:
        bins.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in bins.values():
        ends = np.cumsum([0] + [length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    empty = next(r for r in rows if r["doc_id"] == 0)
    assert (empty["length"], empty["ids_crc32"]) == (1, zlib.crc32((1).to_bytes(4, "little")))


def test_near_duplicate_groups_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 12)]
    prints = sorted({b ^ sum(1 << int(bit) for bit in rng.choice(63, int(n), replace=False)) for b in base for n in rng.integers(0, 6, 12)})
    links = simhash.close_links(spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long"), 4)
    found = {r["node"]: r["component"] for r in simhash.connected_components(links, "left", "right").collect()}
    want = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    want[i] = want[j] = min(want[i], want[j])
    assert [found.get(i, i) for i in range(len(prints))] == want


def test_one_document_of_each_group_stays(docs):
    kept = simhash.without_near_duplicates(docs)
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect()) == [(False, i) for i in (0, 2, 3, 5, 6)] + [(True, None)]
    assert kept.columns == docs.columns


def test_quality_separates_held_out_texts(spark):
    rows = [(i, ("a calm and useful sentence %d" if i % 2 else "buy!!! now!!! %d") % i, i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality.fit(table.where("doc_id < 300"), "doc_id", "text", "label")
    scores = quality.score(table.where("doc_id >= 300"), weights).collect()
    assert all((r["score"] > 0.5) == (r["label"] == 1) for r in scores)


def test_only_the_sample_is_moved_for_training(spark):
    rows = spark.range(1000).select(F.xxhash64("id").alias("order"), F.col("id").cast("string").alias("text"))
    want = sorted(r["order"] for r in rows.collect())[:50]
    assert sorted(r["order"] for r in quality.sample(rows, "text", 50).collect()) == want
    assert quality.sample(rows.where("false"), "text", 50).count() == 0


def test_quality_of_odd_texts(docs):
    rows = quality.score(docs, np.zeros(1 << quality.WEIGHT_BITS, "<f4"), name="quality").collect()
    assert len(rows) == len(TEXTS) + 1 and {r["quality"] for r in rows} == {0.5}


def test_surrogates_are_consistent_and_different(spark):
    # All names, addresses and numbers here are made up for the test.
    texts = ["Mail ann@mail.example.com. Mrs. Ann Lee", "ANN@mail.example.com or bob@mail.example.com", "843-555-7672", "+1 (843) 555-7672", "clean text", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in pii.replace_entities(table).collect()}
    assert [rows[i]["text"] for i in (4, 5, 6)] == texts[4:]
    first, second = rows[0]["text"].split()[1].rstrip("."), rows[1]["text"].split()
    assert first == second[0].lower() != second[2] and "ann@" not in first
    assert rows[2]["text"][-8:] == rows[3]["text"][-8:] != "555-7672"
    assert rows[0]["text"].split()[2] == "Mrs." and [rows[i]["entities"] for i in range(4)] == [3, 2, 1, 1]


def test_names_are_replaced_at_every_mention(spark):
    # All names here are made up for the test.
    texts = ["Mrs. Ann Lee came late. Lee said that Ann was ill. LEE left.", "Mr. J. Smith met Dr. Jane Smith. J. Smith left.", "Frau Anna Maria Schmidt und Herr Prof. Dr. von Berg",
             "Mr. B. He left.", "Lee and Ann have no title here"]
    rows = {r["doc_id"]: r for r in pii.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    first, second, third = (re.findall(r"[\w-]+", rows[i]["text"]) for i in range(3))
    assert first[1] == first[8] != "Ann" and first[2] == first[5] == first[11].capitalize() != "Lee" and first[11].isupper()
    assert second[1] == second[7] != "J" and second[2] == second[6] == second[8] != "Smith" and second[5] != "Jane"
    assert not {"Anna", "Maria", "Schmidt", "Berg"} & set(third) and third[4:9] == ["und", "Herr", "Prof", "Dr", "von"]
    assert [rows[i]["text"] for i in (3, 4)] == texts[3:] and [rows[i]["entities"] for i in range(5)] == [5, 6, 4, 0, 0]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    matrix = rng.integers(-5, 6, (300, 6))
    matrix[100:150] = matrix[0]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(300, None), (None, [1] * 6), (301, [1, None])]
    found = topk.top_k(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 10 == 0, 4).collect()
    want = set()
    for q in range(0, 300, 10):
        scores = matrix @ matrix[q]
        best = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != q][:4]
        want |= {(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_archives_keep_each_payload_once(spark, scratch):
    rows = [(1, "http://a", "same"), (2, "http://b\r\nX: y", "same"), (3, None, "WARC/1.1\r\n\r\nü"), (4, "u", None), (5, "u", ""), (None, "u", "alone")]
    warc.write_archives(spark.createDataFrame(rows, "record_id long, url string, payload string"), f"{scratch}/w")
    found = {r["record_id"]: r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert {i: (r["record_type"], r["refers_to"], r["payload"]) for i, r in found.items()} == {
        1: ("revisit", 2, None), 2: ("response", None, "same"), 3: ("response", None, rows[2][2]),
        4: ("revisit", 5, None), 5: ("response", None, ""), None: ("response", None, "alone"),
    }
    assert found[1]["payload_bytes"] == 4


def test_fingerprints_of_next_and_edited_texts(docs):
    table = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    following = {r["doc_id"]: r["next_text"] for r in syncmers.with_next(table, "doc_id", ["text"]).collect()}
    assert following == {i: (TEXTS[i - 1] or "") for i in range(len(TEXTS))}
    sketches = {r["doc_id"]: r["s"] for r in table.select("doc_id", syncmers.sketch("text").alias("s")).collect()}
    assert sketches[0] == sketches[1] == sketches[7] == [] and sketches[3] == sketches[4] and len(sketches[2]) == 1


def test_fingerprints_show_small_edits_of_long_texts_and_where_passages_moved(spark):
    words = [f"w{i}" for i in range(5000)]
    edited = words[:2500] + ["new"] * 10 + words[2510:]
    moved = ["start"] * 7 + words[4000:4200] + ["end"]
    table = spark.createDataFrame([(" ".join(words), " ".join(edited), " ".join(moved), "again " * 3000)], "a string, b string, c string, d string")
    prints = table.select(*[syncmers.sketch(c).alias(c) for c in "abcd"])
    a, b, c, d = (F.col(name) for name in "abcd")
    row = prints.select(
        syncmers.likeness(a, b).alias("near"), syncmers.shared_passages(a, b).alias("kept"), syncmers.shared_passages(a, c).alias("moved"),
        syncmers.shared_passages(d, d).alias("repeated"), syncmers.shared_passages(a, d).alias("none"),
    ).first()
    assert 0.99 < row["near"] < 1
    assert [tuple(p) for p in row["kept"]][0][:2] == (0, 0) and len(row["kept"]) == 2 and 4980 <= sum(p["words"] for p in row["kept"]) <= 4990
    (place, other_place, size), = row["moved"]
    assert place - other_place == 4000 - 7 and 198 <= size <= 200
    assert [tuple(p) for p in row["repeated"]] == [(0, 0, 3000)] and row["none"] == []


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("a/x.py", "code"), ("a/b/c/y.py", None), ("a/b/own.py", "# Licensed under CC BY-NC 4.0.\ncode"), ("z.py", "a license to fish and to sail on the wide open sea"), (None, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string"))
    assert {r["path"]: r["license"] for r in found.collect()} == {
        "a/LICENSE": "MIT", "a/b/COPYING": "Apache-2.0", "a/x.py": "MIT", "a/b/c/y.py": "Apache-2.0", "a/b/own.py": "CC-BY-NC-4.0", "z.py": None, None: None,
    }


def test_whole_licence_texts_and_headings_are_recognised(spark):
    owner = "Copyright (c) 2020 Some Owner\n\n"
    texts = {name: (licenses.TEXTS / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause", "BSD-2-Clause", "ISC")}
    rows = [(f"{name}/LICENSE", owner + text) for name, text in texts.items()] + [(f"{name}/a.py", "code") for name in texts]
    rows += [("h/LICENSE", "MIT License"), ("c.c", "/* " + owner + texts["BSD-3-Clause"] + "*/\nint x;"), ("p.py", "# " + texts["MIT"].replace("\n", "\n# ") + "\nx = 1")]
    found = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {f"{n}/{f}": n for n in texts for f in ("LICENSE", "a.py")} | {"h/LICENSE": "MIT", "c.c": "BSD-3-Clause", "p.py": "MIT"}


def test_replies_are_linked_by_their_quotations(spark):
    # Messages made up for the test.
    rows = [(1, 1, "Shall we meet?"), (2, 2, "On Monday they wrote:\n> Shall  we\n> meet?\n\nYes, at noon."),
            (3, 3, "> Yes, at noon.\n>> Shall we meet?\nFine."), (4, 4, "Something else"), (5, 5, None)]
    found = quotations.linked_conversations(spark.createDataFrame(rows, "message_id long, sent long, text string"))
    assert [(r["message_id"], r["reply_to"], r["conversation"], r["depth"], r["text"]) for r in found.orderBy("message_id").collect()] == [
        (1, None, 1, 0, "Shall we meet?"), (2, 1, 1, 1, "Yes, at noon."), (3, 2, 1, 2, "Fine."), (4, None, 4, 0, "Something else"), (5, None, 5, 0, None),
    ]


def test_replies_to_repeated_texts_stay_in_their_conversation(spark):
    # Messages made up for the test.
    rows = [(1, "Is the red boat sold?"), (2, "Where is the key?"), (3, "> Is the red boat sold?\nThanks"), (4, "> Where is the key?\nThanks"),
            (5, "> Thanks\n>> Is the red boat sold?\nWelcome"), (6, "> Thanks\n>> Where is the key?\nWelcome"), (7, "> Thanks\nBye"),
            (8, "Hello\n\nThanks"), (9, "Thanks"), (10, "> Hello\n>\n> Thanks\nSee you")]
    found = quotations.linked_conversations(spark.createDataFrame([(i, i, text) for i, text in rows], "message_id long, sent long, text string"))
    assert {r["message_id"]: (r["reply_to"], r["conversation"]) for r in found.collect()} == {
        1: (None, 1), 2: (None, 2), 3: (1, 1), 4: (2, 2), 5: (3, 1), 6: (4, 2), 7: (4, 2), 8: (None, 8), 9: (None, 9), 10: (8, 8),
    }


def test_long_chains_of_replies_reach_their_first_message(spark):
    links = [(i, i - 1) for i in range(1, 40)] + [(100, 0), (202, 201), (201, 200)]
    found = quotations.conversation_roots(spark.createDataFrame(links, "message long, parent long")).collect()
    want = {i: (0, i) for i in range(1, 40)} | {100: (0, 1), 201: (200, 1), 202: (200, 2)}
    assert len(found) == len(want) and {r["message"]: (r["root"], r["depth"]) for r in found} == want


def test_empty_tables_give_empty_results(docs, tokenizer):
    none, source = docs.where("false"), bpe.read_tokenizer(tokenizer)
    assert bpe.encode(none, source).count() == packing.pack_documents(none, source).count() == simhash.near_duplicates(none).count() == 0
    assert pii.replace_entities(none).count() == syncmers.with_next(none, "doc_id", ["text"]).count() == 0


def test_payload_digest_is_base_32(spark):
    import base64

    want = base64.b32encode(hashlib.sha1(b"abc").digest()).decode()
    assert spark.range(1).select(warc.payload_digest(F.lit("abc"))).first()[0] == want
