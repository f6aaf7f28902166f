"""Lexical search against scoring every document, on small tables made up for the test."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from caseflow.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return Counter(TERM.findall((text or "").translate(SMALL)))


def _plain_search(docs, queries, k):
    held = [(key, _terms(text)) for key, text in docs]
    documents, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    frequency = Counter(term for _, c in held for term in c)
    rows = []
    for name, text in queries:
        scores = []
        for key, counts in held:
            norm = 25 + 75 * counts.total() * documents // max(length, 1)
            score = sum(
                times * math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[term] + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 8 * norm))
                for term, times in _terms(text).items()
            )
            if score > 0 and key is not None:
                scores.append((-score, key))
        rows += [(name, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k])]
    return rows


@pytest.mark.parametrize("coordinates", [4, 1024])
def test_results_equal_scoring_every_document(spark, monkeypatch, coordinates):
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 3)
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(300)] + ["Ünï", "ＡＢ", "x y", "É"]
    text = lambda size: " ".join(rng.choice(words, size, p=(p := 1 / np.arange(1, len(words) + 1)) / p.sum()))
    docs = [(i, text(int(rng.integers(0, 60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "W1 " * 3000), (None, "w7 w8"), *[(500 + i, docs[3][1].upper()) for i in range(20)]]
    queries = [(i, text(6)) for i in range(7)] + [(7, docs[3][1]), (8, None), (9, "nowhere"), (10, "W1,w1;w2"), (None, "w3")]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((docs, "doc_id long, text string"), (queries, "item long, text string"))]
    found = lexical.search(
        lexical.build_index(tables[0], coordinates=coordinates), lexical.build_index(tables[1], "item", coordinates=coordinates), 5, coordinates
    )
    assert found.columns == ["item", "rank", "doc_id", "score"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, _plain_search(docs, queries, 5)))


def test_empty_tables_give_no_results(spark):
    some = lexical.build_index(spark.createDataFrame([(1, "a")], "id long, text string"), "id")
    none = lexical.build_index(spark.createDataFrame([], "doc_id long, text string"))
    assert lexical.search(none, some).count() == lexical.search(some, none).count() == 0
