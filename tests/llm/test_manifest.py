"""The Merkle manifest against a plain version, on small tables made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from caseflow.llm import manifest


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plain_tree(digests, fanout):
    """The root, and the (before, after) siblings of every leaf from the leaf up."""
    proofs, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + fanout] for i in range(0, len(digests), fanout)]
        for leaf, place in enumerate(places):
            places[leaf], at = divmod(place, fanout)
            proofs[leaf].append(("".join(runs[places[leaf]][:at]), "".join(runs[places[leaf]][at + 1:])))
        digests = [_sha("".join(run)) for run in runs]
    return digests[0], proofs


@pytest.mark.parametrize("fanout", [2, 16])
def test_roots_and_proofs_equal_a_plain_tree(spark, fanout):
    sizes = {None: 1, "": 17, "a": 300, "b": 16, "z": 33, "é": 2}
    rows = [(name, i, _sha(f"{name}{i}"), "kept", "kept") for name, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "name string, id long, leaf string, tree string, root string")
    found = manifest.manifest(table, "name", "id", fanout=fanout).collect()
    trees = {name: _plain_tree([_sha(f"{name}{i}") for i in range(size)], fanout) for name, size in sizes.items()}
    root, tops = _plain_tree([trees[name][0] for name in sizes], fanout)
    assert len(found) == len(rows)
    for row in found:
        subroot, proofs = trees[row["name"]]
        want = proofs[row["id"]] + tops[list(sizes).index(row["name"])]
        assert (row["subroot"], row["root"], row["tree"]) == (subroot, root, "kept")
        assert [tuple(part) for part in row["path"]][::-1] == want


def test_a_changed_leaf_does_not_lead_to_the_root(spark):
    table = spark.range(40).select(F.lit("only").alias("name"), "id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proved = manifest.manifest(table, "name", "id")
    row = proved.select(
        F.every(manifest.folded(F.col("leaf"), "path") == F.col("root")), F.some(manifest.folded(F.sha2("leaf", 256), "path") == F.col("root")),
        F.every(F.col("root") == F.col("subroot")), F.countDistinct(manifest.proof_digest("path")),
    ).first()
    assert tuple(row) == (True, False, True, 40)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    leaf = manifest.digest("name", "id", F.lit("text"))
    rows = [("a", 1)] * 40 + [("a", None), (None, None), (None, None)]
    table = spark.createDataFrame(rows, "name string, id long").withColumn("leaf", leaf)
    proved = manifest.manifest(table, "name", "id")
    assert proved.where(manifest.folded(F.col("leaf"), "path") == F.col("root")).count() == len(rows)
    assert manifest.manifest(table.where("false"), "name", "id").count() == 0


def test_leaf_digests_tell_nulls_from_texts(spark):
    rows = spark.createDataFrame([(None, "-"), ("", "ü"), ("1:a", None)], "a string, b string")
    found = [r[0] for r in rows.select(manifest.digest("a", "b", F.lit(12))).collect()]
    assert found == [_sha("-1:-2:12"), _sha("0:2:ü2:12"), _sha("3:1:a-2:12")]
