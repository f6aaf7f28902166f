"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf, hashed from its columns. The leaves of a group in order, sixteen at a time, are
hashed to nodes, these again, until one is left: the group's subroot. The subroots of all groups make
a tree of the same kind, whose last node is the root.

Nodes are stored as records from a digest to its children, by height. A request for a leaf is its rank. It
descends from the root: the digit of the rank at each height selects a child, and the children not
selected are collected. Reversed, these segments are the proof, from the leaf up. Requests that
still share a path travel as one row, so no record is asked for by many rows at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.ranges import running_totals
from caseflow.llm.tables import read_table, saved

FANOUT = 16
PATH = "array<struct<before:string,after:string>>"
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*values: Column | str) -> Column:
    """Lower-case hex SHA-256 of ``values``: each ``-`` if null, else its bytes' number, ``:`` and text."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def parent_digest(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def build_trees(leaves: DataFrame, fanout: int = FANOUT) -> tuple[DataFrame, list[DataFrame]]:
    """The subroots of all trees, and the records of every height from 1 up.

    ``leaves`` has ``tree``, ``place`` (from 0, without gaps), ``size`` (the leaves of its tree) and
    ``digest``. A subroot has ``tree``, ``digest`` and its ``height``, 0 for a lone leaf. A record has a
    ``digest`` and its ``children`` in order.
    """
    nodes = leaves.select("tree", "place", "size", "digest")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    subroots, records, height = nodes.where("size = 1").select("tree", "digest", F.lit(0).alias("height")), [], 0
    while largest > 1:
        height, largest = height + 1, -(-largest // fanout)
        run = F.floor(F.col("place") / fanout).alias("place")
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda child: child["digest"])
        above = nodes.where("size > 1").groupBy("tree", run).agg(F.ceil(F.first("size") / fanout).alias("size"), children.alias("children"))
        stored = saved(above.withColumn("digest", parent_digest(F.col("children"))), f"nodes-{height}")
        records.append(stored.select("digest", "children"))
        nodes = stored.drop("children")
        subroots = subroots.union(nodes.where("size = 1").select("tree", "digest", F.lit(height)))
    return subroots, records


def descend(starts: DataFrame, records: list[DataFrame], requests: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``requests`` (``tree``, ``place`` and further columns) with their ``start`` and the ``path`` from there.

    ``starts`` has the node at which each tree begins: ``tree``, ``digest``, ``height`` and the ``path`` that
    led to it. A path is an array of segments from the top down; each holds the digests ``before``
    and ``after`` the selected child, as text. Requests beyond a tree's leaves are left out.
    """
    starts = starts.select("tree", "digest", "height", F.col("digest").alias("start"), "path")
    wanted = [requests]
    for _ in records[1:]:
        wanted.append(wanted[-1].select("tree", F.floor(F.col("place") / fanout).alias("place")).distinct())
    reached = None
    for height in range(len(records), 0, -1):
        here = starts.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "digest", "start", "path")
        here = here if reached is None else here.unionByName(reached)
        # Equal nodes have equal digests and children; one record stands for all of them.
        opened = here.join(records[height - 1].dropDuplicates(["digest"]), "digest").select(
            F.col("tree").alias("_tree"), F.col("place").alias("_place"), "children", "start", "path"
        )
        asked = wanted[height - 1]
        digit = (F.col("place") % fanout).cast("int")
        selected = asked.join(opened, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / fanout) == F.col("_place")))
        segment = F.struct(
            F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
            F.array_join(F.slice("children", digit + 2, F.lit(fanout)), "").alias("after"),
        )
        child = [F.get("children", digit).alias("digest")] if height > 1 else []
        reached = selected.where(digit < F.size("children")).select(*asked.columns, *child, "start", F.concat("path", F.array(segment)).alias("path"))
    lone = requests.where("place = 0").join(starts.where("height = 0").select("tree", "start", "path"), "tree")
    return lone if reached is None else reached.unionByName(lone)


def proof_digest(path: Column | str) -> Column:
    """SHA-256 of all siblings on a ``path``, from the leaf up."""
    return F.sha2(F.array_join(F.transform(F.reverse(path), lambda part: F.concat(part["before"], part["after"])), ""), 256)


def folded(leaf: Column, path: Column | str) -> Column:
    """The root that ``leaf`` leads to with the siblings on ``path``."""
    return F.aggregate(F.reverse(path), leaf, lambda node, part: F.sha2(F.concat(part["before"], node, part["after"]), 256))


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """``leaves`` with their ``subroot``, the ``root`` and the ``path`` that proves each of them.

    The leaves of a ``group`` are ordered by ``order``, nulls first, and then by their digest; groups by their
    names' bytes, null first. Repeated rows are leaves of their own. No rows give no manifest. Columns
    named like those added are replaced.
    """
    named = leaves.drop("subroot", "root", "path")
    row = F.struct(*[F.col(f"`{c}`") for c in named.columns]).alias("row")
    slim = named.select(F.col(group).alias("name"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.lit(1).cast("long").alias("one"), row)
    ranked = running_totals(slim, "name", [F.col("key").asc_nulls_first(), "digest"], "one")
    placed = saved(ranked.select(F.col("group_number").alias("tree"), F.col("before").alias("place"), F.col("group_total").alias("size"), "digest", "row"), "leaves")

    subroots, records = build_trees(placed, fanout)
    subroots = saved(subroots, "subroots")
    groups = F.lit(subroots.count())
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), groups.alias("size"), "digest", "height")
    root, top_records = build_trees(tops, fanout)
    root = saved(root.withColumn("path", F.array().cast(PATH)), "root")
    starts = saved(descend(root, top_records, tops.drop("size"), fanout).drop("tree").withColumnRenamed("place", "tree"), "starts")
    known = root.first()
    proved = descend(starts.drop("start"), records, placed.select("tree", "place", "row"), fanout)
    return proved.select("row.*", F.col("start").alias("subroot"), F.lit(known and known["digest"]).cast("string").alias("root"), "path")


def documents_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the root, after the texts of some have been altered.

    Where 5 divides the CRC-32 of the id, the text's capitals A-Z are made small. Such a document no
    longer leads to the root, unless its text has none.
    """
    docs = read_table(spark, folder, "documents")
    altered = [F.translate("text", CAPITALS, SMALL) if column == "text" else column for column in LEAF_COLUMNS]
    is_altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", digest(*LEAF_COLUMNS).alias("leaf"), F.when(is_altered, digest(*altered)).alias("altered"))
    proved = manifest(leaves, "source", "doc_id")
    result = proved.select(
        "doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"),
        folded(F.coalesce("altered", "leaf"), "path").alias("folded_root"),
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
