"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes of the text's
word shingles. To find all pairs within ``d`` bits without comparing everything, the bits are
split into ``d + 3`` blocks. A close pair differs in at most ``d`` of them, so it shares three
blocks whole, and is found where fingerprints are grouped by every choice of three blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.components import connected_components
from caseflow.llm.tables import read_table, saved

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHARED_BLOCKS = 3


def simhash(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 if it has no words.

    Only A-Z are lower-cased, and only the six ASCII white-space characters part words.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
        shingles = zip(bounds[:-words_per_shingle].tolist(), (bounds[words_per_shingle:] - 1).tolist())
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[start:stop], HASH_SEED) for start, stop in shingles]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int32) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (long) of every whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(1).cast(pa.binary()).fill_null(b"")
            prints = [simhash(value.as_py(), words_per_shingle) for value in raw]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=[key, "fingerprint"])

    schema = T.StructType([docs.schema[key], T.StructField("fingerprint", T.LongType())])
    return docs.select(key, text).mapInArrow(run, schema)


def block_masks(max_distance: int) -> list[int]:
    """Bit masks, as signed longs, of every choice of three out of ``max_distance + 3`` blocks."""
    blocks = np.array_split(np.arange(64), max_distance + SHARED_BLOCKS)
    masks = [sum(1 << int(bit) for bit in block) for block in blocks]
    return [total - (1 << 64) if (total := sum(chosen)) >> 63 else total for chosen in combinations(masks, SHARED_BLOCKS)]


def _outside_largest(bucket: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Which rows are not in the largest group of their bucket; ``label`` is a row of the group."""
    largest = np.zeros(int(bucket[-1]) + 1, np.int64)
    np.maximum.at(largest, bucket, np.bincount(label, minlength=len(label)) * len(label) + np.arange(len(label)))
    return label != largest[bucket] % len(label)


def bucket_links(bucket: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that link all close fingerprints of each bucket; rows are sorted by bucket, from 0.

    ``prints`` are unsigned: numpy counts the bits of a signed number's absolute value.

    Pairs that earlier ones already connect are left out, so a dense bucket gives about as
    many pairs as it has rows, and the memory needed stays in proportion to the rows. Nor are the
    rows of a bucket's largest group compared with one another. Near copies soon form such a group, and
    the work then grows with the rows outside it, not with the square of the bucket.
    """
    label = np.arange(len(bucket))
    lefts, rights = [label[:0]], [label[:0]]
    start, stop = np.searchsorted(bucket, bucket), np.searchsorted(bucket, bucket, side="right")
    reach = np.maximum(stop - 1 - label, label - start)
    outside = _outside_largest(bucket, label)
    loose, shift = np.flatnonzero(outside), 1
    while len(loose := loose[reach[loose] >= shift]):
        before = loose[loose - shift >= start[loose]] - shift
        left = np.concatenate([loose[loose + shift < stop[loose]], before[~outside[before]]])
        left = left[label[left] != label[left + shift]]
        near = left[np.bitwise_count(prints[left] ^ prints[left + shift]) <= max_distance]
        if len(near):
            lefts.append(near)
            rights.append(near + shift)
            while (label[near] != label[near + shift]).any():
                low, high = np.minimum(label[near], label[near + shift]), np.maximum(label[near], label[near + shift])
                target = np.arange(len(bucket))
                np.minimum.at(target, high, low)
                label = target[label]
            outside = _outside_largest(bucket, label)
            loose = np.flatnonzero(outside)
        shift += 1
    return np.concatenate(lefts), np.concatenate(rights)


def close_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``left``, ``right``) that connect all ``node``s whose fingerprints are close.

    ``prints`` has one row (``node``, ``fingerprint``) per different fingerprint.
    """
    choices = [
        F.struct(F.lit(number).cast("byte").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for number, mask in enumerate(block_masks(max_distance))
    ]
    buckets = (
        prints.select("node", "fingerprint", F.inline(F.array(*choices)))
        .repartition("choice", "bits").sortWithinPartitions("choice", "bits", "fingerprint")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: list[np.ndarray]) -> pa.RecordBatch:
            node, value, choice, bits = rows
            changes = (choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])
            bucket = np.concatenate([[0], np.cumsum(changes)])
            left, right = bucket_links(bucket, value.view(np.uint64), max_distance)
            return pa.RecordBatch.from_arrays([pa.array(node[left]), pa.array(node[right])], names=["left", "right"])

        kept: list[np.ndarray] | None = None
        for batch in batches:
            rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            if not len(rows[0]):
                continue
            if kept is not None:
                rows = [np.concatenate(pair) for pair in zip(kept, rows)]
            # The last bucket may go on in the next batch.
            _, _, choice, bits = rows
            others = np.flatnonzero((choice != choice[-1]) | (bits != bits[-1]))
            cut = int(others[-1]) + 1 if len(others) else 0
            if cut:
                yield linked([column[:cut] for column in rows])
            kept = [column[cut:] for column in rows]
        if kept is not None:
            yield linked(kept)

    return buckets.mapInArrow(run, T.StructType([T.StructField(n, prints.schema["node"].dataType) for n in ("left", "right")]))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text",
    words_per_shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    The component is the smallest key reachable over links between fingerprints that differ in
    at most ``max_distance`` bits; texts without words share the fingerprint 0. Rows with a
    null key get the component of their fingerprint, or null if no other row has it.
    """
    prints = saved(fingerprints(docs, key, text, words_per_shingle), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min(key).alias("node")), "fingerprint-nodes")
    linked = connected_components(close_links(nodes.where("node is not null"), max_distance), "left", "right")
    classes = nodes.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints over 4-word shingles differ in at most 4 bits."""
    return near_duplicates(read_table(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of their near-duplicate group.

    Of rows that repeat a key, one stays. Rows with a null key stay, as nothing tells which
    of them another row repeats.
    """
    firsts = near_duplicates(docs, key, text, **options).where(F.col(key) == F.col("component_id")).select(key)
    same_key = Window.partitionBy(key).orderBy(key)
    first = docs.join(firsts.distinct(), key, "left_semi").withColumn("_place", F.row_number().over(same_key)).where("_place = 1")
    return first.select(docs.columns).union(docs.where(F.col(key).isNull()))
