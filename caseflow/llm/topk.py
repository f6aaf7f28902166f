"""Exact search for the highest inner products, by blocks that stop once none can matter.

Vectors are put in blocks of similar ones. A block keeps its vectors as a forward index, and
for every component the highest and lowest value in it. For a query, the better of the two
products of each component, summed, bounds every score in a block. Blocks are scored from the
highest bound down, until the bounds fall below the query's k-th best score; no score is missed.

Chunks of blocks meet groups of queries, both of bounded size, so memory does not grow with
the number of either. Only the best k of each meeting go on to the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.tables import read_table, saved

BLOCK_VECTORS = 128
BLOCKS_PER_CHUNK = 64
QUERIES_PER_GROUP = 2_000
RESULTS = 5
EXACT_FLOAT = 2.0**53


def similar_first(matrix: np.ndarray, size: int) -> np.ndarray:
    """An order that puts vectors near the same pivot, one of every ``size`` rows, together."""
    pivots = matrix[::size].astype(np.float64)
    lengths = np.sqrt((pivots**2).sum(axis=1, keepdims=True))
    return np.argsort((matrix @ (pivots / np.maximum(lengths, 1)).T).argmax(axis=1), kind="stable")


def block_index(vectors: DataFrame) -> DataFrame:
    """One row per block of ``vectors`` (``id`` long, ``vector`` array<long>, none of them null).

    ``ids`` and ``vectors`` hold the forward index. Shorter vectors are filled up with zeros.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, matrix = batch.column(0).to_numpy(), _matrix(batch.column(1))
            order = similar_first(matrix.astype(np.float64), BLOCK_VECTORS)
            cuts = [order[i:i + BLOCK_VECTORS] for i in range(0, len(order), BLOCK_VECTORS)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[cut].astype("<i8").tobytes() for cut in cuts]),
                    pa.array([matrix[cut].astype("<i8").tobytes() for cut in cuts]),
                    pa.array([matrix.shape[1]] * len(cuts), pa.int32()),
                ],
                names=["ids", "vectors", "width"],
            )

    return vectors.select("id", "vector").mapInArrow(run, "ids binary, vectors binary, width int")


def _matrix(lists: pa.Array) -> np.ndarray:
    """The lists as rows of integers, filled up with zeros to the longest."""
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def best_scores(
    queries: np.ndarray, query_ids: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector id, score) of each query's ``k`` best; ties go to smaller ids.

    ``blocks`` are pairs of ids and vectors as wide as the queries. A vector with the query's
    own id takes no part.
    """
    largest = max([float(np.abs(m).max(initial=0)) for m in [queries, *(b for _, b in blocks)]])
    # Products are exact as floats, which multiply faster, while all sums stay below 2^53.
    kind = np.float64 if largest**2 * max(queries.shape[1], 1) < EXACT_FLOAT else np.int64
    queries = queries.astype(kind)
    highs = np.stack([b.max(axis=0) for _, b in blocks]).astype(kind)
    lows = np.stack([b.min(axis=0) for _, b in blocks]).astype(kind)
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = -np.iinfo(np.int64).max
    scores = np.full((len(queries), k), none)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    first, count = 0, 1
    while first < len(blocks):
        # The next blocks of every query, twice as many each time, while they can still matter.
        rows = np.repeat(np.arange(len(queries)), min(count, len(blocks) - first))
        chosen = order[:, first:first + count].ravel()
        useful = bounds[rows, chosen] >= scores[rows, -1]
        if not useful.any():
            break
        rows, chosen = rows[useful], chosen[useful]
        by_block = np.argsort(chosen, kind="stable")
        rows, chosen = rows[by_block], chosen[by_block]
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(chosen)) + 1):
            asked, (ids, vectors) = rows[part], blocks[chosen[part[0]]]
            products = (queries[asked] @ vectors.T.astype(kind)).astype(np.int64)
            products[query_ids[asked][:, None] == ids] = none
            hopeful = (products >= scores[asked, -1:]).any(axis=1)
            asked, products = asked[hopeful], products[hopeful]
            every_score = np.concatenate([scores[asked], products], axis=1)
            every_id = np.concatenate([found[asked], np.broadcast_to(ids, products.shape)], axis=1)
            best = np.lexsort((every_id, -every_score), axis=1)[:, :k]
            scores[asked] = np.take_along_axis(every_score, best, axis=1)
            found[asked] = np.take_along_axis(every_id, best, axis=1)
        first, count = first + count, count * 2
    row, place = np.nonzero(scores != none)
    return row, found[row, place], scores[row, place]


def top_k(vectors: DataFrame, is_query: Column, k: int = RESULTS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best vectors of each query.

    ``vectors`` has ``id`` (long) and ``vector`` (array<long>). Rows with nulls in either take no
    part. Queries are the rows where ``is_query`` holds; of rows that repeat an id, the greatest
    vector asks. Repeated rows are each found. An empty vector scores 0 with every other.
    """
    usable = vectors.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
    blocks = saved(block_index(usable), "blocks")
    queries = saved(usable.where(is_query).groupBy("id").agg(F.max("vector").alias("vector")), "queries")
    chunks = max(1, math.ceil(blocks.count() / BLOCKS_PER_CHUNK))
    groups = max(1, math.ceil(queries.count() / QUERIES_PER_GROUP))
    place = F.monotonically_increasing_id()
    dealt_blocks = blocks.withColumn("chunk", F.pmod(place, F.lit(chunks))).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    dealt_queries = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long")))
    )

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not held.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        ids = asked.column("id").to_numpy()
        matrix = _matrix(asked.column("vector").combine_chunks())
        widths = held.column("width").to_pylist()
        width = max([matrix.shape[1], *widths])
        forward = [
            (np.frombuffer(i, "<i8"), _widened(np.frombuffer(v, "<i8").reshape(-1, w) if w else np.zeros((len(i) // 8, 0), np.int64), width))
            for i, v, w in zip(held.column("ids").to_pylist(), held.column("vectors").to_pylist(), widths)
        ]
        row, found, scores = best_scores(_widened(matrix, width), ids, forward, k)
        return pa.table([pa.array(ids[row]), pa.array(found), pa.array(scores)], names=names)

    met = dealt_queries.groupBy("chunk", "group").cogroup(dealt_blocks.groupBy("chunk", "group"))
    best = met.applyInArrow(run, "query_id long, vec_id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(vector: Column | str, factor: int = 256) -> Column:
    """``vector`` as integers, each component times ``factor`` rounded down; null if one is not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), scaled("embedding").alias("vector"))
    return top_k(vectors, F.col("id") % 50 == 0)
