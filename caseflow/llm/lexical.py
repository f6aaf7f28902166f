"""Exact lexical search: the documents that match a query best by the weights of its terms.

A term adds its weight times its impact, which grows with its frequency in the document and falls
with the document's length. The index keeps a sketch of every document: terms are hashed to a
fixed number of coordinates, and each keeps the maximum over its terms. For all queries at once, the
coordinates of their terms give an upper bound of every score, since a coordinate is never below the
impact of a term in it. Documents are then scored exactly from the highest bound down, until the bounds
fall below a query's k-th best score; no result is missed.

The length is the same for a whole document and an impact grows with the frequency, so a sketch keeps
the frequencies of the terms with the greatest impact. It needs no statistics of the corpus and stays
valid when documents are added.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.tables import read_table, saved
from caseflow.llm.words import text_slices

COORDINATES = 1024
FREQUENT = 255  # a sketch holds frequencies in one byte; this one stands for itself and all above
RESULTS = 10
DOCUMENTS_AT_ONCE = 2_000
QUERIES_AT_ONCE = 512
TERMS_AT_ONCE = 50_000
ROUNDING = 1.001  # raises the bounds by more than their sums of 32-bit floats can lose
INDEX_FIELDS = "length long, terms binary, counts binary, sketch binary"


def _folding() -> bytes:
    """For each byte, what it is in terms: digits, letters and bytes beyond ASCII stay, A-Z become small."""
    return bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


FOLDING = _folding()


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different terms of each text: rows, term hashes and counts, by row and hash; and all lengths."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    folded = data[int(offsets[0]):int(offsets[-1])].to_pybytes().translate(FOLDING) if data else b""
    # Bytes beyond ASCII are unchanged, so the texts are still UTF-8.
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(offsets - offsets[0])), pa.py_buffer(folded))
    lists = pc.ascii_split_whitespace(plain)
    row = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    coded = words.dictionary_encode()
    hashes = np.fromiter((xxhash.xxh64_intdigest(word) for word in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    different, place = np.unique(hashes, return_inverse=True)
    row, term = row[filled], place[coded.indices.to_numpy()][filled]
    entries, counts = np.unique(row * max(len(different), 1) + term, return_counts=True)
    row_of, term_of = np.divmod(entries, max(len(different), 1))
    return row_of, different[term_of], counts, np.bincount(row, minlength=len(texts))


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", coordinates: int = COORDINATES) -> DataFrame:
    """``key``, the number of terms, the hashes of the different terms with their counts, and the sketch.

    A term is a run of ASCII letters and digits and of other characters beyond ASCII; only A-Z are
    made small. Terms are told apart by 64-bit hashes. A null text has no terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, size in text_slices(batch.column(1)):
                row, terms, counts, lengths = term_counts(batch.column(1).slice(start, size))
                sketch = np.zeros(size * coordinates, np.uint8)
                place = row * coordinates + (terms % np.uint64(coordinates)).astype(np.int64)
                np.maximum.at(sketch, place, np.minimum(counts, FREQUENT).astype(np.uint8))
                cuts = np.searchsorted(row, np.arange(size + 1))
                packed = [pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for values in (terms, counts.astype("<u4"))]
                sketches = pa.array([part.tobytes() for part in sketch.reshape(size, coordinates)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, size), pa.array(lengths, pa.int64()), *packed, sketches],
                    names=[key, "length", "terms", "counts", "sketch"],
                )

    fields = T.StructType([docs.schema[key], *T.StructType.fromDDL(INDEX_FIELDS).fields])
    return docs.select(key, text).mapInArrow(run, fields)


class Queries:
    """A block of queries: their different terms and, for each query, which it has and how often."""

    def __init__(self, rows: list):
        self.names = [row[0] for row in rows]
        terms = [np.frombuffer(row["terms"], np.uint64) for row in rows]
        self.terms = np.unique(np.concatenate(terms))
        self.own = [np.searchsorted(self.terms, own) for own in terms]
        self.times = [np.frombuffer(row["counts"], "<u4").astype(np.int64) for row in rows]
        self.weights = np.zeros(len(self.terms), np.int64)

    def found(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``flat`` holds terms of the block, and which."""
        place = np.minimum(np.searchsorted(self.terms, flat), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[place] == flat)
        return at, place[at]


def query_blocks(index: DataFrame) -> Iterator[Queries]:
    """The queries of ``index`` in blocks of bounded size; only one block is in memory at a time."""
    rows, terms = [], 0
    for row in index.where("length > 0").toLocalIterator():
        rows.append(row)
        terms += len(row["terms"]) // 8
        if len(rows) == QUERIES_AT_ONCE or terms > TERMS_AT_ONCE:
            yield Queries(rows)
            rows, terms = [], 0
    if rows:
        yield Queries(rows)


def document_frequencies(index: DataFrame, queries: Queries) -> np.ndarray:
    """In how many documents each term of ``queries`` stands."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.terms), np.int64)
        for batch in batches:
            flat = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            total += np.bincount(shared.value.found(flat)[1], minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "documents"])

    counts = np.zeros(len(queries.terms), np.int64)
    for row in index.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents")).toLocalIterator():
        counts[row[0]] = row[1]
    return counts


class Search:
    """The best documents of each query so far, in one task."""

    def __init__(self, queries: Queries, coordinates: int, k: int):
        self.queries, self.k = queries, k
        place = (queries.terms % np.uint64(coordinates)).astype(np.int64)
        self.used, of_term = np.unique(place, return_inverse=True)
        self.bounding = np.zeros((len(self.used), len(queries.own)), np.float32)
        for number, (own, times) in enumerate(zip(queries.own, queries.times)):
            np.add.at(self.bounding[:, number], of_term[own], queries.weights[own] * times)
        self.scores = np.zeros((len(queries.own), k), np.int64)
        self.ids = np.full((len(queries.own), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, norm: np.ndarray, sketches: np.ndarray, row: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Take in documents: ids, length norms and sketches of each, and the entries of all."""
        highest = sketches[:, self.used].astype(np.float32)
        impacts = np.where(highest == FREQUENT, np.float32(1e6), 1e9 * highest / (1000 * highest + 8 * norm[:, None].astype(np.float32)))
        bounds = impacts @ self.bounding * np.float32(ROUNDING)
        at, term = self.queries.found(terms)
        entries, counts = row[at] * len(self.queries.terms) + term, counts[at]
        for number in np.flatnonzero((bounds >= np.maximum(self.scores[:, -1], 1)).any(axis=0)):
            order = np.argsort(-bounds[:, number], kind="stable")
            first, size = 0, self.k
            while first < len(order) and bounds[order[first], number] >= max(self.scores[number, -1], 1):
                chosen = order[first:first + size]
                self._keep(number, ids[chosen], self._exact(number, chosen, norm, entries, counts))
                first, size = first + size, size * 2

    def _exact(self, number: int, docs: np.ndarray, norm: np.ndarray, entries: np.ndarray, counts: np.ndarray) -> np.ndarray:
        own = self.queries.own[number]
        if not len(entries):
            return np.zeros(len(docs), np.int64)
        asked = docs[:, None] * len(self.queries.terms) + own
        place = np.minimum(np.searchsorted(entries, asked), len(entries) - 1)
        times = np.where(entries[place] == asked, counts[place], 0)
        return (1_000_000_000 * times // (1000 * times + 8 * norm[docs][:, None])) @ (self.queries.weights[own] * self.queries.times[number])

    def _keep(self, number: int, ids: np.ndarray, scores: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[number], scores]), np.concatenate([self.ids[number], ids])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores[number], self.ids[number] = scores[best], ids[best]


def search(index: DataFrame, queries: DataFrame, k: int = RESULTS, coordinates: int = COORDINATES) -> DataFrame:
    """The ``k`` documents of ``index`` with the highest scores above 0 for each row of ``queries``.

    Both are stored tables made by ``build_index``, with keys of their own; those of documents are longs.
    The result has the queries' key, ``rank``, the documents' key and ``score``. Ties go to the smaller
    key. Documents with a null key count in the statistics but are not found. Queries without terms, or
    whose terms no document holds, have no rows. Queries are answered in blocks of bounded size.
    """
    name, key = queries.columns[0], index.columns[0]
    corpus = index.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    documents, length = corpus[0], corpus[1] or 1
    schema = T.StructType([queries.schema[name], T.StructField(key, T.LongType()), T.StructField("score", T.LongType())])
    searchable = index.where(F.col(key).isNotNull() & (F.col("length") > 0))

    def best(block: Queries) -> DataFrame:
        frequencies = document_frequencies(index, block)
        block.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequencies], np.int64)
        shared = index.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = Search(shared.value, coordinates, k)
            for whole in batches:
                for start in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                    ids, lengths, terms, counts, sketches = whole.slice(start, DOCUMENTS_AT_ONCE).columns
                    sizes = pc.binary_length(terms).to_numpy() // 8
                    flat, times, bounds = (b"".join(column.to_pylist()) for column in (terms, counts, sketches))
                    found.add(
                        ids.to_numpy(), 25 + 75 * lengths.to_numpy() * documents // length, np.frombuffer(bounds, np.uint8).reshape(-1, coordinates),
                        np.repeat(np.arange(len(sizes)), sizes), np.frombuffer(flat, np.uint64), np.frombuffer(times, "<u4").astype(np.int64),
                    )
            number, place = np.nonzero(found.scores)
            names = pa.array([shared.value.names[i] for i in number], pa_type)
            yield pa.RecordBatch.from_arrays([names, pa.array(found.ids[number, place]), pa.array(found.scores[number, place])], names=schema.names)

        return searchable.mapInArrow(run, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    pa_type = to_arrow_type(schema[0].dataType)
    results = index.sparkSession.createDataFrame([], schema)
    for block in query_blocks(queries):
        results = results.union(best(block))
    ranked = results.withColumn("rank", F.row_number().over(Window.partitionBy(name).orderBy(F.desc("score"), key)))
    return ranked.where(F.col("rank") <= k).select(name, "rank", key, "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best.

    Of rows that repeat an item's id, the one with the greatest text asks.
    """
    index = saved(build_index(read_table(spark, folder, "documents")), "term-index")
    items = read_table(spark, folder, "benchmark").groupBy("item_id").agg(F.max("text").alias("text"))
    return search(index, saved(build_index(items, "item_id"), "query-index"))
