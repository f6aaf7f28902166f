"""A quality classifier: logistic regression over hashed word n-grams.

Words and runs of punctuation are hashed, alone and in pairs, to a fixed number of weights.
A word followed by itself counts as one and the same pair, whatever the word.
Training follows the regularised leader: every weight has its own learning rate, and weights
without enough evidence stay exactly zero. A text's score is the logistic function of the
sparse dot product of its n-gram counts, scaled by their number, with the weights.

The model is fitted on at most ``SAMPLE_ROWS`` labelled texts, chosen by a hash of their key;
its size is fixed by ``WEIGHT_BITS``, whatever the size of the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.tables import read_table
from caseflow.llm.words import WordCodes, text_slices

SAMPLE_ROWS = 12_000
WEIGHT_BITS = 18
EPOCHS = 2
ACCEPTED_SCORE = 0.7

TOKEN = re.compile(r"\w+|[^\w\s]+")
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
PAIR_FACTOR = np.uint32(0x9E3779B1)
BIAS = 0
REPEATED = np.uint32(0x51ED270B)


def word_hashes(word: str) -> list[int]:
    """Hashes of the words and punctuation runs in ``word``; letters keep their case."""
    return [zlib.crc32(token.encode("utf-8")) for token in TOKEN.findall(word)]


_words = WordCodes(word_hashes)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of each text's single words, word pairs and bias, and the texts' bounds."""
    codes, bounds = _words.of_texts(texts)
    mixed = (codes ^ (codes >> np.uint32(15))) * PAIR_FACTOR
    pairs = np.where(mixed[:-1] == mixed[1:], REPEATED, mixed[:-1] * np.uint32(31) + mixed[1:])
    texts_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    within = texts_of[:-1] == texts_of[1:]
    values = np.concatenate([np.full(len(bounds) - 1, BIAS, np.uint32), mixed, pairs[within]])
    owners = np.concatenate([np.arange(len(bounds) - 1), texts_of, texts_of[:-1][within]])
    order = np.argsort(owners, kind="stable")
    numbers = (values >> np.uint32(32 - WEIGHT_BITS)).astype(np.int32)
    sizes = np.bincount(owners, minlength=len(bounds) - 1)
    return numbers[order], np.concatenate([[0], np.cumsum(sizes)])


class FollowTheLeader:
    """Weights of a logistic regression, updated one text at a time."""

    def __init__(self, size: int):
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2)
        return np.where(np.abs(z) <= L1, 0.0, shrunk)

    def update(self, features: np.ndarray, label: int) -> None:
        at, counts = np.unique(features, return_counts=True)
        values = counts / np.sqrt(len(features))
        weights = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label) * values
        squares = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(squares) - np.sqrt(self.n[at])) / ALPHA * weights
        self.n[at] = squares


def sample(rows: DataFrame, text: str, sample_rows: int) -> DataFrame:
    """The ``sample_rows`` first of ``rows`` by ``order`` and a hash of ``text``, and exact copies of the last.

    The bound is found from the hashes alone, so texts outside the sample are not moved.
    """
    place = F.struct("order", F.xxhash64(text).alias("digest"))
    last = rows.select(place.alias("place")).orderBy("place").limit(sample_rows).agg(F.max("place").alias("last")).first()["last"]
    return rows.where(place <= F.struct(F.lit(last["order"]), F.lit(last["digest"]))) if last else rows.where("false")


def fit(labelled: DataFrame, key: str, text: str, label: str, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learned from at most ``sample_rows`` rows of ``labelled``, in one task.

    Rows with a null label are passed over. Without any row all weights are zero, and every
    text scores one half.
    """
    rows = labelled.select(F.xxhash64(key).alias("order"), text, F.col(label).cast("int")).where(F.col(label).isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for start, count in text_slices(batch.column(1)):
                features, bounds = text_features(batch.column(1).slice(start, count))
                labels = batch.column(2).slice(start, count).to_pylist()
                examples += [(features[bounds[i]:bounds[i + 1]], labels[i]) for i in range(count)]
        model = FollowTheLeader(1 << WEIGHT_BITS)
        for _ in range(EPOCHS):
            for features, value in examples:
                model.update(features, value)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights(slice(None)).astype("<f4").tobytes()])], names=["weights"])

    ordered = sample(rows, text, sample_rows).repartition(1).sortWithinPartitions("order", text).limit(sample_rows)
    found = ordered.mapInArrow(run, "weights binary").first()
    return np.frombuffer(found["weights"], "<f4") if found else np.zeros(1 << WEIGHT_BITS, "<f4")


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score", keep_text: bool = True) -> DataFrame:
    """Add the score, 0 to 1, of the whole of ``text``; without ``keep_text``, in its place.

    Null and empty texts get the score of the bias alone. A column that is already called
    ``name`` is replaced.
    """
    dropped = {name} if keep_text else {name, text}
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.names.index(text)
            scores = [np.zeros(0)]
            for start, count in text_slices(batch.column(place)):
                features, bounds = text_features(batch.column(place).slice(start, count))
                sums = np.add.reduceat(shared.value[features].astype(np.float64), bounds[:-1])
                scores.append(1 / (1 + np.exp(-np.clip(sums / np.sqrt(np.diff(bounds)), -35, 35))))
            kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in dropped}
            yield pa.RecordBatch.from_pydict({**kept, name: pa.array(np.concatenate(scores))})

    fields = [f for f in docs.schema.fields if f.name not in dropped]
    return docs.mapInArrow(run, T.StructType([*fields, T.StructField(name, T.DoubleType())]))


def accepted(docs: DataFrame, weights: np.ndarray, text: str = "text", least: float = ACCEPTED_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more."""
    name = "_".join(["quality", *docs.columns])
    return score(docs, weights, text, name).where(F.col(f"`{name}`") >= least).select(docs.columns)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the key."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2


def fit_quality(spark: SparkSession, folder: str) -> np.ndarray:
    """Weights learned from ``labels.quality`` of documents that are not held out."""
    labels = (
        read_table(spark, folder, "labels").select("doc_id", "quality").where("quality is not null").where(~held_out())
        .orderBy(F.xxhash64("doc_id"), "quality").limit(SAMPLE_ROWS)
    )
    # The sample's bound is the broadcast's bound.
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return fit(documents.join(F.broadcast(labels), "doc_id"), "doc_id", "text", "quality")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's whole text; see ``held_out`` for the rows that train nothing."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score(documents, fit_quality(spark, folder), keep_text=False)
    predicted = (F.col("score") >= ACCEPTED_SCORE).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
