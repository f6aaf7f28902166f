"""Packing tokenised documents into sequences of fixed capacity, wasting as little as possible.

Sum-of-squares packing keeps, for every residual gap, the number of open bins that have it,
and puts the next piece where the sum of the squares of these numbers becomes smallest: into
an open bin or a new one. Pieces go in from the longest to the shortest, so the short ones
close the last gaps. Where a new bin would win by the least possible difference, the open bin is taken
all the same, which saves a sequence. Large inputs are dealt into shards of bounded size that are packed side
by side; a shard leaves a bin or two partly empty, which is under 0.1 % of its bins.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.bpe import WordBpe, byte_symbols, read_tokenizer, tokenizer_path
from caseflow.llm.tables import read_table, saved
from caseflow.llm.words import WordCodes, text_slices

CAPACITY = 4096
END_ID = 1
PIECES_PER_SHARD = 40_000

PIECE_FIELDS = "piece int, start long, length long, ids_crc32 long"


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each length; bins hold at most ``capacity``.

    Lengths lie between 1 and ``capacity``. Equal lengths keep their order.
    """
    bins = np.empty(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    impossible = np.iinfo(np.int64).max
    order = np.argsort(-lengths, kind="stable")
    whole = int((lengths == capacity).sum())
    bins[order[:whole]] = np.arange(whole)
    used = whole
    for at, length in zip(order[whole:].tolist(), lengths[order[whole:]].tolist()):
        # Half the change of the sum of squares, less a half or a whole, for each open gap.
        open_now = count[length:]
        change = np.where(open_now > 0, count[: capacity - length + 1] - open_now, impossible)
        best = int(change.argmin())
        if change[best] <= count[capacity - length]:
            gap = length + best
            chosen = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen = capacity, used
            used += 1
        bins[at], offsets[at] = chosen, capacity - gap
        if gap > length:
            open_bins[gap - length].append(chosen)
            count[gap - length] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, a stored table.

    Rows with a null or non-positive length take no place and get nulls; a row longer than
    the capacity gets a sequence of its own. Existing columns of these names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shards = max(1, math.ceil(pieces.count() / PIECES_PER_SHARD))

    def run(key: tuple, shard: pa.Table) -> pa.Table:
        lengths = shard.column(length).to_numpy().astype(np.float64)
        placed = np.nan_to_num(lengths, nan=0.0).astype(np.int64)
        bins, offsets = np.zeros(len(placed), np.int64), np.zeros(len(placed), np.int64)
        fits = placed > 0
        bins[fits], offsets[fits] = sum_of_squares(np.minimum(placed[fits], capacity), capacity)
        number = bins * shards + key[0].as_py()
        return shard.append_column("sequence_id", pa.array(number, mask=~fits)).append_column(
            "offset", pa.array(offsets, mask=~fits)
        )

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    # Dealt by position, so that repeated rows cannot crowd one shard.
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).alias("shard")
    return pieces.groupBy(shard).applyInArrow(run, T.StructType([*pieces.schema.fields, *added]))


_loaded: dict[int, WordCodes] = {}


def _words(tokenizer_json: str) -> WordCodes:
    """Word codes whose merges the tokenizers library does, built once per Python worker."""
    key = hash(tokenizer_json)
    if key not in _loaded:
        from tokenizers import Tokenizer

        model, symbols = Tokenizer.from_str(tokenizer_json).model, dict(enumerate(byte_symbols()))
        bpe = WordBpe(tokenizer_json, lambda piece: [t.id for t in model.tokenize(piece.decode("latin-1").translate(symbols))])
        _loaded[key] = WordCodes(bpe.encode)
    return _loaded[key]


def token_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Tokenise every text, add ``end_id``, and cut only what is longer than ``capacity``.

    One row per piece: ``key``, the piece's number, where it starts among its document's ids,
    its length and the CRC-32 of its ids as little-endian 32-bit numbers. A null text is
    tokenised like an empty one, to the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _words(shared.value), end_id.to_bytes(4, "little")
        for batch in batches:
            texts = batch.column(1)
            rows: list[tuple[int, int, int, int, int]] = []
            for first, count in text_slices(texts):
                flat, bounds = words.of_texts(texts.slice(first, count))
                raw, cuts = flat.tobytes(), (bounds * 4).tolist()
                for i in range(count):
                    ids = raw[cuts[i]:cuts[i + 1]] + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((first + i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            owner, piece, start, size, crc = (pa.array(column) for column in zip(*rows)) if rows else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), piece.cast(pa.int32()), start, size, crc],
                names=[key, "piece", "start", "length", "ids_crc32"],
            )

    fields = T.StructType([docs.schema[key], *T.StructType.fromDDL(PIECE_FIELDS).fields])
    return docs.select(key, text).mapInArrow(run, fields)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` and pack all pieces; see ``token_pieces`` and ``pack``."""
    return pack(saved(token_pieces(docs, tokenizer_json, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's pieces in sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), read_tokenizer(tokenizer_path()))
