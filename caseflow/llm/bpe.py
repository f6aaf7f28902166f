"""Byte-pair encoding of whole texts to token ids, and decoding of ids to text.

A word starts as a doubly linked list of byte symbols. A priority queue holds the neighbouring
pairs that can merge, by merge rank and then position; the best is merged, its new neighbours
join the queue, and entries whose symbols have changed since are skipped. Decoding looks up
the vocabulary string of every id and puts them together.

The vocabulary is a tokenizer file in the public ``tokenizers`` JSON format: a BPE model with
an end-of-word suffix over byte symbols, text in normal form C and lower case, pieces found by
one pattern. Other kinds of file are refused.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.tables import read_table
from caseflow.llm.words import WordCodes, text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
# Unicode white space as code points, since regular expression libraries differ on it.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def tokenizer_path() -> str:
    """The default vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encodes text with the merges of one tokenizer file, given as JSON text.

    ``merge`` may replace the way in which the bytes of one piece become ids.
    """

    def __init__(self, tokenizer_json: str, merge: Callable[[bytes], list[int]] | None = None):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        steps = [step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])]
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if (
            model["type"] != "BPE" or not model.get("end_of_word_suffix") or steps != ["NFC", "Replace", "Lowercase"]
            or [s["type"] for s in splits] != ["Split", "ByteLevel"] or spec.get("decoder")
        ):
            raise ValueError("the tokenizer file is not a lower-case word BPE with byte symbols")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self._pieces = regex.compile(splits[0]["pattern"]["Regex"].replace(r"\s", WHITE_SPACE))
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special = special
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        symbols = byte_symbols()
        self._inner = [vocab[s] for s in symbols]
        self._last = [vocab[s + suffix] for s in symbols]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._merges = {vocab[a] << 32 | vocab[b]: (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.strings = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for string, number in [*vocab.items(), *special.items()]:
            self.strings[number] = string
        self._pieces_known: dict[str, list[int]] = {}
        self._merge = merge or self.merge

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``. Special tokens written in the text become their own ids."""
        if self._special_pattern is None or "<" not in text:
            return self._encode_plain(text)
        ids = []
        for part in self._special_pattern.split(text):
            ids += [self._special[part]] if part in self._special else self._encode_plain(part)
        return ids

    def _encode_plain(self, text: str) -> list[int]:
        # Each character is lowered by itself: a final sigma gets no form of its own.
        lowered = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        ids: list[int] = []
        for piece in self._pieces.findall(lowered):
            known = self._pieces_known.get(piece)
            if known is None:
                if len(self._pieces_known) >= 250_000:
                    self._pieces_known.clear()
                known = self._merge(piece.encode("utf-8"))
                if len(piece) < 100:
                    self._pieces_known[piece] = known
            ids += known
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merges to the byte symbols of one piece, best rank first."""
        symbols = [self._inner[b] for b in piece]
        symbols[-1] = self._last[piece[-1]]
        size = len(symbols)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        merges, queue = self._merges, []
        for at in range(size - 1):
            found = merges.get(symbols[at] << 32 | symbols[at + 1])
            if found:
                queue.append((found[0], at, found[1]))
        heapq.heapify(queue)
        while queue:
            _, at, merged = heapq.heappop(queue)
            other = after[at]
            if symbols[at] < 0 or other >= size:
                continue
            found = merges.get(symbols[at] << 32 | symbols[other])
            if found is None or found[1] != merged:
                continue
            symbols[at], symbols[other] = merged, -1
            beyond = after[at] = after[other]
            if beyond < size:
                before[beyond] = at
                found = merges.get(merged << 32 | symbols[beyond])
                if found:
                    heapq.heappush(queue, (found[0], at, found[1]))
            ahead = before[at]
            if ahead >= 0:
                found = merges.get(symbols[ahead] << 32 | merged)
                if found:
                    heapq.heappush(queue, (found[0], ahead, found[1]))
        return [symbol for symbol in symbols if symbol >= 0]


_loaded: dict[int, tuple[WordBpe, WordCodes]] = {}


def _coder(shared) -> tuple[WordBpe, WordCodes]:
    """The encoder of a broadcast tokenizer file, built once per Python worker."""
    key = hash(shared.value)
    if key not in _loaded:
        bpe = WordBpe(shared.value)
        _loaded[key] = bpe, WordCodes(bpe.encode)
    return _loaded[key]


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _with_field(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != name] + [T.StructField(name, kind)])


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [(n, batch.column(i)) for i, n in enumerate(batch.schema.names) if n != name]
    return pa.RecordBatch.from_arrays([*(c for _, c in kept), values], names=[*(n for n, _ in kept), name])


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``: the token ids of the whole of ``text``.

    A null or empty text has an empty array. All rows and other columns stay; a column that
    is already named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, words = _coder(shared)
        for batch in batches:
            for start, count in text_slices(batch.column(text)):
                part = batch.slice(start, count)
                flat, bounds = words.of_texts(part.column(text))
                arrays = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.view("<i4")))
                yield _with_column(part, ids, arrays)

    return docs.mapInArrow(run, _with_field(docs.schema, ids, T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: the vocabulary strings of ``ids``, with a space between them.

    Special tokens stay. Null ids give a null text; an id outside the vocabulary, or a null
    one, gives nothing.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array([s or None for s in _coder(shared)[0].strings])
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part.column(ids)
                flat = lists.flatten()
                known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(strings)))
                found = strings.take(pc.if_else(known, flat, None))
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                if found.null_count:
                    kept = found.is_valid().to_numpy(zero_copy_only=False)
                    bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
                    found = found.drop_null()
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found), " ")
                yield _with_column(part, text, pc.if_else(lists.is_valid(), joined, None))

    return encoded.mapInArrow(run, _with_field(encoded.schema, text, T.StringType()))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return the token count and digests of both results."""
    tokenizer = read_tokenizer(tokenizer_path())
    encoded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    decoded = decode(encoded.drop("text"), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
