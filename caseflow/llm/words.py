"""Codes for the words of whole texts, encoding each different word only once.

Natural text repeats its words, so encoding a word costs far more than looking it up. Texts
are cut at white space and turned into word indexes by Arrow, and the codes are put together
with numpy; Python sees only the different words of a slice of texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8_000_000
REMEMBERED_WORDS = 500_000
# Arrow cuts texts at these four control characters, which do not count as white space here.
SEPARATORS = "[\x1c-\x1f]"


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, count) of consecutive rows that hold about ``size`` bytes, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop - start
        start = stop


class WordCodes:
    """Remembers the codes of words; ``encode`` gives a word's codes.

    ``encode`` must not depend on a word's neighbours, and must treat white space as a
    boundary when it is given a longer text. At most ``capacity`` words are remembered; a
    full memory starts afresh, which changes the speed but not the result.
    """

    def __init__(self, encode: Callable[[str], list[int]], capacity: int = REMEMBERED_WORDS):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def _of(self, word: str) -> bytes:
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= self._capacity:
                self._known.clear()
            found = array("I", self._encode(word)).tobytes()
            if len(word) < 100:
                self._known[word] = found
        return found

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All codes of ``texts`` in order, and the start of each text's codes plus the end.

        A null text has no codes, like an empty one.
        """
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, SEPARATORS)
        has_odd = pc.any(odd).as_py()
        words = pc.utf8_split_whitespace(pc.if_else(odd, "", texts) if has_odd else texts)
        coded = words.flatten().dictionary_encode()
        index = coded.indices.to_numpy()
        different = coded.dictionary.to_pylist()
        codes = list(map(self._known.get, different))
        for at in (i for i, code in enumerate(codes) if code is None):
            codes[at] = self._of(different[at])
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        positions = np.repeat(starts[index] - ends[:-1], lengths)
        positions += np.arange(ends[-1])
        flat = np.frombuffer(b"".join(codes), dtype=np.uint32)[positions]
        word_bounds = words.offsets.to_numpy()
        bounds = ends[word_bounds - word_bounds[0]]
        if has_odd:
            flat, bounds = self._with_odd(texts, odd, flat, bounds)
        return flat, bounds

    def _with_odd(self, texts, odd, flat, bounds):
        parts = [
            np.frombuffer(self._of(texts[i].as_py()), dtype=np.uint32) if is_odd else flat[bounds[i]:bounds[i + 1]]
            for i, is_odd in enumerate(odd.to_pylist())
        ]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(part) for part in parts])])
