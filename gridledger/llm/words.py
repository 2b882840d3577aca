"""Vectorised NumPy tokenisation of text batches, for tasks that hash every word of a corpus.

A word is a lowercased run of letters, digits and combining marks, in any script.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2**17
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """Word spans of `texts`, which must have no nulls. Offsets index `codes`: all texts, each preceded by a newline."""

    def __init__(self, texts: pa.Array):
        decoded = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        self.codes = np.frombuffer(
            "\n".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in decoded)])
        lower_codes = _build_lowercase_table().take(self.codes)
        is_word_char = lower_codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_of = np.repeat(
            np.arange(len(decoded)),
            np.diff(np.searchsorted(self.starts, self.text_starts)),
        )

        powers, inverses = _compute_hash_powers(max(2 * _CHUNK_BYTES, len(lower_codes)))
        self._sums = np.cumsum(lower_codes * powers[: len(lower_codes)])
        self._sum_before, self._scale = (
            self._sums[self.starts - 1],
            inverses[self.starts],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return mix64((self._sums[self.ends - 1] - self._sum_before) * self._scale)

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words of at least `length` characters, and hashes of that prefix distinct from word hashes."""
        word_idx = np.flatnonzero(self.ends - self.starts >= length)
        stems = (
            self._sums[self.starts[word_idx] + (length - 1)]
            - self._sum_before[word_idx]
        ) * self._scale[word_idx]
        return word_idx, mix64(~stems)


def tokenize(text: str) -> list[str]:
    """Split one text into word strings, using the same rules as `TokenizedTexts`."""
    lower_codes = _build_lowercase_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    return lower_codes.tobytes().decode("utf-32-le").replace("\0", " ").split()


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that group whole texts into chunks small enough for their arrays to fit in the CPU cache."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(ends // _CHUNK_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, an invertible mix that spreads each input bit across the whole value."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, count: int
) -> pa.ListArray:
    """Group `values` into `count` lists by `parent_indices`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32), values
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or to 0 for non-word characters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LMN":
            table[ord(character)] = ord(character.lower()[0])
    return table


@lru_cache(maxsize=1)
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute successive powers of the hash base and its modular inverse, which make word hashes position-independent."""
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
