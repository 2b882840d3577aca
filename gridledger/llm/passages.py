"""Split texts into passages and extract a fixed-length feature vector for each passage.

The features are language-independent and need no dictionary: character-class bigrams, word lengths, a hashed
bag of words, and word and n-gram repetition rates.
"""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridledger.llm.words import TokenizedTexts, mix64

_CHAR_CLASSES = _LOWER, _UPPER, _DIGIT, _SPACE, _BREAK, _STOP, _PAUSE, _SYMBOL = range(
    8
)
_LONGEST_WORD = 14
_WORD_BUCKETS = 32
_PHRASE_WORDS = 4

NUM_FEATURES = len(_CHAR_CLASSES) ** 2 + _LONGEST_WORD + _WORD_BUCKETS + 4


class Passages:
    """Texts split evenly into passages of at most `length` characters, with the count per text in `sizes`.

    `texts` must not contain nulls. The passages cover each text in full, and an empty text has one empty passage.
    """

    def __init__(self, texts: pa.Array, length: int):
        self._words = TokenizedTexts(texts)
        text_lengths = np.diff(self._words.text_starts) - 1
        self.sizes = np.maximum(-(-text_lengths // length), 1)
        self.text_of = np.repeat(np.arange(len(texts)), self.sizes)
        idx_in_text = (
            np.arange(len(self.text_of))
            - (np.cumsum(self.sizes) - self.sizes)[self.text_of]
        )
        self.starts, self.ends = (
            boundary_idx * text_lengths[self.text_of] // self.sizes[self.text_of]
            for boundary_idx in (idx_in_text, idx_in_text + 1)
        )

    def features(self) -> np.ndarray:
        """Return one row of `NUM_FEATURES` features per passage, all on a similar scale."""
        words = self._words
        num_passages = len(self.text_of)
        # Each character forms a bigram with the previous one. A text's last passage includes the trailing newline.
        passage_starts = words.text_starts[self.text_of] + self.starts
        bigram_passage_ids = np.repeat(
            np.arange(num_passages), np.diff(passage_starts, append=len(words.codes))
        )
        word_passage_ids = bigram_passage_ids[words.starts - 1]
        char_classes = _build_char_class_table().take(words.codes)
        hashes = words.hashes()

        def compute_frequencies(
            values: np.ndarray, passage_ids: np.ndarray, num_bins: int
        ) -> np.ndarray:
            counts = np.bincount(
                passage_ids * num_bins + values, minlength=num_passages * num_bins
            ).reshape(num_passages, num_bins)
            return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        def compute_repetition_rate(
            values: np.ndarray, group_ids: np.ndarray
        ) -> np.ndarray:
            value_ids = pc.dictionary_encode(
                values + group_ids.astype(np.uint64)
            ).indices.to_numpy()
            is_repeat = np.diff(np.maximum.accumulate(value_ids), prepend=-1) == 0
            return compute_frequencies(is_repeat, word_passage_ids, 2)[:, 1]

        return np.column_stack(
            [
                np.sqrt(
                    compute_frequencies(
                        char_classes[:-1] * len(_CHAR_CLASSES) + char_classes[1:],
                        bigram_passage_ids,
                        len(_CHAR_CLASSES) ** 2,
                    )
                ),
                compute_frequencies(
                    np.minimum(words.ends - words.starts, _LONGEST_WORD) - 1,
                    word_passage_ids,
                    _LONGEST_WORD,
                ),
                compute_frequencies(
                    (hashes % _WORD_BUCKETS).astype(int),
                    word_passage_ids,
                    _WORD_BUCKETS,
                ),
                compute_repetition_rate(hashes, word_passage_ids),
                compute_repetition_rate(
                    _hash_ngrams(hashes, words.text_of), words.text_of
                ),
                np.log1p(self.ends - self.starts) / 4 - 1.5,
                1 / self.sizes[self.text_of],
            ]
        )


def _hash_ngrams(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Hash the n-gram ending at each word, without crossing text boundaries."""
    ngram_hashes = hashes.copy()
    for lag in range(1, _PHRASE_WORDS):
        ngram_hashes[lag:] += (
            hashes[:-lag] * np.uint64(2 * lag + 1) * (text_ids[lag:] == text_ids[:-lag])
        )
    return mix64(ngram_hashes)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class. Letters in caseless scripts count as lowercase."""
    class_by_category = {"L": _LOWER, "M": _LOWER, "N": _DIGIT, "Z": _SPACE}
    table = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        category = unicodedata.category(character)
        table[ord(character)] = (
            _UPPER if category == "Lu" else class_by_category.get(category[0], _SYMBOL)
        )
    for characters, char_class in (
        ("\t\xa0", _SPACE),
        ("\n\r", _BREAK),
        (".!?。！？", _STOP),
        (",;:'\"()-’“”，、", _PAUSE),
    ):
        table[[*map(ord, characters)]] = char_class
    return table
