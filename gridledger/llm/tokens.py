"""Encode full texts to token IDs with a `tokenizers` file, tokenizing each distinct word in a batch only once."""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridledger.llm.words import to_list_array, iter_chunk_slices

_WORDS_PER_CALL = 100
# Each worker caches the words from its first batches, up to this size, and reuses their token IDs in later batches.
_MAX_CACHE_BYTES = 2**24


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_GAP = _build_byte_mask(b" \n")
_IS_STOP = _build_byte_mask(b".,;:!?\n")
_IS_LETTER = _build_byte_mask(bytes(byte for byte in range(128) if chr(byte).isalpha()))
# Exclude every byte that can start a UTF-8 whitespace character or a special token.
_IS_WORD_START = ~_build_byte_mask(bytes(range(33)) + b"\xc2\xe1\xe2\xe3<")


class Vocabulary:
    """A tokenizer that is serialized with the job, so executors do not need access to its file."""

    def __init__(self, path: str | None = None, end_id: int = 0):
        """`path` defaults to `byte_bpe_50k.json` in `$TOKENIZER_DIR`. `end_id` closes every text."""
        self._definition = Path(
            path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
        ).read_bytes()
        self.end_id = end_id
        config = json.loads(self._definition)
        self._splits_at_words = _splits_at_words(config)
        max_token_id = max(
            end_id, *Tokenizer.from_buffer(self._definition).get_vocab().values()
        )
        self.id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._known = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.from_numpy_dtype(self.id_type))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as its token IDs followed by `end_id`, packed as `id_type` bytes. Texts must be non-null."""
        chunks = [self._cut(texts[rows]) for rows in iter_chunk_slices(texts)]
        cached_words, cached_ids = self._known
        words = pc.dictionary_encode(
            pa.chunked_array([cached_words, *(words for words, _ in chunks)])
        ).combine_chunks()
        ids_by_word = pa.concat_arrays(
            [cached_ids, *self._encode_words(words.dictionary[len(cached_words) :])]
        )
        if words.dictionary.nbytes <= _MAX_CACHE_BYTES:
            self._known = words.dictionary, ids_by_word
        eos_bytes = np.array(self.end_id, self.id_type).tobytes()
        encoded = []
        word_offset = len(cached_words)
        for chunk, text_offsets in chunks:
            chunk_ids = ids_by_word.take(
                words.indices[word_offset : word_offset + len(chunk)]
            )
            ids, bounds = (
                chunk_ids.values.to_numpy(),
                chunk_ids.offsets.to_numpy()[text_offsets].tolist(),
            )
            encoded.extend(
                ids[start:end].tobytes() + eos_bytes
                for start, end in zip(bounds, bounds[1:])
            )
            word_offset += len(chunk)
        return pa.array(encoded, pa.binary())

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no token can cross, returning the segments and each text's offset into them."""
        texts = pa.concat_arrays([texts]).cast(pa.binary())
        text_bounds = np.cumsum([0, *pc.binary_length(texts).to_pylist()])
        data = np.frombuffer(texts.buffers()[2], np.uint8, text_bounds[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_boundary[:-2] = _IS_GAP.take(data[:-1]) & _IS_WORD_START.take(data[1:])
            is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & _IS_STOP.take(data[1:])
            # Do not split at a text's last byte, since the lookahead byte belongs to the next text.
            is_boundary[text_bounds - 1] = False
        is_boundary[text_bounds] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return segments, np.searchsorted(boundaries, text_bounds)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                word.decode(errors="replace")
                for word in words[start : start + _WORDS_PER_CALL].to_pylist()
            ]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            yield to_list_array(
                np.array(encoding.ids, self.id_type),
                np.array(encoding.word_ids),
                len(batch),
            )


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer always splits before a word's leading whitespace and between a letter and punctuation or a newline."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_simple_added_tokens = all(
        re.fullmatch(r"<\|\w+\|>", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    return bool(
        is_byte_level and has_simple_added_tokens and not config.get("normalizer")
    )
