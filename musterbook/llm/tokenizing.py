"""Batch tokenization that produces exactly the same ids as the ``tokenizers`` library.

A byte-level BPE token never spans a word and the whitespace or punctuation after it. Batches are therefore split into
words with vectorized operations, and only words missing from the per-process cache are passed to the library.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from musterbook.llm.tasks import sizes_to_offsets, chunk_ranges_by_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MEMO_BYTES = 24 * 1024 * 1024

_NEW_BYTES_PER_CALL = 32 * 1024
_CHARACTERS_PER_RUN = 512
_PUNCTUATION = '.,;:!?"()#$%&*'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a tokenizer's fixed-size JSON file. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task per core.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether this is plain byte-level BPE, so that words from ``split_words`` can be encoded independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(tokenizer.model, models.BPE)
        and not tokenizer.model.dropout
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            char.isspace() or char in _PUNCTUATION
            for token in added_tokens
            for char in token.content
        )
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )


def split_words(texts: pa.Array) -> pa.LargeListArray:
    """Split texts where a space or newline unambiguously ends a word, and where punctuation follows an ASCII letter."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    is_boundary[offsets] = True

    starts = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, offsets), words)


class WordCache:
    """Maps each word of a text to a list of numbers, caching results with a ``MEMO_BYTES`` eviction threshold."""

    def __init__(self, compute: Callable[[list[str]], pa.ListArray]):
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._results = compute([])

    def apply(self, texts: pa.Array) -> pa.ListArray:
        """Return the concatenated per-word results for each text."""
        word_lists = split_words(texts)
        dict_encoded = word_lists.values.dictionary_encode()
        word_results = self._results_for(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            word_results.offsets.take(word_lists.offsets), word_results.values
        )

    def _results_for(self, distinct: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct.take(misses)
        chunk_ranges = chunk_ranges_by_size(
            pc.binary_length(new_words).to_numpy(), _NEW_BYTES_PER_CALL
        )
        new_results = [
            self._compute(new_words[start:stop].to_pylist())
            for start, stop in chunk_ranges
        ]
        words = pa.concat_arrays([self._words, new_words])
        results = pa.concat_arrays([self._results, *new_results])
        batch_results = results.take(cache_indices)
        fits_in_cache = words.nbytes + results.nbytes <= MEMO_BYTES
        self._words, self._results = (
            (words, results) if fits_in_cache else (distinct, batch_results)
        )
        return batch_results


class Encoder:
    """Encodes texts without adding special tokens. Special tokens that appear in the text are encoded as such."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._memo = None
        if supports_wordwise_encoding(self._tokenizer):
            self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
                self._token_bytes[token_id] = len(token.content.encode())
            self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text counts that include it."""
        id_lists = (
            self._memo.apply(texts)
            if self._memo
            else self._encode_each(texts.to_pylist())
        )
        offsets = id_lists.offsets.to_numpy().astype(np.int64)
        return (
            np.insert(id_lists.values.to_numpy(), offsets[1:], end_id),
            np.diff(offsets) + 1,
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self._ids_of(texts), pa.list_(pa.uint32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Like ``_encode_each`` with fewer calls: join words that cannot merge, then split their ids by byte length."""
        runs = [""]
        for word in words:
            if (
                word[0] in " \n"
                and not runs[-1][-1:].isspace()
                and len(runs[-1]) < _CHARACTERS_PER_RUN
            ):
                runs[-1] += word
            else:
                runs.append(word)
        ids = np.fromiter(chain.from_iterable(self._ids_of(runs)), np.uint32)
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets([len(word.encode()) for word in words]),
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the cached per-process encoder, so that successive tasks share its word cache."""
    return Encoder(definition)


def ids_to_binary(ids: np.ndarray, lengths: np.ndarray, width: int = 4) -> pa.Array:
    """Split ``ids`` by ``lengths`` and pack each slice as little-endian unsigned integers of ``width`` bytes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * width),
        pa.py_buffer(ids.astype(f"<u{width}", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
