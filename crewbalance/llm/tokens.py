"""Batch tokenization and sentence boundary detection using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
_SENTENCE_END = r"""[.!?。！？]["')\]»”’]*"""
_MAX_CACHE_BYTES = 64 << 20
_CHUNK_BYTES = 256 << 10
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_WORD_BATCH_SIZE = 256
# A tokenizer is treated as whitespace-insensitive if encoding this text whole and word by word gives the same ids.
_SPACING_PROBE = " Two  words,\tit's 1 2.\n\nÉté \r\n- - 'll \x0b\x0c字 字 end "


class TokenStream(NamedTuple):
    """Concatenated token ids for a batch of texts, with the token offsets at which texts and sentences end."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. `directory` defaults to the `TOKENIZER_DIR` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Broadcast a vocabulary file so executors need no local copy, and return a getter for the per-worker encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_worker_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_worker_encoder


class WordCache:
    """A cache of packed token ids per word, capped at `max_bytes`. Arrow needs a quarter of a dict's memory.

    Entries are stored in small chunks so that an append never copies the whole cache. When the cache is
    full, the newer half is evicted, because frequent words tend to be seen early.
    """

    def __init__(self, max_bytes: int) -> None:
        self._limit = max_bytes
        self._chunks: list[pa.RecordBatch] = []

    @property
    def nbytes(self) -> int:
        return sum(chunk.nbytes for chunk in self._chunks)

    def find(self, words: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """Look up distinct words, returning the indices of cache hits and their chunked ids in the same order."""
        cached = pa.Table.from_batches(self._chunks, _CACHE_SCHEMA)
        indices = pc.index_in(cached["word"], words)
        return (
            indices.drop_null().to_numpy(),
            cached["ids"].filter(indices.is_valid()).chunks,
        )

    def add(self, batches: list[pa.RecordBatch]) -> None:
        if not batches:
            return
        if self._chunks and self._chunks[-1].nbytes < _CHUNK_BYTES:
            batches = [self._chunks.pop(), *batches]
        self._chunks.append(pa.concat_batches(batches))
        while self.nbytes > self._limit:
            del self._chunks[len(self._chunks) // 2 :]


class TextEncoder:
    """A tokenizer loaded from its JSON definition, with truncation disabled.

    If the tokenizer ignores whitespace, each worker encodes a distinct word once and caches the result,
    up to `max_cache_bytes`. Otherwise texts are encoded whole. Both paths produce the same ids.
    """

    def __init__(
        self, definition: str, max_cache_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = np.concatenate(
            [self._tokens(word)[0] for word in _SPACING_PROBE.split()]
        )
        self._ignores_spacing = np.array_equal(
            per_word_ids, self._tokens(_SPACING_PROBE)[0]
        )
        self.memory = WordCache(max_cache_bytes)

    def encode(self, texts: list[str]) -> TokenStream:
        return (
            self._encode_words(texts)
            if self._ignores_spacing
            else self._encode_whole(texts)
        )

    def _tokens(self, text: str) -> tuple[np.ndarray, list[int]]:
        """Return the token ids of a text and the starting character offset of each token."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE), [start for start, _ in encoding.offsets]

    def _encode_whole(self, texts: list[str]) -> TokenStream:
        parts, sentence_ends, token_offset = [], [], 0
        for text in texts:
            ids, starts = self._tokens(text)
            ends = [
                match.end() for match in re.finditer(rf"{_SENTENCE_END}(?!\S)", text)
            ]
            sentence_ends.append(token_offset + np.searchsorted(starts, ends))
            parts.append(ids)
            token_offset += len(ids)
        return TokenStream(
            np.concatenate(parts),
            np.cumsum([len(ids) for ids in parts]),
            np.concatenate(sentence_ends),
        )

    def _encode_words(self, texts: list[str]) -> TokenStream:
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = word_lists.flatten().dictionary_encode()
        _, byte_offsets, data = (
            self._recall(words.dictionary).take(words.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(byte_offsets, np.int64, len(words) + 1) // ID_TYPE.itemsize
        )
        is_sentence_end = pc.match_substring_regex(
            words.dictionary, f"{_SENTENCE_END}$"
        ).take(words.indices)
        sentence_ends = token_offsets[1:][
            is_sentence_end.to_numpy(zero_copy_only=False)
        ]
        text_ends = token_offsets[word_lists.offsets.to_numpy()[1:]]
        return TokenStream(
            np.frombuffer(data, ID_TYPE, token_offsets[-1]), text_ends, sentence_ends
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each distinct word, encoding and caching any cache misses."""
        hits, cached_ids = self.memory.find(words)
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        batches = [
            self._learn(new_words.slice(start, _WORD_BATCH_SIZE))
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        ]
        self.memory.add(batches)
        order = np.empty(len(words), np.int64)
        order[np.append(hits, misses)] = np.arange(len(words))
        return (
            pa.concat_arrays([*cached_ids, *(batch["ids"] for batch in batches)])
            .take(order)
            .cast(pa.large_binary())
        )

    def _learn(self, words: pa.Array) -> pa.RecordBatch:
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
        ids, starts = self._tokens(text[0].as_py())
        ends = np.searchsorted(starts, np.cumsum(pc.utf8_length(words).to_numpy() + 1))
        offsets = (ID_TYPE.itemsize * np.append(0, ends)).astype(np.int32)
        packed_ids = pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )
        return pa.record_batch([words, packed_ids], schema=_CACHE_SCHEMA)
