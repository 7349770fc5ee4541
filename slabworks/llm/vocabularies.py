"""Vocabulary file broadcasting, and token caching to avoid re-encoding repeated words."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from slabworks.llm.arrays import hash_strings, lengths_to_offsets, to_utf8_buffer

MAX_FILE_BYTES = 64 << 20
MAX_REMEMBERED_BYTES = 36 << 20


def vocabulary_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` env variable."""
    directory = os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def cache_per_worker(
    spark: SparkSession, path: str, build: Callable[[bytes], Any]
) -> Callable[[], Any]:
    """Broadcast a vocabulary file and return a getter that lazily applies ``build`` to its bytes.

    Executors need no local copy of the file. The result is built once per Python worker, so later
    tasks reuse any state that earlier tasks cached in it.
    """
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_or_build() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["file"])
        return broadcast.value["built"]

    return get_or_build


class TokenCache:
    """Cache of token ids by word. It affects performance only, never results.

    The hash table is updated in place, so a call's time and memory depend only on its input. When
    full, it evicts the most recently added eighth, since frequent words tend to appear early.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._n_words = 0
        self._max_words = MAX_REMEMBERED_BYTES // 32
        # Pages consume physical memory only once they are written.
        self._letters = np.empty(MAX_REMEMBERED_BYTES, np.uint8)
        self._ids = np.empty(MAX_REMEMBERED_BYTES // 4, np.int32)
        self._letter_bounds, self._id_bounds = np.zeros(
            (2, self._max_words + 1), np.int32
        )
        # Linear probing: a word's index is stored in the first free slot at or after its hash slot.
        self._slots = np.full(2 * self._max_words + 1, -1, np.int32)

    def encode(
        self, unique_words: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return token ids per text; text ``j`` is ``unique_words[codes[offsets[j]:offsets[j + 1]]]``."""
        slots = (hash_strings(unique_words) % len(self._slots)).astype(np.int64)
        indices = self._find(unique_words.cast(pa.binary()), slots)
        hits = np.flatnonzero(indices >= 0)
        misses = np.flatnonzero(indices < 0)
        cached_ids = pa.ListArray.from_arrays(
            self._id_bounds[: self._n_words + 1], self._ids
        )
        ids = cached_ids.take(indices[hits])
        if len(misses):
            new_words = unique_words.take(misses)
            new_ids = self._encode_words(new_words).cast(ids.type)
            ids = pa.concat_arrays([ids, new_ids])
            self._remember(new_words, new_ids, slots[misses])
        indices[np.concatenate([hits, misses])] = np.arange(len(unique_words))
        ids_by_word = ids.take(indices[codes])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )

    def _find(self, words: pa.Array, slots: np.ndarray) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss. Compares full words, not hashes."""
        buffers = map(pa.py_buffer, (self._letter_bounds, self._letters))
        cached_words = pa.Array.from_buffers(
            pa.binary(), self._n_words, [None, *buffers]
        )
        indices = np.full(len(words), -1)
        pending = np.arange(len(words))
        while (is_occupied := (entries := self._slots[slots]) >= 0).any():
            pending = pending[is_occupied]
            slots = slots[is_occupied]
            entries = entries[is_occupied]
            is_match = pc.equal(
                cached_words.take(entries), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            indices[pending[is_match]] = entries[is_match]
            pending = pending[~is_match]
            slots = (slots[~is_match] + 1) % len(self._slots)
        return indices

    def _remember(self, words: pa.Array, ids: pa.ListArray, slots: np.ndarray) -> None:
        """Insert as many new words as fit, evicting first if there is not room for all."""
        word_bytes, word_offsets = to_utf8_buffer(words)
        id_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        cumulative_bytes = word_offsets + 4 * id_offsets + 8 * np.arange(len(words) + 1)
        if self._n_fitting(cumulative_bytes) < len(words):
            self._n_words = self._n_words * 7 // 8
            self._slots[self._slots >= self._n_words] = -1
        start = self._n_words
        count = self._n_fitting(cumulative_bytes)
        for buffer, buffer_offsets, values, offsets in (
            (self._letters, self._letter_bounds[start:], word_bytes, word_offsets),
            (self._ids, self._id_bounds[start:], ids.flatten().to_numpy(), id_offsets),
        ):
            buffer_offsets[: count + 1] = buffer_offsets[0] + offsets[: count + 1]
            buffer[buffer_offsets[0] : buffer_offsets[count]] = values[: offsets[count]]
        self._n_words += count
        indices = np.arange(start, start + count)
        slots = slots[:count]
        while len(indices):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = indices[is_free]
            collided = self._slots[slots] != indices
            indices = indices[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def _n_fitting(self, cumulative_bytes: np.ndarray) -> int:
        """Return how many new words fit, given that the first ``k`` need ``cumulative_bytes[k]``."""
        n = self._n_words
        free_bytes = MAX_REMEMBERED_BYTES - (
            self._letter_bounds[n] + 4 * self._id_bounds[n] + 8 * n
        )
        return min(
            int(np.searchsorted(cumulative_bytes, free_bytes, "right")) - 1,
            self._max_words - n,
        )
