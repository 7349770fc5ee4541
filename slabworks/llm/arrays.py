"""Flat NumPy representations of text batches, so kernels can avoid Python loops over words."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    _, offsets_buffer, data = (
        texts := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Return an order-sensitive hash for each window of consecutive ``hashes``."""
    result = np.zeros(len(starts), np.uint64)
    for step in range(int(np.max(widths, initial=0))):
        mixed = (result ^ (result >> np.uint64(29))) * _HASH_MULTIPLIER
        mixed += hashes.take(starts + step, mode="clip")
        np.copyto(result, mixed, where=step < widths)
    return result


class Words:
    """A batch of texts tokenized into words: maximal runs of bytes other than ASCII whitespace.

    Word ``i`` is ``data[start[i]:stop[i]]`` and belongs to text ``owner[i]``. Text ``j`` has
    ``counts[j]`` words, starting at word index ``first[j]``. Pass a per-byte ``word_mask`` to
    override which bytes are part of a word.
    """

    def __init__(self, texts: pa.Array, word_mask: np.ndarray | None = None):
        self.data, self.offsets = to_utf8_buffer(texts)
        if word_mask is None:
            word_mask = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.inside = word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        self.start = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.stop = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The vocabulary of distinct words, and each word's index into it."""
        buffers = map(
            pa.py_buffer,
            (lengths_to_offsets(self.stop - self.start), self.data[self.inside]),
        )
        words = pa.Array.from_buffers(
            pa.large_string(), len(self.start), [None, *buffers]
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = self.distinct
        return hash_strings(vocabulary)[indices]

    def spans(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected word's start and end offsets within its text, in code points."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, stop = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.offsets[self.owner[selection]],
                self.start[selection],
                self.stop[selection],
            )
        )
        return start - text_start, stop - text_start
