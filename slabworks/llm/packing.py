"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A piece that is longer than 1/(k + 1) of a sequence, and at most 1/k, is in size class k, and a
sequence of that class holds exactly k pieces. This needs no search and no coordination between
workers, so each task packs its own partition without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from slabworks.llm.arrays import Words
from slabworks.llm.frames import slice_batches
from slabworks.llm.vocabularies import TokenCache, cache_per_worker

_SEQUENCE_SCHEMA = """
    sequence_id long, size_class int, n_tokens long,
    pieces array<struct<
        doc_id: long, start: long, length: long, doc_tokens: long, offset: long, ids: binary>>
"""
_SEQUENCES_PER_BATCH = 256
_WORDS_PER_CALL = 256
# Use smaller slices than other kernels: the tokenizer and token cache take most of the memory.
_SLICE_SCALE = 1 / 4


class Piece(NamedTuple):
    """Consecutive tokens of one document, as little-endian unsigned 32-bit ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 2048,
    n_classes: int = 24,
    max_padding: float = 0.03,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_token_id`` and pack into ``capacity``-token sequences.

    Returns one row per sequence: ``sequence_id``, ``size_class``, ``n_tokens`` and its ``pieces``
    in order. A document is split if it exceeds the capacity, or if it would leave more than the
    fraction ``max_padding`` of its slot empty; with 1.0, only the former applies. Pieces of class
    ``n_classes`` and shorter ones are packed together in arrival order (next-fit). Pieces left over
    at the end of a task are combined into sequences of class 0.

    ``tokenizer_path`` is a ``tokenizers`` library file, and the tokenizer must drop whitespace
    between words. A null or empty text yields only the EOS token. Every row is packed, even if its
    ``doc_id`` is null or duplicated. Sequence ids are unique but not consecutive. They depend on
    the input's partitioning and order, so read it from files, or sort it, to keep them
    deterministic across task retries.
    """
    if min(capacity, n_classes) < 1:
        raise ValueError("the capacity and the number of classes must be positive")
    get_token_cache = cache_per_worker(
        documents.sparkSession, tokenizer_path, _build_token_cache
    )
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        token_cache = get_token_cache()
        eos_bytes = eos_token_id.to_bytes(4, "little")
        for batch in slice_batches(batches, scale=_SLICE_SCALE):
            words = Words(batch["text"])
            encoded = token_cache.encode(*words.distinct, words.first)
            flat_ids = encoded.values.to_numpy().astype("<u4")
            offsets = encoded.offsets.to_pylist()
            for doc_id, doc_start, doc_stop in zip(
                batch["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                ids = flat_ids[doc_start:doc_stop].tobytes() + eos_bytes
                n_tokens = doc_stop - doc_start + 1
                start = 0
                for length in iter_piece_lengths(
                    n_tokens, capacity, n_classes, max_padding
                ):
                    yield Piece(
                        doc_id,
                        start,
                        length,
                        n_tokens,
                        ids[4 * start : 4 * (start + length)],
                    )
                    start += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = pack_harmonic_bins(iter_pieces(batches), capacity, n_classes)
        numbered_bins = enumerate(bins, TaskContext.get().partitionId() << 32)
        rows = (
            _build_sequence_row(sequence_id, *packed_bin)
            for sequence_id, packed_bin in numbered_bins
        )
        while chunk := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return documents.select("doc_id", "text").mapInArrow(pack_partition, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its document position, sequence position and token ``ids``."""
    return sequences.select(inline("pieces"), "sequence_id", "size_class")


def iter_piece_lengths(
    length: int, capacity: int, n_classes: int, max_padding: float
) -> Iterator[int]:
    """Yield the lengths of the pieces that a document is split into.

    Repeatedly splits off the largest piece that exactly fills a size class's slot, until the
    remainder is within ``max_padding`` or belongs to the class of shortest pieces.
    """
    while length:
        size_class = capacity // length
        within_padding = (
            size_class and size_class * length >= (1 - max_padding) * capacity
        )
        is_last_piece = within_padding or size_class >= min(n_classes, capacity)
        yield (
            piece_length := length if is_last_piece else capacity // (size_class + 1)
        )
        length -= piece_length


def pack_harmonic_bins(
    pieces: Iterable[Piece], capacity: int, n_classes: int
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield each packed bin with its size class. At most one bin per class is open at a time."""
    open_bins, next_fit_load = defaultdict(list), 0
    for piece in pieces:
        size_class = min(capacity // piece.length, n_classes)
        if size_class == n_classes:
            if next_fit_load + piece.length > capacity:
                yield size_class, open_bins.pop(size_class)
                next_fit_load = 0
            next_fit_load += piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class < n_classes:
            yield size_class, open_bins.pop(size_class)
    remaining = sorted(
        (p for open_bin in open_bins.values() for p in open_bin),
        key=lambda p: -p.length,
    )
    while remaining:
        mixed_bin = []
        deferred = []
        free_capacity = capacity
        for piece in remaining:
            if piece.length <= free_capacity:
                mixed_bin.append(piece)
                free_capacity -= piece.length
            else:
                deferred.append(piece)
        yield 0, mixed_bin
        remaining = deferred


def _build_sequence_row(sequence_id: int, size_class: int, pieces: list[Piece]) -> dict:
    offsets = [0, *accumulate(piece.length for piece in pieces)]
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": offsets[-1],
        "pieces": [
            piece._asdict() | {"offset": offset}
            for piece, offset in zip(pieces, offsets)
        ],
    }


def _build_token_cache(tokenizer_bytes: bytes) -> TokenCache:
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    encode = partial(tokenizer.encode, add_special_tokens=False)
    if encode("one \n two.").ids != encode(["one", "two."], is_pretokenized=True).ids:
        raise ValueError("the tokenizer must drop the white space between words")

    def encode_chunk(words: pa.Array) -> pa.ListArray:
        encoding = encode(
            words.to_numpy(zero_copy_only=False).tolist(), is_pretokenized=True
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(encoding.ids, pa.int32())
        )

    def encode_words(words: pa.Array) -> pa.ListArray:
        starts = range(0, len(words), _WORDS_PER_CALL)
        return pa.concat_arrays(
            [encode_chunk(words.slice(start, _WORDS_PER_CALL)) for start in starts]
        )

    return TokenCache(encode_words)
