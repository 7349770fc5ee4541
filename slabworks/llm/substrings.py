"""Duplicate passage removal using content-defined chunking.

A rolling gear hash (Xia et al., 2014) is computed over each text, and a chunk ends at every word
whose hash is the minimum of a sliding window of words. Boundaries depend only on local content, so
an insertion shifts only nearby boundaries, and no chunk is longer than the window. Chunks are
deduplicated by digest. A run of duplicate chunks is a seed match, which is extended in both
directions by comparing the adjacent words with those at the first occurrence. Another occurrence
may match further, so windows around a seed that remain uncovered are looked up in all shared text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from slabworks.llm.arrays import Words, lengths_to_offsets, concat_ranges, hash_windows
from slabworks.llm.frames import (
    annotate,
    join_results,
    document_key,
    settle,
    slice_batches,
)
from slabworks.operators.joins import skew_aware_join
from slabworks.operators.sieve import TaskBloomFilter, bloom_semi_join

_GEAR_BITS = 16
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)
# Maximum number of words that affect the hash at the end of a word.
_GEAR_WORDS = _GEAR_BITS // 2
# Shorter chunks are hashed together with the preceding words to avoid chance matches.
_MIN_CHUNK_WORDS = 6

_CHUNK_SCHEMA = (
    "digest long, id long, version long, start int, stop int, n_in_batch int"
)
_WINDOW_SCHEMA = "digest long, id long, version long, start int"
_RESULT_SCHEMA = (
    "text string, n_removed_words long, removed array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class _ChunkSizes:
    """Sizes in words that guarantee duplicate passages of ``min_words`` share whole chunks."""

    min_words: int

    @property
    def window(self) -> int:
        return (self.min_words - _GEAR_WORDS) // 3

    @property
    def ragged_end(self) -> int:
        # The hash can include the space before a passage, which is absent at the start of a text.
        return _GEAR_WORDS + self.window

    @property
    def core(self) -> int:
        return self.min_words - self.ragged_end - (self.window - 1)


def remove_duplicate_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages of at least ``min_words`` from ``text`` if they occur earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the text, and the first is kept. A
    passage may differ in whitespace and may combine matches from several earlier locations. Adds
    ``n_removed_words`` and ``removed``, the removed spans as code point offsets into the original
    text.

    Every window of ``min_words`` that occurred earlier is removed, wherever its parts first occur.
    Boundaries are compared by 16-bit word fingerprints, so about 1 in 65,000 removes an extra word.

    Null and empty texts are returned unchanged. Null ids sort first, and different texts with the
    same id are ordered by hash. Duplicate rows count as one document and get the same result. Text
    shuffles are mostly limited to documents containing a duplicate or its source, and frequent
    passages are spread across tasks to avoid skew.
    """
    sizes = _ChunkSizes(min_words)
    if sizes.window < _MIN_CHUNK_WORDS:
        raise ValueError(
            f"min_words must be {3 * _MIN_CHUNK_WORDS + _GEAR_WORDS} or more"
        )
    texts = documents.select(col("doc_id").cast("long"), "text")
    texts = texts.select(document_key().alias("key"), "text")
    duplicate_chunks = settle(
        _find_duplicate_chunks(
            texts.mapInArrow(partial(_iter_chunks, sizes.window), _CHUNK_SCHEMA)
        )
    )
    seeds = settle(
        _with_seed_context(
            settle(_find_seed_matches(duplicate_chunks, sizes)),
            duplicate_chunks,
            texts,
            sizes,
        )
    )
    matches = seeds.join(
        _find_duplicate_windows(seeds, duplicate_chunks, texts, sizes), "key", "left"
    )
    matches = settle(matches.select("key", struct("ends", "windows").alias("removed")))
    key = document_key().cast(texts.schema["key"].dataType)
    with_matches = join_results(documents, key, matches, to_few=True)
    return annotate(with_matches, partial(_remove_passages, sizes), _RESULT_SCHEMA)


def chunk_words(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word index, exclusive stop index and digest of each chunk."""
    byte_offsets = lengths_to_offsets(words.stop - words.start)
    normalized = np.insert(words.data[words.inside], byte_offsets[1:], 0x20)
    offsets = byte_offsets + np.arange(len(byte_offsets))

    # Vectorize h = (h << 1) + gear[byte] by doubling the number of bytes summed on each pass.
    rolling, span = _GEAR_TABLE[normalized], 1
    while span < _GEAR_BITS:
        rolling[span:] += rolling[:-span] << span
        span *= 2
    word_ends = offsets[1:] - 2
    text_starts = offsets[words.first[words.owner]]
    hashes = rolling[word_ends]
    leading = np.flatnonzero(
        (word_ends - text_starts + 1 < _GEAR_BITS) & (text_starts > 0)
    )
    hashes[leading] -= rolling[text_starts[leading] - 1] << (
        word_ends - text_starts + 1
    )[leading].astype(np.uint16)

    is_boundary = np.zeros(len(hashes), bool)
    is_boundary[words.first[1:][words.counts > 0] - 1] = True
    if len(hashes) >= window:
        window_starts = concat_ranges(
            words.first[:-1], np.maximum(words.counts - window + 1, 0)
        )
        is_boundary[
            window_starts
            + sliding_window_view(hashes, window).argmin(axis=1)[window_starts]
        ] = True
    stop = np.flatnonzero(is_boundary) + 1
    start = np.minimum(np.append(0, stop)[:-1], stop - _MIN_CHUNK_WORDS)
    in_bounds = start >= words.first[words.owner[stop - 1]]
    start = start[in_bounds]
    stop = stop[in_bounds]
    content = normalized.tobytes()
    chunks = map(
        content.__getitem__, map(slice, offsets[start].tolist(), offsets[stop].tolist())
    )
    return (
        start,
        stop,
        np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(stop)),
    )


def _iter_chunks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all chunks. ``n_in_batch`` is a digest's per-batch count on its first chunk, else 0."""
    for batch in filter(len, batches):
        keys = batch["key"].flatten()
        chunks, row_offset = [], 0
        for batch_slice in slice_batches([batch]):
            words = Words(batch_slice["text"])
            start, stop, digest = chunk_words(words, window)
            row = words.owner[start]
            first_word = words.first[row]
            positions = np.int32(
                [row + row_offset, start - first_word, stop - first_word]
            )
            chunks.append((digest.view(np.int64), *positions))
            row_offset += len(batch_slice)
        digest, row, start, stop = map(np.concatenate, zip(*chunks))
        sort_keys = [
            keys[1].to_numpy(),
            keys[0].fill_null(0).to_numpy(),
            np.array(keys[0].is_valid()),
        ]
        order = np.argsort(np.argsort(np.lexsort(sort_keys))[row], kind="stable")
        _, first_indices, counts = np.unique(
            digest[order], return_index=True, return_counts=True
        )
        n_in_batch = np.zeros(len(digest), np.int32)
        n_in_batch[order[first_indices]] = counts
        columns = [digest, *(key.take(row) for key in keys), start, stop, n_in_batch]
        names = ["digest", "id", "version", "start", "stop", "n_in_batch"]
        yield from pa.table(columns, names).to_batches(1 << 16)


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return chunks whose digest occurs more than once, flagging the first with ``is_first``.

    Only the first chunk per digest in each batch can be the first overall. The rest are known
    duplicates and are salted, so even a passage in a third of all documents causes no skew.
    """
    salt = when(col("n_in_batch") == 0, xxhash64("id", "start"))
    digest_window = Window.partitionBy("digest", "salt").orderBy(
        "id", "version", "start"
    )
    is_first = (col("n_in_batch") > 0) & (row_number().over(digest_window) == 1)
    is_last = (col("n_in_batch") == 1) & lead("start").over(digest_window).isNull()
    return (
        chunks.withColumn("salt", salt)
        .withColumns({"is_first": is_first, "is_last": is_last})
        .filter("NOT (is_first AND is_last)")
        .select(
            "digest", struct("id", "version").alias("key"), "start", "stop", "is_first"
        )
    )


def _find_seed_matches(duplicate_chunks: DataFrame, sizes: _ChunkSizes) -> DataFrame:
    """Return sufficiently long runs of duplicate chunks, with their first and last digests."""
    document_window = Window.partitionBy("key").orderBy("stop")
    is_run_start = col("start") > lag("stop", 1, -1).over(document_window)
    return (
        duplicate_chunks.groupBy("key", "start", "stop", "digest")
        # Collapse duplicate rows so that a document does not match itself.
        .agg(F.max("is_first").alias("is_first"))
        .filter("NOT is_first")
        .withColumn("run", F.sum(is_run_start.cast("int")).over(document_window))
        .groupBy("key", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            array(min_by("digest", "stop"), max_by("digest", "stop")).alias("ends"),
        )
        .filter(col("stop") - col("start") >= sizes.core)
    )


def _with_seed_context(
    seeds: DataFrame, duplicate_chunks: DataFrame, texts: DataFrame, sizes: _ChunkSizes
) -> DataFrame:
    """Collect each document's seed boundaries with the context of their first occurrences."""
    boundaries = seeds.select(
        "key", "start", "stop", posexplode("ends").alias("side", "digest")
    )
    context = settle(
        _get_first_occurrence_context(
            boundaries.select("digest", "side").distinct(),
            duplicate_chunks,
            texts,
            sizes,
        )
    )
    boundary = struct("start", "stop", "side", "beyond")
    return (
        skew_aware_join(
            boundaries, context, ["digest", "side"], spread_by=["key", "start"]
        )
        .groupBy("key")
        .agg(sort_array(collect_list(boundary)).alias("ends"))
    )


def _get_first_occurrence_context(
    boundaries: DataFrame,
    duplicate_chunks: DataFrame,
    texts: DataFrame,
    sizes: _ChunkSizes,
) -> DataFrame:
    """Return the word fingerprints on the given ``side`` of each digest's first occurrence."""
    first_occurrences = settle(
        duplicate_chunks.filter("is_first").join(boundaries, "digest")
    )
    fingerprints = annotate(
        bloom_semi_join(texts, first_occurrences, "key"),
        _fingerprint_words,
        "prints binary",
        drop=["text"],
    )
    context_size = sizes.ragged_end
    before = f"substr(prints, 2 * greatest(start - {context_size}, 0) + 1, 2 * least(start, {context_size}))"
    after = f"substr(prints, 2 * stop + 1, {2 * context_size})"
    return first_occurrences.join(
        fingerprints.dropDuplicates(["key"]), "key"
    ).selectExpr("digest", "side", f"if(side = 0, {before}, {after}) AS beyond")


def _fingerprint_words(batch: pa.RecordBatch) -> list:
    words = Words(batch["text"])
    return [
        [
            fingerprints.tobytes()
            for fingerprints in np.split(
                words.hashes().astype("<u2"), words.first[1:-1]
            )
        ]
    ]


def _find_duplicate_windows(
    seeds: DataFrame, duplicate_chunks: DataFrame, texts: DataFrame, sizes: _ChunkSizes
) -> DataFrame:
    """Return each document's start offsets of duplicate ``windows`` missed by seed extension.

    Every occurrence of a duplicate window, including the first, is near a long run of shared chunks.
    """
    runs = settle(
        _find_seed_matches(duplicate_chunks.withColumn("is_first", lit(False)), sizes)
        .groupBy("key")
        .agg(collect_list(struct("start", "stop")).alias("runs"))
        .join(seeds, "key", "left")
    )
    candidate_texts = settle(bloom_semi_join(texts, runs, "key").join(runs, "key"))
    iter_uncovered = partial(_iter_windows, sizes, _uncovered_window_starts, None)
    candidate_windows = settle(
        candidate_texts.filter("ends IS NOT NULL")
        .drop("runs")
        .mapInArrow(iter_uncovered, _WINDOW_SCHEMA)
    )
    iter_matching = partial(
        _iter_windows,
        sizes,
        _shared_window_starts,
        TaskBloomFilter(candidate_windows, "digest"),
    )
    occurrences = candidate_texts.drop("ends").mapInArrow(iter_matching, _WINDOW_SCHEMA)
    position = struct("id", "version", "start")
    first_occurrences = settle(
        occurrences.groupBy("digest").agg(F.min(position).alias("first"))
    )
    return (
        skew_aware_join(
            candidate_windows,
            first_occurrences,
            "digest",
            spread_by=["id", "version", "start"],
        )
        .filter(col("first") < position)
        .groupBy(struct("id", "version").alias("key"))
        .agg(collect_set("start").alias("windows"))
    )


def _iter_windows(
    sizes: _ChunkSizes,
    select_starts: Callable,
    bloom_filter: TaskBloomFilter | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the digest and position of each selected window that passes the optional filter."""
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        hashes, rows = words.hashes(), batch.drop_columns(["key", "text"]).to_pylist()
        fingerprints_by_row = np.split(hashes.astype("<u2"), words.first[1:-1])
        starts_by_row = [
            select_starts(fingerprints, row, sizes)
            for fingerprints, row in zip(fingerprints_by_row, rows, strict=True)
        ]
        row_indices, start = np.repeat(
            np.arange(len(rows)), [*map(len, starts_by_row)]
        ), np.concatenate(starts_by_row)
        digest = hash_windows(
            hashes, words.first[row_indices] + start, sizes.min_words
        ).view(np.int64)
        mask = bloom_filter.passes(digest) if bloom_filter else slice(None)
        keys = (key.take(row_indices[mask]) for key in batch["key"].flatten())
        columns = [digest[mask], *keys, start[mask].astype(np.int32)]
        yield from pa.table(columns, ["digest", "id", "version", "start"]).to_batches(
            1 << 16
        )


def _shared_window_starts(
    fingerprints: np.ndarray, row: dict, sizes: _ChunkSizes
) -> np.ndarray:
    return _window_starts_around(row["runs"], len(fingerprints), sizes)


def _uncovered_window_starts(
    fingerprints: np.ndarray, row: dict, sizes: _ChunkSizes
) -> np.ndarray:
    """Return the starts of windows near a text's seeds that seed extension does not fully cover."""
    is_covered = np.zeros(len(fingerprints), bool)
    for start, stop in _extend_seed_matches(fingerprints, row["ends"], sizes):
        is_covered[start : stop - sizes.min_words + 1] = True
    starts = _window_starts_around(row["ends"], len(fingerprints), sizes)
    return starts[~is_covered[starts]]


def _window_starts_around(
    runs: list[dict], n_words: int, sizes: _ChunkSizes
) -> np.ndarray:
    """Return the starts of windows that extend past a run by at most the boundary margin."""
    is_start = np.zeros(max(n_words - sizes.min_words + 1, 0), bool)
    for run in runs:
        start = run["start"] - sizes.ragged_end
        stop = run["stop"] + sizes.window - sizes.min_words
        is_start[max(start, 0) : max(stop, 0)] = True
    return np.flatnonzero(is_start)


def _remove_passages(sizes: _ChunkSizes, batch: pa.RecordBatch) -> list:
    texts = batch["text"].to_pylist()
    n_removed_words = [0] * len(texts)
    spans = [[] for _ in texts]
    rows = np.flatnonzero(batch["removed"].is_valid())
    words = Words(batch["text"].take(rows))
    fingerprints = words.hashes().astype("<u2")
    starts, ends = words.spans()
    for row, first, stop in zip(rows, words.first, words.first[1:]):
        text, segments, cursor = texts[row], [], 0
        matches = batch["removed"][row].as_py()
        windows = [
            (offset, offset + sizes.min_words) for offset in matches["windows"] or ()
        ]
        for low, high in _merge_spans(
            _extend_seed_matches(fingerprints[first:stop], matches["ends"], sizes)
            + windows
        ):
            # Also remove trailing whitespace, or leading whitespace if the passage ends the text.
            start, end = int(starts[first + low]), len(text)
            if first + high < stop:
                end = int(starts[first + high])
            elif low:
                start = int(ends[first + low - 1])
            segments.append(text[cursor:start])
            spans[row].append((start, end))
            n_removed_words[row] += high - low
            cursor = end
        texts[row] = "".join(segments) + text[cursor:]
    return [texts, n_removed_words, spans]


def _extend_seed_matches(
    fingerprints: np.ndarray, boundaries: list[dict], sizes: _ChunkSizes
) -> list[tuple[int, int]]:
    """Extend seeds while words match, merge them, and drop spans shorter than ``min_words``."""

    def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
        length = min(len(left), len(right))
        return int(np.append(left[:length] == right[:length], False).argmin())

    extended = []
    for boundary in boundaries:
        start = boundary["start"]
        stop = boundary["stop"]
        context = np.frombuffer(boundary["beyond"], "<u2")
        if boundary["side"]:
            stop += common_prefix_length(fingerprints[stop:], context)
        else:
            start -= common_prefix_length(fingerprints[:start][::-1], context[::-1])
        extended.append((start, stop))
    return [
        (low, high)
        for low, high in _merge_spans(extended)
        if high - low >= sizes.min_words
    ]


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged
