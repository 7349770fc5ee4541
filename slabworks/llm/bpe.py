"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB queries within each partition.

Each worker encodes each distinct word once. No shuffle is needed, and any worker's state can be
rebuilt by another worker.
"""

from base64 import b64decode
from functools import cached_property, partial
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from slabworks.llm.arrays import lengths_to_offsets, to_utf8_buffer
from slabworks.llm.frames import annotate
from slabworks.llm.vocabularies import TokenCache, cache_per_worker

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each iteration merges a word's leftmost lowest-rank pair. A merge only creates higher-rank pairs,
# so the remaining pairs of the same rank would come next and are merged in the same iteration.
# Where pairs overlap, as in "aaa", every second one is skipped.
ENCODE_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, done) AS (
    SELECT word, start, start + 1, id, false FROM word_bytes
    UNION ALL (
        WITH active AS (SELECT * FROM tokens WHERE NOT done),
        pairs AS (
            SELECT a.word, a.start, a.stop AS middle, b.stop, merges.rank, a.id = b.id AS twins
            FROM active a
            JOIN active b ON b.word = a.word AND b.start = a.stop
            JOIN merges ON merges.head = a.id AND merges.tail = b.id
        ),
        lowest AS (SELECT word, min(rank) AS rank FROM pairs GROUP BY word),
        best AS (SELECT * FROM pairs SEMI JOIN lowest USING (word, rank)),
        runs AS (
            SELECT *, start - (middle - start) * row_number() OVER along AS run
            FROM best WHERE twins WINDOW along AS (PARTITION BY word ORDER BY start)
        ),
        chosen AS (
            SELECT * FROM best WHERE NOT twins
            UNION ALL
            SELECT * EXCLUDE (run) FROM runs
            QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY start) % 2 = 1
        )
        SELECT a.word, a.start, coalesce(chosen.stop, a.stop), coalesce(chosen.rank, a.id),
            lowest.word IS NULL
        FROM active a
        ANTI JOIN chosen absorbing ON absorbing.middle = a.start
        LEFT JOIN chosen ON chosen.start = a.start
        LEFT JOIN lowest ON lowest.word = a.word
    )
)
SELECT start, id FROM tokens WHERE done ORDER BY start
"""

DECODE_IDS_SQL = """
SELECT owner, unhex(string_agg(coalesce(hex, 'EFBFBD'), '' ORDER BY place)) AS bytes
FROM token_ids LEFT JOIN vocabulary USING (id)
GROUP BY owner
"""

_ROWS_PER_QUERY = 1 << 18
_LONG_WORD_THRESHOLD = 48


def encode(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, using a tiktoken-format rank file.

    Each match of ``pattern`` is encoded separately, with no special tokens. Null or empty text
    yields no tokens. Rows are independent, so duplicates and null ids need no special handling.
    """
    get_codec = cache_per_worker(
        documents.sparkSession, ranks_path, partial(_Codec, pattern)
    )
    return annotate(
        documents, lambda batch: [get_codec().encode(batch["text"])], "ids array<int>"
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. A null list decodes to empty bytes.

    A null or unknown id becomes U+FFFD. The result is binary because ids may end mid-character.
    """
    get_codec = cache_per_worker(
        encoded.sparkSession, ranks_path, partial(_Codec, SPLIT_PATTERN)
    )
    return annotate(
        encoded,
        lambda batch: [get_codec().decode(batch["ids"])],
        "decoded binary",
        "ids",
    )


def round_trip(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass, replacing ``text`` with ``decoded``."""
    get_codec = cache_per_worker(
        documents.sparkSession, ranks_path, partial(_Codec, pattern)
    )

    def encode_and_decode(batch: pa.RecordBatch) -> list:
        ids = get_codec().encode(batch["text"])
        return [ids, get_codec().decode(ids)]

    return annotate(
        documents, encode_and_decode, "ids array<int>, decoded binary", drop=["text"]
    )


class _Codec:
    """A BPE encoder and decoder that stores its vocabulary in a per-worker in-memory database."""

    def __init__(self, pattern: str, rank_file: bytes):
        fields = rank_file.split()
        self._ranks = dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2])))
        self._pattern = regex.compile(pattern)
        self._memory = TokenCache(self._encode_words)

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        ranks = self._ranks
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        vocabulary = {
            "id": np.int32([*ranks.values()]),
            "hex": [token.hex() for token in ranks],
        }
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        connection.from_arrow(pa.table(columns, ["head", "tail", "rank"])).create(
            "merges"
        )
        connection.from_arrow(pa.table(vocabulary)).create("vocabulary")
        return connection

    @cached_property
    def _beginnings(self) -> set[bytes]:
        return {
            token[:stop] for token in self._ranks for stop in range(2, len(token) + 1)
        }

    def _query(self, statement: str, name: str, **columns) -> pa.Table:
        return (
            self._database.register(name, pa.table(columns))
            .sql(statement)
            .to_arrow_table()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words_per_text = [
            self._pattern.findall(text or "") for text in texts.to_pylist()
        ]
        words = pa.array(
            list(chain.from_iterable(words_per_text)), pa.large_string()
        ).dictionary_encode()
        text_offsets = lengths_to_offsets(
            [len(text_words) for text_words in words_per_text]
        )
        return self._memory.encode(
            words.dictionary, words.indices.to_numpy(), text_offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffer(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        for word_index in np.flatnonzero(np.diff(offsets) > _LONG_WORD_THRESHOLD):
            start, stop = offsets[word_index : word_index + 2]
            is_boundary[start:stop] = self._seams(data[start:stop].tobytes())
        columns = {
            "word": np.cumsum(is_boundary[:-1], dtype=np.int32),
            "start": np.arange(len(data), dtype=np.int32),
            "id": np.int32([self._ranks[bytes([value])] for value in range(256)])[data],
        }
        boundaries = np.flatnonzero(is_boundary)
        target_offsets = [*range(0, len(data), _ROWS_PER_QUERY), len(data)]
        chunk_offsets = np.unique(
            boundaries[np.searchsorted(boundaries, target_offsets)]
        )
        tokens = pa.concat_tables(
            self._query(
                ENCODE_WORDS_SQL,
                "word_bytes",
                **{k: v[start:stop] for k, v in columns.items()}
            )
            for start, stop in zip(chunk_offsets, chunk_offsets[1:])
        )
        token_offsets = np.searchsorted(tokens["start"].to_numpy(), offsets).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(token_offsets, tokens["id"].combine_chunks())

    def _seams(self, word: bytes) -> list[bool]:
        """Return a mask of safe split points: byte offsets in ``word`` that no token can span.

        Encoding the segments yields the same ids as the whole word, in far fewer iterations.
        """
        is_boundary, max_end = [], 0
        for start in range(len(word)):
            is_boundary.append(max_end <= start)
            max_end = max(max_end, start + 1)
            while max_end < len(word) and word[start : max_end + 1] in self._beginnings:
                max_end += 1
        return is_boundary

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        flat_ids = ids.flatten()
        row_indices = np.repeat(
            np.arange(len(ids)), pc.list_value_length(ids).fill_null(0)
        )
        parts_per_row = [[] for _ in range(len(ids))]
        for start in range(0, len(flat_ids), _ROWS_PER_QUERY):
            chunk = slice(start, start + _ROWS_PER_QUERY)
            columns = {
                "owner": row_indices[chunk],
                "place": np.arange(len(flat_ids[chunk])),
                "id": flat_ids[chunk],
            }
            for row in self._query(DECODE_IDS_SQL, "token_ids", **columns).to_pylist():
                parts_per_row[row["owner"]].append(row["bytes"])
        return [b"".join(parts) for parts in parts_per_row]
