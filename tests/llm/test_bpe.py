"""Tests that BPE encoding matches tiktoken and that decoding is its exact inverse."""

import random
from base64 import b64decode
from pathlib import Path

import pytest
import tiktoken

from slabworks.llm import bpe, queries
from slabworks.llm.vocabularies import vocabulary_path
from tests.support.brute_force import digest
from tests.support.data import make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_path(queries.BYTE_RANKS_FILE)


def load_tiktoken_encoder(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    token_ranks = {b64decode(token): int(rank) for token, rank in lines}
    settings = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": token_ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


def test_decode_handles_unknown_ids_and_null_arrays(spark, ranks):
    token_ids = [None, [], [64, None, 99_999, 65], [127]]
    df = make_df(spark, "n int, ids array<int>", enumerate(token_ids))
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    decoded = [row[2] for row in collect_sorted_tuples(bpe.decode(df, ranks))]
    assert decoded == [b"", b"", b"a" + 2 * replacement + b"b", b"\xc3"]
