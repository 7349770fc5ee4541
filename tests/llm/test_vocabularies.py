"""Tests that the token cache stays correct under eviction and that lookups stay cheap as it grows."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from slabworks.llm.arrays import Words, to_utf8_buffer
from slabworks.llm.vocabularies import TokenCache


def spelled(words):
    """Stub tokenizer that encodes each word as its UTF-8 bytes."""
    utf8_bytes, offsets = to_utf8_buffer(words)
    return pa.ListArray.from_arrays(offsets.astype("int32"), utf8_bytes.astype("int32"))


def encode_texts(cache, texts):
    words = Words(pa.array(texts, pa.string()))
    return cache.encode(*words.distinct, words.first)


def test_short_text_allocates_little_memory_with_large_cache():
    cache = TokenCache(spelled)
    pool = pa.default_memory_pool()
    encode_texts(cache, [f"word{n}" for n in range(300_000)])
    baseline_bytes = pool.total_bytes_allocated()
    tracemalloc.start()
    try:
        ids = encode_texts(cache, ["word7 new"])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak + pool.total_bytes_allocated() - baseline_bytes < 500_000
    assert ids.to_pylist() == [list(b"word7new")]


def test_cached_words_are_not_reencoded():
    encoded_words = []

    def tokenizer_spy(words):
        encoded_words.extend(words.to_pylist())
        return spelled(words)

    cache = TokenCache(tokenizer_spy)
    for n_words in (10_000, 30_000, 20_000):
        encode_texts(cache, [f"word{n}" for n in range(n_words)])
    assert encoded_words == [f"word{n}" for n in range(30_000)]


@pytest.mark.parametrize("max_bytes", [16, 200, 5_000])
def test_full_cache_does_not_change_token_ids(monkeypatch, max_bytes):
    monkeypatch.setattr("slabworks.llm.vocabularies.MAX_REMEMBERED_BYTES", max_bytes)
    cache, rng = TokenCache(spelled), random.Random(0)
    words = ["".join(rng.choices("ab\0é石", k=rng.randint(1, 6))) for _ in range(400)]
    words.append("long" * 2_000)
    for _ in range(200):
        texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))), None, ""]
        expected = [list((text or "").replace(" ", "").encode()) for text in texts]
        assert encode_texts(cache, texts).to_pylist() == expected
