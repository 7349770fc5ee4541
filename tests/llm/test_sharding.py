"""Tests for consistent hashing: parity with sequential assignment, balance and data movement."""

import zlib
from bisect import bisect_left
from collections import Counter
from itertools import count
from math import ceil

import pytest
from pyspark.sql.functions import collect_list
from slabworks.llm.sharding import assign_shards, write_shards
from tests.support.data import collect_dicts, collect_sorted_tuples


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == n)
        for n in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


@pytest.mark.parametrize(("n_rows", "slack"), [(3, 0), (1003, 0), (1003, 0.1)])
def test_assigns_key_to_first_clockwise_shard_with_capacity(spark, n_rows, slack):
    hash_expr = "shiftrightunsigned(xxhash64({}), 4)".format
    ring = collect_sorted_tuples(
        spark.range(7 * 3).selectExpr(hash_expr("int(id % 7), id div 7"), "id % 7")
    )
    keys = spark.range(n_rows).toDF("doc_id")
    capacity = ceil(n_rows * (1 + slack))
    loads = Counter()
    expected = []
    for key_hash, key in collect_sorted_tuples(
        keys.selectExpr(hash_expr("doc_id"), "doc_id")
    ):
        start_index = bisect_left(ring, (key_hash,))
        candidates = (ring[i % len(ring)][1] for i in count(start_index))
        shard = next(
            s for s in candidates if loads[s] < capacity // 7 + (s < capacity % 7)
        )
        expected.append((key, shard, loads[shard], ring[start_index % len(ring)][1]))
        loads[shard] += 1
    assert collect_sorted_tuples(
        assign_shards(keys, 7, virtual_nodes=3, slack=slack)
    ) == sorted(expected)


def test_adding_a_shard_reassigns_few_rows(spark):
    keys = spark.range(20_000).toDF("doc_id")
    before, after = (
        collect_sorted_tuples(assign_shards(keys, n)["doc_id", "shard"])
        for n in (16, 17)
    )
    assert 1 / 17 <= len(set(after) - set(before)) / 20_000 < 2 / 17


def test_shards_stay_balanced_with_hot_and_null_keys(spark, shuffled_joins):
    df = spark.range(3_000).selectExpr(
        "elt(int(id % 3) + 1, 'hot', NULL, string(id)) AS doc_id"
    )
    assert_shards_balanced_and_contiguous(
        collect_dicts(assign_shards(df, 16, hot_rows=100)), 16
    )


def test_shards_are_written_in_order(spark, tmp_path):
    sharded = assign_shards(spark.range(90).toDF("doc_id"), 3)
    write_shards(sharded, f"{tmp_path}/shards", rows_per_file=10)
    files = spark.read.parquet(f"{tmp_path}/shards").groupBy(
        "shard", "_metadata.file_path"
    )
    slots = collect_sorted_tuples(files.agg(collect_list("slot")).drop("file_path"))
    assert slots == [
        (shard, [*range(start, start + 10)])
        for shard in range(3)
        for start in (0, 10, 20)
    ]
