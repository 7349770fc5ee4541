"""Test generic operators against Python reference results, using hot keys and small blocks."""

import random
import uuid
from collections import Counter
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from itertools import accumulate, combinations, permutations
from statistics import median_high, median_low

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, spark_partition_id

from slabworks.operators import sequences, shaping
from slabworks.operators.graph import connected_components, find_nearest_sources
from slabworks.operators.hamming import find_hamming_pairs
from slabworks.operators.joins import skew_aware_join
from slabworks.operators.keyed import first_per_key, upsert
from slabworks.operators.neighbours import find_nearest_neighbours
from slabworks.operators.ridge import fit_two_way_effects
from slabworks.operators.set_similarity import (
    _prefix_filter_candidates,
    find_similar_sets,
)
from slabworks.schemas import DOUBLE, TEXT, struct_of
from tests.support.data import make_df, collect_dicts, collect_sorted_tuples


def test_first_per_key_treats_null_as_a_key(spark):
    df = make_df(
        spark, "link string, n int", zip(["a", "a", None, "b", None], range(5))
    )
    result_df = first_per_key(df, ["link"], ["n"], size=F.count("*"))
    assert collect_sorted_tuples(result_df) == [(None, 2, 2), ("a", 0, 2), ("b", 3, 1)]


def test_upsert_overwrites_supplied_columns_even_with_null(spark):
    target_df = make_df(spark, "id string, v int, kept int", [("a", 1, 1), ("b", 2, 2)])
    source_df = make_df(spark, "id string, v int", [("b", None), ("c", 4)])
    merged_df = upsert(target_df, source_df)
    assert collect_sorted_tuples(merged_df) == [
        ("a", 1, 1, "untouched"),
        ("b", None, 2, "updated"),
        ("c", 4, None, "inserted"),
    ]
    upserted_df = merged_df.drop("action")
    assert collect_sorted_tuples(
        upsert(upserted_df, source_df).drop("action")
    ) == collect_sorted_tuples(upserted_df)
    for invalid_df in (source_df.drop("id"), source_df.withColumn("other", lit(1))):
        with pytest.raises(shaping.SchemaError):
            upsert(target_df, invalid_df)


def test_conform_to_schema_in_strict_and_lenient_modes(spark):
    df = make_df(spark, "extra int, price string", [(1, "2.5"), (2, "much")])
    schema = struct_of(name=TEXT, price=DOUBLE)
    with pytest.raises(shaping.SchemaError, match="name"):
        shaping.conform_to_schema(df, schema)
    assert collect_sorted_tuples(
        shaping.conform_to_schema(df, schema, strict=False)
    ) == [(None, None), (None, 2.5)]


def test_batch_timestamp_is_constant_across_rows_and_actions(spark):
    timestamp = datetime(2025, 3, 9, 5, 30, 0, 1, timezone(timedelta(hours=3)))
    assert collect_sorted_tuples(
        shaping.add_batch_timestamp(spark.range(1), timestamp)
    ) == [(datetime(2025, 3, 9, 2, 30, 0, 1), 0)]
    timestamps_df = shaping.add_batch_timestamp(spark.range(9)).select("date_received")
    assert (
        len(
            {
                *collect_sorted_tuples(timestamps_df),
                *collect_sorted_tuples(timestamps_df),
            }
        )
        == 1
    )


@pytest.mark.parametrize("identity", [["a", "b"], None])
def test_ids_are_distinct_uuids(spark, identity):
    df = make_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), ("", "x")]
    )
    ids = {row["id"] for row in collect_dicts(shaping.assign_ids(df, identity))}
    assert len(ids) == 4 and all(str(uuid.UUID(i, version=4)) == i for i in ids)
    rerun_ids = {
        row["id"]
        for row in collect_dicts(shaping.assign_ids(df.repartition(3), identity))
    }
    assert (rerun_ids == ids) == (identity is not None)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join(spark, shuffled_joins, how):
    keys = ["hot"] * 300 + [None] * 100 + ["absent"] * 100 + list("abc")
    left_df = make_df(spark, "n int, key string", enumerate(keys))
    right_df = make_df(
        spark, "key string, v int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    joined_df = skew_aware_join(
        left_df, right_df, "key", how, spread_by=["n"], rows_per_slice=10
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key", how)
    )


def test_skew_aware_join_distributes_hot_key_across_partitions(spark, shuffled_joins):
    df = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    joined_df = skew_aware_join(
        df, df.groupBy("key").count(), "key", spread_by=["id"], rows_per_slice=50
    )
    partition_sizes = Counter(
        row["task"]
        for row in collect_dicts(joined_df.withColumn("task", spark_partition_id()))
    )
    assert partition_sizes.total() == 20_000 and max(
        partition_sizes.values()
    ) < 1.5 * min(partition_sizes.values())


def test_skew_aware_join_preaggregates_each_salt_bucket_without_extra_shuffle(
    spark, shuffled_joins
):
    left_df = spark.range(1_000).selectExpr("id", "if(id < 3, id, -1) AS key")

    def build_join(reducer):
        right_df = spark.range(-1, 2).toDF("key")
        return skew_aware_join(
            left_df, right_df, "key", spread_by=["id"], rows_per_slice=100, thin=reducer
        )

    baseline_df = build_join(None)
    aggregated_df = build_join(lambda df, keys: df.groupBy(*keys).count())
    plans = [
        df._jdf.queryExecution().simpleString() for df in (baseline_df, aggregated_df)
    ]
    assert plans[0].count("Exchange") == plans[1].count("Exchange")
    counts = collect_sorted_tuples(aggregated_df)
    assert Counter(key for key, _ in counts) == {-1: 10, 0: 1, 1: 1}
    assert sum(count for _, count in counts) == 999


@pytest.fixture(scope="module")
def series():
    steps = sorted(random.Random(0).sample(range(300), 120))
    return {"hot": steps, None: steps[::9], "single": [5]}


@pytest.mark.parametrize("within", [None, "floor(t / 3.5)"])
def test_adjacent_rows_span_block_boundaries(spark, series, within):
    df = make_df(
        spark, "key string, t int", [(k, t) for k, ts in series.items() for t in ts]
    )
    block = floor(col("t") / 7)
    within = within and expr(within)
    result_df = sequences.with_adjacent_rows(df, ["key"], ["t"], block, ["t"], within)
    assert set(
        collect_sorted_tuples(
            result_df.selectExpr("key", "t", "previous.t AS p", "next.t AS n")
        )
    ) == {
        (key, *window_values)
        for key, ts in series.items()
        for window_values in zip(ts, [None, *ts], [*ts[1:], None])
    }


def test_adjacent_rows_scan_once_sort_once_per_level_and_avoid_skew(
    spark, shuffled_joins
):
    df = spark.range(20_000).selectExpr("id DIV 20000 AS key", "id AS t")
    block = expr("t DIV 500")
    sub_block = expr("t DIV 50")
    result_df = sequences.with_adjacent_rows(
        df, ["key"], ["t"], block, ["t"], sub_block
    )
    plan = result_df._jdf.queryExecution().simpleString()
    assert plan.count("Range (") == 1 and plan.count("Sort [") == 3
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row["task"] for row in rows).values()) < 8_000


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_totals_span_block_boundaries(spark, series, inclusive):
    df = make_df(
        spark, "key string, t int", [(k, t) for k, ts in series.items() for t in ts]
    )
    t = col("t")
    result_df = sequences.with_running_aggregates(
        df, ["key"], ["t"], floor(t / 7), inclusive, total=(F.sum, t)
    )
    assert set(collect_sorted_tuples(result_df)) == {
        (key, *pair)
        for key, ts in series.items()
        for pair in zip(ts, [None, *accumulate(ts)][inclusive:])
    }


def test_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        n: [
            rng.choice([1.0, 50 + rng.random(), rng.expovariate(0.01)])
            for _ in range(n)
        ]
        for n in (1, 2, 3, 8, 500, 501)
    }
    df = make_df(
        spark, "key int, price double", [(k, p) for k, ps in groups.items() for p in ps]
    )
    result_df = sequences.compute_exact_medians(
        df.groupBy("key", "price").count(), ["key"], "price"
    )
    assert collect_sorted_tuples(result_df) == [
        (k, median_low(ps), median_high(ps)) for k, ps in groups.items()
    ]


def distances_from(source, groups):
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            n for g in groups if g & frontier for n in g
        } - distances.keys(), hops + 1
    return distances


@pytest.fixture(scope="module")
def groups():
    """A graph with a long path of randomly ordered nodes, a star and a sparse random subgraph."""
    rng = random.Random(0)
    chain = rng.sample(range(150), 150)
    return [
        *[set(pair) for pair in zip(chain, chain[1:])],
        *[{299, n} for n in range(200, 260)],
        *[set(rng.sample(range(300, 400), rng.randint(1, 3))) for _ in range(50)],
    ]


def make_membership_df(spark, groups):
    return make_df(
        spark, "node int, group int", [(n, i) for i, g in enumerate(groups) for n in g]
    )


def test_connected_components(spark, groups):
    roots = {node: min(distances_from(node, groups)) for node in set().union(*groups)}
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_tuples(connected_components(make_membership_df(spark, groups)))
        == expected
    )


def test_nearest_sources(spark, groups):
    sources = [*[min(groups[i]) for i in (9, 40, 149)], 203, 201, 309, 350, 999]
    nearest = {}
    for source in sources:
        for node, hops in distances_from(source, groups).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    result_df = find_nearest_sources(
        make_membership_df(spark, groups), make_df(spark, "node int", zip(sources))
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (node, source, hops) for node, (hops, source) in nearest.items()
    )


def test_hamming_pairs_are_complete_when_oversized_buckets_are_split(spark):
    rng = random.Random(0)
    centres = [0, -1, rng.getrandbits(63)]
    codes = {
        c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4)))
        for c in centres * 60
    }
    codes |= set(range(64))

    def hamming_distance(a, b):
        return ((a ^ b) % 2**64).bit_count()

    expected = sorted(
        (a, b, hamming_distance(a, b))
        for a, b in permutations(codes, 2)
        if hamming_distance(a, b) <= 3
    )
    pairs_df = find_hamming_pairs(
        make_df(spark, "code long", zip(codes)), 3, bucket_limit=24
    )
    assert collect_sorted_tuples(pairs_df) == expected


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_sets_match_exact_jaccard_across_set_sizes(spark, threshold):
    rng = random.Random(0)
    sets = {
        frozenset(map(str, rng.sample(range(n), n - rng.randint(0, min(n, 4)))))
        for n in [*range(1, 30)] * 8
    }
    sets = sorted(sets, key=sorted)
    expected = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    df = make_df(spark, "id int, words array<string>", enumerate(map(sorted, sets)))
    assert collect_sorted_tuples(find_similar_sets(df, threshold)) == expected


def test_prefix_filter_has_few_false_positives_for_large_sets_with_small_vocabulary(
    spark,
):
    rng = random.Random(0)
    sets = [list(map(str, rng.sample(range(200), 16))) for _ in range(4_000)]
    sets += [[*words[1:], "other"] for words in sets[:500]]
    df = make_df(spark, "id int, words array<string>", enumerate(sets))
    candidates = set(
        collect_sorted_tuples(
            _prefix_filter_candidates(df, Fraction(4, 5), 15).filter("id < other")
        )
    )
    assert candidates >= {(n, n + 4_000) for n in range(500)} and len(candidates) < 600


def test_nearest_neighbours_in_dense_and_sparse_regions(spark):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.uniform(0, 255, (2000, 6)), rng.normal(100, 0.001, (1000, 6))]
    )
    df = make_df(spark, "id int, point array<double>", enumerate(points.tolist()))
    rows = collect_dicts(find_nearest_neighbours(df, 5, extent=256).orderBy("id"))
    n_correct = 0
    for row in rows:
        distances = np.linalg.norm(points - points[row["id"]], axis=1)
        for neighbour in row["neighbours"]:
            assert (
                neighbour["distance"] == pytest.approx(distances[neighbour["id"]]) != 0
            )
            n_correct += distances[neighbour["id"]] <= np.partition(distances, 5)[5]
    assert n_correct >= 0.97 * 5 * len(points)
    assert (
        collect_dicts(
            find_nearest_neighbours(df.repartition(7), 5, extent=256).orderBy("id")
        )
        == rows
    )


def test_ridge_solver_matches_closed_form_solution(spark):
    rng = random.Random(0)
    rows = [(rng.choice("xxy"), rng.choice("xpq"), rng.random()) for _ in range(200)]
    rows += [("z", "r", 5.0)] * 30
    levels = sorted({("a", a) for a, _, _ in rows} | {("b", b) for _, b, _ in rows})
    design = np.array(
        [[level in (("a", a), ("b", b)) for level in levels] for a, b, _ in rows], float
    )
    y = np.array([row[2] for row in rows])
    expected = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)), design.T @ (y - y.mean())
    )
    actual = collect_sorted_tuples(
        fit_two_way_effects(make_df(spark, "a string, b string, y double", rows), 10)
    )
    assert [row[:3] for row in actual] == [
        (*level, n) for level, n in zip(levels, design.sum(0))
    ]
    assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-10)
