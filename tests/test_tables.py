"""Test output tables, input tables and shared storage."""

from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from slabworks import runtime
from slabworks.operators.shaping import SchemaError
from slabworks.sources import files
from slabworks.sources.inputs import read_table
from slabworks.sources.tables import Table
from tests.support.data import make_df, collect_sorted_tuples
from tests.support.work import work_done


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    snapshot_df = table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select(when(col("id") == 8, raise_error("id")).cast("long"))
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]

    table.replace(table.read().filter("id > 0"))
    assert collect_sorted_tuples(Table(spark, str(tmp_path)).read()) == [(1,), (2,)]
    assert snapshot_df.count() == 3
    assert table.superseded() and not set(table.superseded()) & set(table.folders())


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for label in ("a", "b", "a"):
        assert table.append(spark.range(2), label).count() == 2
    table.compact()
    table.append(spark.range(2), "b")
    assert table.read().count() == 4 and len(table.folders()) == 1


def test_keyed_table_returns_latest_record_per_key(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["k"])
    table.replace(
        make_df(spark, "k string, v int", [("a", 1), ("b", 1), ("c", 1), (None, 1)])
    )
    change_schema = "k string, v int, _deleted boolean"
    table.append(
        make_df(
            spark, change_schema, [("a", 2, True), ("b", 2, False), (None, 2, False)]
        )
    )
    table.append(make_df(spark, change_schema, [("b", 3, True), ("d", 3, False)]))
    table.append(make_df(spark, "k string, v int", [("a", 4)]))
    expected = [(None, 2), ("a", 4), ("c", 1), ("d", 3)]
    assert collect_sorted_tuples(Table(spark, str(tmp_path)).read()) == expected
    assert (
        collect_sorted_tuples(
            table.read(matching=make_df(spark, "k string", zip("abc")))
        )
        == expected[1:3]
    )
    table.compact()
    assert collect_sorted_tuples(table.read()) == expected


def test_point_lookup_scans_small_fraction_of_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), looked_up_by="url")
    df = spark.range(500_000).selectExpr(
        "string(id % 999) AS url", "xxhash64(id) AS price"
    )
    table.replace(df)
    table.append(df)
    with work_done(spark) as metrics:
        actual = collect_sorted_tuples(
            table.read(matching=make_df(spark, "url string", [("7",)]))
        )
    assert actual == collect_sorted_tuples(df.union(df).filter("url = '7'"))
    assert (
        metrics.read
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) / 10
    )


def test_old_commits_are_not_listed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("slabworks.sources.tables._MARKERS_PER_FOLDER", 2)
    table = Table(spark, str(tmp_path))
    for _ in range(4):
        table.replace(spark.range(1))
    with patch.object(files, "names_in", wraps=files.names_in) as listing_spy:
        table.append(spark.range(1), "label")
        assert table.has("label") and table.read().count() == 2
    assert not [
        call
        for call in listing_spy.call_args_list
        if call.args[1].endswith("part000000")
    ]


def test_read_table_raises_on_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "pages")
    spark.range(1).toDF("page_id").write.parquet(f"{tmp_path}/pages.parquet")
    with pytest.raises(SchemaError, match="url, html"):
        read_table(spark, str(tmp_path), "pages", check=True)


def test_highly_compressed_photo_table_is_not_broadcast(spark, tmp_path):
    photos_df = spark.range(300).selectExpr(
        "id", "binary(repeat('x', 100000)) AS image_bytes"
    )
    stored_df = Table(spark, str(tmp_path)).replace(photos_df)
    assert runtime.estimated_bytes(
        stored_df
    ) < 1_000_000 and not runtime.fits_broadcast(stored_df)


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in runtime.materialize_as_table(spark.range(1)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_rejects_local_path_unless_known_to_be_shared(spark, monkeypatch):
    monkeypatch.setattr(runtime, "is_local", lambda spark: False)
    with pytest.raises(ValueError, match="may not share"):
        runtime.resolve_shared_path(spark, "/photos")
    assert (
        runtime.resolve_shared_path(spark, "/photos", is_shared=True) == "file:/photos"
    )
    assert runtime.resolve_shared_path(spark, runtime.new_scratch_path(spark, "photos"))
