"""Test publishing to the object store."""

import os
import pickle
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from slabworks.operators.shaping import SchemaError
from slabworks.photos.content import attach_photos
from slabworks.publishing.reports import detect_outages
from slabworks.sources.object_store import (
    ObjectStore,
    resolve_filesystem,
    put_objects_or_raise,
    put_objects,
)
from slabworks.sources.tables import Table
from tests.support.data import make_df, make_input_df, collect_sorted_tuples


def read_stored_objects(folder: Path) -> dict[str, bytes]:
    return {
        str(f.relative_to(folder)): f.read_bytes()
        for f in folder.rglob("*")
        if f.is_file()
    }


@pytest.fixture
def store(tmp_path):
    return ObjectStore.at(f"{tmp_path}/store", "link/")


@pytest.fixture
def rows(spark):
    cards = [
        ("a", None),
        ("a", ""),
        ("none", None),
        ("empty", None),
        ("a", None),
        ("a", None),
    ]
    listing_rows = [
        {"crawl_id": "c", "ordinal": n, "image_url": url, "image_link": link}
        for n, (url, link) in enumerate(cards)
    ]
    photos_df = make_df(
        spark, "image_url string, image_bytes binary", [("a", b"A"), ("empty", b"")]
    )
    return attach_photos(make_input_df(spark, "listing_rows", listing_rows), photos_df)


def test_failed_upload_leaves_no_partial_object_and_does_not_fail_job(spark, tmp_path):
    @dataclass(frozen=True)
    class DiskFullStore(ObjectStore):
        def _write(self, path, data):
            super()._write(path, data[:2])
            if len(data) > 2:
                raise OSError("no space left")

    objects_df = make_df(
        spark, "object_key string, content binary", [("fits", b"ab"), ("big", b"abc")]
    )
    store = DiskFullStore.at(str(tmp_path))
    assert collect_sorted_tuples(put_objects(objects_df, store)) == [
        ("big", 3, "no space left"),
        ("fits", 1, None),
    ]
    assert read_stored_objects(tmp_path) == {"fits": b"ab"}
    with pytest.raises(OSError, match="no space left"):
        put_objects_or_raise(objects_df, store)


def test_store_prevents_path_traversal_and_key_collisions(tmp_path, store):
    keys = [
        "../up",
        "a/../../up",
        "/root",
        "a//b",
        "a/./b",
        "a/b",
        "a/%/b",
        "nul\0",
        "x.gz",
    ]
    for key in keys:
        store.put(key, key.encode())
    assert [store.get(key).decode() for key in keys] == keys
    assert (
        len(read_stored_objects(tmp_path / "store"))
        == len(read_stored_objects(tmp_path))
        == len(keys)
    )


@pytest.mark.parametrize("uri", ["/a b/c", "file:/a b/c", "file:///a b/c"])
def test_resolve_filesystem_accepts_spark_path_formats(uri):
    assert resolve_filesystem(uri)[1] == "/a b/c"


def test_s3_store_is_picklable_and_omits_secret_from_repr():
    # The credentials are dummy values, and no request is sent.
    s3_store = ObjectStore.s3(
        "https://objects.example.com/", "slabs", "made-up-id", "made-up-secret"
    )
    unpickled = pickle.loads(pickle.dumps(s3_store))
    assert (unpickled.link_base, unpickled.path("a/1.jpg")) == (
        "https://objects.example.com/slabs/",
        "slabs/a/1.jpg",
    )
    assert unpickled.is_bucket and "made-up-secret" not in repr(unpickled)


def test_outage_spanning_midnight_is_not_split(spark):
    def make_errors(start, n_objects):
        timestamps = (start + timedelta(seconds=18 * n) for n in range(n_objects))
        return [
            {"object_key": str(ts), "attempt": 1, "failed_at": ts} for ts in timestamps
        ]

    night = datetime(2025, 12, 31, 23, 57)
    noon = datetime(2026, 1, 1, 12)
    errors = (
        make_errors(night, 18) * 2
        + make_errors(night + timedelta(minutes=16), 9)
        + make_errors(noon, 10)
    )
    assert collect_sorted_tuples(
        detect_outages(make_input_df(spark, "upload_errors", errors))
    ) == [
        (night, datetime(2026, 1, 1, 0, 2, 6), 18, 18),
        (noon, datetime(2026, 1, 1, 12, 2, 42), 10, 10),
    ]
