"""Tests for extraction, pagination and crawling."""

import time
from collections import Counter
from email import message_from_string
from functools import partial
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from slabworks.crawl import queries
from slabworks.crawl.snapshot import land_photos, take_snapshot
from slabworks.functions.charsets import decode_page
from slabworks.photos.content import find_changed_photos
from slabworks.sources.inputs import read_table
from slabworks.sources.tables import Table
from slabworks.sources.web import LiveWeb, Response, http_get
from tests.support import brute_force
from tests.support.data import (
    Data,
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)


def test_snapshot_matches_recorded_responses(spark, data):
    def make_log_row(crawl, kind, url, status, body):
        content = body if status == 200 else None
        size = None if content is None else len(content)
        response_fields = {
            "status": status,
            "n_bytes": size,
            "sha256": brute_force.digest(content),
        }
        return {
            "crawl_id": crawl["crawl_id"],
            "kind": kind,
            "url": url,
        } | response_fields

    pages_by_crawl = brute_force.group_rows(brute_force.pages(data), "crawl_id")
    photos = brute_force.latest(data.rows("image_blobs"), "image_url")
    expected = []
    for crawl in data.rows("crawls"):
        pages = {
            p["page_no"]: p
            for p in pages_by_crawl[crawl["crawl_id"]]
            if p["page_no"] <= crawl["max_pages"]
        }
        crawl_result = brute_force.simulate_crawl(list(pages.values()))
        for page_no in range(1, min(crawl_result["stop_page"], crawl["max_pages"]) + 1):
            page, url = pages.get(page_no, {}), crawl["base_url"] + f"/{page_no}" * (
                page_no > 1
            )
            body = None if page.get("html") is None else page["html"].encode()
            expected.append(make_log_row(crawl, "page", url, page.get("status"), body))
        for url in {
            card["image_url"]
            for card in brute_force.flatten_page_cards(crawl_result["kept"])
        } - {""}:
            photo = photos.get(url, {})
            expected.append(
                make_log_row(
                    crawl, "photo", url, photo.get("status"), photo.get("image_bytes")
                )
            )
    assert_same_rows(queries.crawl_snapshot(spark, data.folder), expected)


def make_fake_site(log_path: Path) -> LiveWeb:
    """Return a client for a fake site that logs every requested URL to ``log_path``.

    Each digit in a listing's name is the number of cards on the corresponding page.
    """

    def fake_transport(url, headers, timeout):
        with log_path.open("a") as log_file:
            log_file.write(f"{url}\n")
        listing, _, number = url.partition("/")
        if listing == "photo":
            return Response(200, b"bytes") if number == "0" else Response(404, b"gone")
        assert (timeout, headers["Referer"]) == (10, listing)
        if listing == "down":
            raise TimeoutError
        if int(number or 1) > len(listing):
            return Response(404)
        card_template = "<li><div class=imgbox><img data-echo=photo/{}></div>Плита</li>"
        cards = "".join(
            map(card_template.format, range(int(listing[int(number or 1) - 1])))
        )
        return Response(
            200, f"<ul class=productlist>{cards}".encode("cp1251"), "cp1251"
        )

    return LiveWeb(transport=fake_transport)


def make_seeds_df(spark, **page_limits):
    rows = [
        (crawl_id, crawl_id.strip("_"), limit)
        for crawl_id, limit in page_limits.items()
    ]
    return make_df(spark, "crawl_id string, base_url string, max_pages int", rows)


def test_crawl_fetches_only_needed_urls_and_resumes_incrementally(spark, tmp_path):
    log_path = tmp_path / "journal"
    snapshot_dir = f"{tmp_path}/snapshot"
    client = make_fake_site(log_path)
    log_df = take_snapshot(
        make_seeds_df(spark, _2219=9, _111=2, down=9), client, snapshot_dir, growth=1
    )
    first_run_urls = [
        "2219",
        "2219/2",
        "2219/3",
        "111",
        "111/2",
        "down",
        "photo/0",
        "photo/1",
    ]
    assert Counter(row["status"] for row in collect_dicts(log_df)) == {
        200: 7,
        404: 1,
        None: 1,
    }
    assert sorted(log_path.read_text().split()) == sorted(first_run_urls)

    take_snapshot(
        make_seeds_df(spark, _2219=9, _111=3, down=9, _3=1),
        client,
        snapshot_dir,
        growth=1,
    )
    assert sorted(log_path.read_text().split()) == sorted(
        [*first_run_urls, "111/3", "3", "photo/2"]
    )
    landed_pages = collect_dicts(
        read_table(spark, snapshot_dir, "listing_pages").filter("status = 200")
    )
    assert len(landed_pages) == 7 and all(
        "Плита" in page["html"] for page in landed_pages
    )
    finished_at = dict(
        collect_sorted_tuples(
            Table(spark, f"{snapshot_dir}/crawls").read()["crawl_id", "finished_at"]
        )
    )
    assert (
        finished_at["_2219"]
        == finished_at["_111"]
        == finished_at["down"]
        < finished_at["_3"]
    )


def test_overfetched_pages_are_flagged_and_their_photos_skipped(spark, tmp_path):
    client = make_fake_site(tmp_path / "journal")
    log_df = take_snapshot(
        make_seeds_df(spark, _1299=9), client, f"{tmp_path}/snapshot", growth=4
    )
    is_needed = {row["url"]: row["is_needed"] for row in collect_dicts(log_df)}
    assert {url for url in is_needed if not is_needed[url]} == {
        "1299/3",
        "1299/4",
        "1299/5",
    }
    assert {url for url in is_needed if is_needed[url]} == {
        "1299",
        "1299/2",
        "photo/0",
        "photo/1",
    }


def test_detects_photo_changes_between_snapshots(spark, tmp_path):
    def land_snapshot(name, **responses):
        client = LiveWeb(
            transport=lambda url, headers, timeout: Response(*responses[url])
        )
        urls_df = make_df(spark, "image_url string", zip(responses))
        return land_photos(urls_df, client, f"{tmp_path}/{name}")

    old = (200, b"old")
    new = (200, b"new")
    not_found = (404,)
    first_df = land_snapshot("first", a=old, b=old, c=old, d=not_found)
    combined_df = first_df.union(
        land_snapshot("second", a=new, b=not_found, c=old, d=new)
    )
    assert combined_df.select("fetch_id").distinct().count() == 8
    assert collect_sorted_tuples(
        find_changed_photos(combined_df).select("image_url", "change", "last_sha256")
    ) == [
        ("a", "replaced", brute_force.digest(b"new")),
        ("b", "withdrawn", None),
    ]


def test_live_crawl_enforces_per_host_concurrency_limit_and_timeout(spark, tmp_path):
    log_path = tmp_path / "journal"

    def fake_transport(url, headers, timeout):
        assert (headers["Accept-Language"], headers["User-Agent"]) == (
            "en-US,en;q=0.5",
            "own",
        )
        started_at = time.time()
        time.sleep(600 if "endless" in url else 0.05)
        with log_path.open("a") as log_file:
            log_file.write(f"{started_at} {time.time()}\n")
        return Response(200, b"no list")

    urls = [f"https://busy.example/{n}" for n in range(30)] + [
        "https://endless.example/"
    ]
    crawls = [{"crawl_id": url, "base_url": url, "max_pages": 9} for url in urls]
    client = LiveWeb(
        2, {"user-agent": "own"}, slots_per_host=2, transport=fake_transport
    )
    log_df = queries.live_crawl(
        spark, Data.write(tmp_path, {"crawls": crawls}).folder, client
    )
    assert Counter(row["status"] for row in collect_dicts(log_df)) == {200: 30, None: 1}
    intervals = [
        tuple(map(float, line.split())) for line in log_path.read_text().splitlines()
    ]
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 2
    )


def test_restart_retries_rate_limited_pages(spark, tmp_path):
    seeds_df = make_seeds_df(spark, _21=9)
    snapshot_dir = f"{tmp_path}/snapshot"
    take_snapshot(
        seeds_df, LiveWeb(pause=0, transport=lambda *_: Response(429)), snapshot_dir
    )
    log_df = take_snapshot(
        seeds_df, make_fake_site(tmp_path / "journal"), snapshot_dir, growth=1
    )
    assert collect_sorted_tuples(log_df.filter("kind = 'page'")["url", "status"]) == [
        ("21", 200),
        ("21/2", 200),
    ]


@pytest.mark.parametrize(
    ("text", "encoding", "named", "charset", "found_by"),
    [
        ("<meta charset=koi8-r>Плита", "utf-16", "ascii", "utf-16le", "bom"),
        ("Плита", "utf-8-sig", None, "utf-8", "bom"),
        ("<meta charset=utf-8>Плита", "koi8-r", "KOI8-R", "koi8-r", "header"),
        (
            "<META CHARSET='CP1251'><meta charset=gbk>Плита",
            "cp1251",
            "x",
            "windows-1251",
            "meta",
        ),
        (
            '<meta content="text/html; charset=gb18030">石板',
            "gb18030",
            None,
            "gb18030",
            "meta",
        ),
        ("<meta charset=utf-16>Плита", "utf-8", None, "utf-8", "default"),
        ("<meta charset=hex>Dalle polie é", "cp1252", None, "windows-1252", "default"),
    ],
)
def test_decode_page_detects_charset(text, encoding, named, charset, found_by):
    assert decode_page(text.encode(encoding), named) == (text, charset, found_by)


def test_decode_page_uses_custom_fallback_and_replaces_invalid_bytes():
    assert decode_page(b"\x98\xcf", fallback="cp1251") == (
        "\ufffdП",
        "windows-1251",
        "default",
    )


def test_http_get_rejects_file_urls():
    with pytest.raises(ValueError):
        http_get(Path(__file__).as_uri(), {}, 1)


def test_http_get_returns_response_on_success_and_http_error(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (timeout, request.get_header("Referer")) == (10, "listing")
        headers = message_from_string("Content-Type: text/html; charset=KOI8-R")
        if "gone" in request.full_url:
            raise HTTPError(request.full_url, 404, "", headers, BytesIO(b"sorry"))
        return addinfourl(
            BytesIO(request.full_url.encode()), headers, request.full_url, 200
        )

    monkeypatch.setattr("slabworks.sources.web.urlopen", fake_urlopen)
    get = partial(http_get, headers={"Referer": "listing"}, timeout=10)
    encoded_url = b"https://example.com/%C3%A9%20a%2F?w=4&v=2"
    assert get("https://example.com/é a%2F?w=4&v=2") == Response(
        200, encoded_url, "koi8-r"
    )
    assert get("https://example.com/gone") == Response(404)
