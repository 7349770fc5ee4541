"""End-to-end CLI tests, from crawl output to database load."""

import json

import pyarrow.parquet as pq
import pytest

from slabworks.cli import main, discover_queries
from slabworks.sources.tables import Table
from tests.support import brute_force
from tests.support.data import Data, make_arrow_table, collect_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    def run_cli(*argv):
        main(list(map(str, argv)))
        return json.loads(capsys.readouterr().out)

    return run_cli


@pytest.fixture
def small(data_root):
    return Data(data_root / "sf0.001")


def test_publish_then_load_then_query(spark, run, small, tmp_path):
    pending_rows = brute_force.deduplicate_cards(small.rows("listing_rows"))
    assert run("publish", small.folder, tmp_path, "--keep-stored")["n_total"] == len(
        pending_rows
    )
    (export_dir,) = Table(spark, f"{tmp_path}/wide_csv").folders()
    assert run("load", export_dir, tmp_path)["main"]["n_inserted"] == len(pending_rows)
    result = run("query", "current_offers", tmp_path, tmp_path)
    expected_urls = {row["card_url"] for row in pending_rows} - {""}
    assert set(pq.read_table(result["folder"])["card_url"].to_pylist()) == expected_urls


def test_stream_processes_available_data_and_stops(spark, run, small, tmp_path):
    (tmp_path / "listing_pages").mkdir()
    fetches = make_arrow_table("listing_pages", small.rows("listing_pages"))
    pq.write_table(fetches, tmp_path / "listing_pages/1.parquet")
    run("stream", "fetch-health", tmp_path, tmp_path / "out")
    total_df = (
        Table(spark, f"{tmp_path}/out/fetch_health").read().agg({"n_fetches": "sum"})
    )
    assert collect_sorted_tuples(total_df) == [(len(brute_force.fetches(small)),)]


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_queries())
