"""Turn stone-slab listings into a product catalog, and report on it."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabworks.cards.cleaning import deduplicate_cards
from slabworks.catalog.store import AnyCatalog, Catalog, DatabaseCatalog
from slabworks.crawl.snapshot import take_snapshot
from slabworks.functions.charsets import FALLBACK_CHARSET
from slabworks.plans.build import build_from_cards, build_from_pages
from slabworks.plans.load import load_exports, load_split, split_exports
from slabworks.plans.publish import publish_catalog
from slabworks.plans.refresh import refresh
from slabworks.plans.upsert import upsert_lines
from slabworks.publishing.repairs import repair_links
from slabworks.publishing.uploads import Publisher, outcome_counts
from slabworks.rules import DEFAULT_RULES, Rules
from slabworks.runtime import build_session, resolve_shared_path
from slabworks.schemas import INPUT_SCHEMAS, WIDE_SCHEMA
from slabworks.sources.database import Database
from slabworks.sources.inputs import read_catalog, read_tables
from slabworks.sources.object_store import ObjectStore
from slabworks.sources.tables import Table
from slabworks.sources.web import LiveWeb, ReplayWebClient
from slabworks.streaming import cards, loading, pages, rows
from slabworks.streaming.running import Pace, read_parquet_stream

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = "crawl cards photos publishing exports catalog market matching learning plans streaming"
_STREAM_JOBS = (
    *("page-cards", "crawl-progress", "fetch-health", "clean-cards", "card-colors"),
    *("price-alerts", "publish", "upsert", "exports"),
)


def discover_queries() -> dict[str, Query]:
    """The public functions of every subject's ``queries`` module."""
    modules = [
        import_module(f"slabworks.{subject}.queries")
        for subject in _QUERY_PACKAGES.split()
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_inputs(spark: SparkSession, args: Namespace, *names: str) -> list[DataFrame]:
    return read_tables(spark, args.input, *names, check=True)


def _create_store(spark: SparkSession, args: Namespace) -> ObjectStore:
    if args.s3_endpoint:
        return ObjectStore.s3(args.s3_endpoint, args.store, link_base=args.link_base)
    folder = resolve_shared_path(
        spark, args.store or f"{args.output}/store", args.store_is_shared
    )
    return ObjectStore.at(folder, args.link_base)


def _create_publisher(spark: SparkSession, args: Namespace) -> Publisher:
    stored = (
        _read_inputs(spark, args, "stored_objects")[0] if args.keep_stored else None
    )
    return Publisher(
        _create_store(spark, args), stored, overwrite=not args.no_overwrite
    )


def _open_catalog(spark: SparkSession, args: Namespace) -> AnyCatalog:
    initial = (
        read_catalog(spark, args.start_from, check=True) if args.start_from else None
    )
    if getattr(args, "database", None):
        return DatabaseCatalog(Database(spark, **args.database), initial)
    return Catalog(spark, args.catalog or args.output, initial)


def _crawl(spark: SparkSession, args: Namespace) -> dict:
    """Crawl the listings in the table crawls, and land their pages and photos."""
    limits = {"tasks": args.tasks, "slots_per_host": args.per_host}
    web = LiveWeb(headers=dict(args.header), charset=args.charset, **limits)
    if args.recorded:
        web = ReplayWebClient(
            *_read_inputs(spark, args, "listing_pages", "image_blobs")
        )
    requests = take_snapshot(
        *_read_inputs(spark, args, "crawls"), web, args.output, growth=args.growth
    )
    counts = requests.agg(
        F.count("*").alias("n_requests"), F.count("sha256").alias("n_landed")
    )
    return counts.first().asDict()


def _refresh(spark: SparkSession, args: Namespace) -> dict:
    """Build, publish, split and load. Started again, it skips the finished stages."""
    publisher = _create_publisher(spark, args)
    catalog = _open_catalog(spark, args)
    return refresh(spark, args.input, args.output, publisher, catalog, args.rules)


def _build(spark: SparkSession, args: Namespace) -> dict:
    """Turn saved pages and photos into the typed catalog."""
    inputs = _read_inputs(spark, args, "crawls", "listing_pages", "image_blobs")
    return build_from_pages(*inputs, args.output, args.rules).counts


def _rebuild(spark: SparkSession, args: Namespace) -> dict:
    """Backfill the typed catalog from archived raw cards."""
    inputs = _read_inputs(spark, args, "crawls", "raw_cards", "image_blobs")
    return build_from_cards(*inputs, args.output, args.rules, args.crawl).counts


def _publish(spark: SparkSession, args: Namespace) -> dict:
    """Upload the photos of the table listing_rows, and export the rows as wide CSV."""
    waiting, fetches = _read_inputs(spark, args, "listing_rows", "image_blobs")
    waiting = deduplicate_cards(waiting, *WIDE_SCHEMA.names)
    return publish_catalog(
        waiting, _create_publisher(spark, args), args.output, fetches
    ).counts


def _repair_links(spark: SparkSession, args: Namespace) -> dict:
    """Upload the catalog's photos that the store lacks, and update their links."""
    inputs = _read_inputs(spark, args, "stored_objects", "image_blobs")
    repairs = repair_links(
        _open_catalog(spark, args), *inputs, _create_store(spark, args), args.output
    )
    counts = outcome_counts("repaired", "no_photo", "failed")
    return (
        repairs.agg(*[count.alias(name) for name, count in counts.items()])
        .first()
        .asDict()
    )


def _split(spark: SparkSession, args: Namespace) -> dict:
    """Split a folder of wide CSV files into the images, main and details CSV tables."""
    return split_exports(spark, args.input, args.output)


def _load(spark: SparkSession, args: Namespace) -> dict:
    """Load a folder of wide CSV files into the catalog."""
    return load_exports(spark, args.input, _open_catalog(spark, args), args.output)


def _load_tables(spark: SparkSession, args: Namespace) -> dict:
    """Load the images, main and details CSV tables into the catalog, under their own ids."""
    return load_split(spark, args.input, _open_catalog(spark, args), args.output)


def _upsert(spark: SparkSession, args: Namespace) -> dict:
    """Merge the keyed lines of the table load_rows into the catalog."""
    return upsert_lines(
        *_read_inputs(spark, args, "load_rows"), _open_catalog(spark, args)
    )


def _stream(spark: SparkSession, args: Namespace) -> dict:
    """Run a continuous job on the files that arrive in INPUT/<table name>/."""

    def arriving(table: str) -> DataFrame:
        return read_parquet_stream(
            spark, f"{args.input}/{table}", INPUT_SCHEMAS[table], args.files_per_batch
        )

    into = args.output, Pace(args.every)
    match args.job:
        case "page-cards":
            running = pages.append_cards(arriving("listing_pages"), *into)
        case "crawl-progress":
            running = pages.follow_crawls(arriving("listing_pages"), *into)
        case "fetch-health":
            running = pages.watch_fetch_health(arriving("listing_pages"), *into)
        case "clean-cards":
            running = cards.keep_first_cards(arriving("raw_cards"), *into, args.rules)
        case "card-colors":
            streams = arriving("raw_cards"), arriving("image_blobs")
            running = cards.maintain_card_colors(*streams, *into, args.rules)
        case "price-alerts":
            running = rows.alert_on_price_drops(arriving("listing_rows"), *into)
        case "publish":
            fixed = *_read_inputs(spark, args, "image_blobs"), _create_publisher(
                spark, args
            )
            running = rows.publish_photos(arriving("listing_rows"), *fixed, *into)
        case "upsert":
            lines = arriving("load_rows")
            running = loading.upsert_line_stream(
                lines, _open_catalog(spark, args), *into
            )
        case _:
            source = spark, f"{args.input}/exports", _open_catalog(spark, args)
            running = loading.load_export_stream(*source, *into, args.files_per_batch)
    running.query.awaitTermination()
    return {"stream_id": running.query.id}


def _query(spark: SparkSession, args: Namespace) -> dict:
    """Run a named query on a data folder and save its result."""
    result = Table(spark, f"{args.output}/{args.name}")
    n_rows = result.replace(discover_queries()[args.name](spark, args.input)).count()
    return {"n_rows": n_rows, "folder": result.folders()[0]}


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _header(line: str) -> tuple[str, str]:
    name, value = line.split(":", 1)
    return name.strip(), value.strip()


def _rule_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--rules",
        type=lambda path: Rules(**_json_file(path)),
        default=DEFAULT_RULES,
        help="JSON file with any of stone_types, colors, palette and smooth_photos",
    )


def _store_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--store", help="folder or bucket for the photos (default: OUTPUT/store)"
    )
    command.add_argument(
        "--store-is-shared",
        action="store_true",
        help="every executor has this folder mounted",
    )
    command.add_argument(
        "--s3-endpoint", help="S3-compatible service; --store names the bucket"
    )
    command.add_argument("--link-base", help="prefix of the public links to the photos")


def _publishing_options(command: argparse.ArgumentParser) -> None:
    _store_options(command)
    command.add_argument(
        "--keep-stored",
        action="store_true",
        help="reuse the objects in the table stored_objects",
    )
    command.add_argument(
        "--no-overwrite",
        action="store_true",
        help="reuse every object that the store has",
    )


def _catalog_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--catalog", help="folder of the catalog tables (default: OUTPUT)"
    )
    command.add_argument(
        "--start-from", help="data folder whose catalog a new one starts out as"
    )


def _database_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--database",
        type=_json_file,
        help="load into SQL: JSON file with url, and any of properties, schema, connections",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slabworks", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add(run: Callable, *option_groups: Callable, **first: Sequence[str]):
        title = run.__name__[1:].replace("_", "-")
        command = commands.add_parser(title, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for name, choices in first.items():
            command.add_argument(
                name, choices=choices, metavar=name, help=", ".join(choices)
            )
        command.add_argument("input", help="folder to read from")
        command.add_argument("output", help="folder to write to")
        for add_options in option_groups:
            add_options(command)
        return command

    crawl = add(_crawl)
    crawl.add_argument(
        "--recorded", action="store_true", help="replay the responses in INPUT"
    )
    crawl.add_argument(
        "--growth", type=int, default=2, help="how fast waves of pages grow"
    )
    crawl.add_argument(
        "--tasks", type=int, help="tasks that fetch at a time (default: all cores)"
    )
    crawl.add_argument(
        "--per-host", type=int, default=4, help="requests to one host at a time"
    )
    crawl.add_argument(
        "--header",
        type=_header,
        action="append",
        default=[],
        help="'Name: value'; may be repeated",
    )
    crawl.add_argument(
        "--charset",
        default=FALLBACK_CHARSET,
        help="for pages that name none and are not UTF-8",
    )
    add(
        _refresh,
        _rule_options,
        _publishing_options,
        _catalog_options,
        _database_options,
    )
    add(_build, _rule_options)
    add(_rebuild, _rule_options).add_argument(
        "--crawl", nargs="+", help="only these crawl ids"
    )
    add(_publish, _publishing_options)
    add(_repair_links, _store_options, _catalog_options, _database_options)
    add(_split)
    add(_load, _catalog_options, _database_options)
    add(_load_tables, _catalog_options, _database_options)
    add(_upsert, _catalog_options, _database_options)
    stream = add(
        _stream, _rule_options, _publishing_options, _catalog_options, job=_STREAM_JOBS
    )
    stream.add_argument(
        "--every", help="e.g. '1 minute' (default: catch up, then stop)"
    )
    stream.add_argument("--files-per-batch", type=int)
    add(_query, name=list(discover_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its counts as JSON. A failed job ends with its exception."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is None:
        for name, query in discover_queries().items():
            print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")
        return
    if getattr(args, "s3_endpoint", None) and not args.store:
        parser.error("--s3-endpoint needs --store to name the bucket")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("slabworks").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    print(json.dumps(args.run(spark, args), ensure_ascii=False))
