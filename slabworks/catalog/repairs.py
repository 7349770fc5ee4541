"""Detect and repair catalog errors caused by failed loads, duplicate loads and outdated rules."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from slabworks.catalog.offers import join_tables_on_id
from slabworks.catalog.store import Catalog
from slabworks.functions.values import empty_to_null, is_non_empty
from slabworks.functions.words import classify
from slabworks.operators.joins import skew_aware_join
from slabworks.rules import DEFAULT_RULES, Rules
from slabworks.runtime import run_in_parallel, materialize
from slabworks.sources.tables import Table


def find_incomplete_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find ids that are present in some but not all of the tables."""
    projected = {name: table.select("id") for name, table in tables.items()}
    projected["main"] = tables["main"].select("id", "card_url", "date_received")
    incomplete = join_tables_on_id(projected).filter(col("n_tables") < len(tables))
    return incomplete.select(
        "id", *[f"in_{name}" for name in tables], "card_url", "date_received"
    )


def find_duplicate_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find ids with a duplicate URL and timestamp, and map each to the surviving ``kept_id``.

    The id present in the most tables is kept, with ties broken by the highest id.
    """
    observation_key = ["card_url", "date_received"]
    rows_with_url = (
        tables["main"].filter(is_non_empty("card_url")).select("id", *observation_key)
    )
    duplicate_keys = (
        rows_with_url.groupBy(*observation_key).count().filter(col("count") > 1)
    )
    rows = skew_aware_join(
        rows_with_url, duplicate_keys, observation_key, "left_semi", spread_by=["id"]
    )
    for name in ("images", "details"):
        rows = rows.join(tables[name].select("id", lit(1).alias(name)), "id", "left")
    rows = materialize(
        rows.withColumn("n_others", expr("nvl(images, 0) + nvl(details, 0)"))
    )
    surviving_ids = rows.groupBy(*observation_key).agg(
        F.max(struct("n_others", "id"))["id"].alias("kept_id")
    )
    return (
        skew_aware_join(rows, surviving_ids, observation_key, spread_by=["id"])
        .filter("id != kept_id")
        .selectExpr("id AS removed_id", "kept_id", *observation_key)
    )


def remove_duplicate_ids(catalog: Catalog, removal_log: Table) -> DataFrame:
    """Delete ids from :func:`find_duplicate_ids` in all three tables; return all removals so far.

    The ids are appended to ``removal_log`` before any table changes. A restart replays the log,
    so a failure between table writes cannot change which duplicate is kept.
    """

    def read_catalog_excluding(removals: DataFrame) -> dict[str, DataFrame]:
        ids = removals.selectExpr("removed_id AS id")
        return {
            name: rows.join(ids, "id", "left_anti")
            for name, rows in catalog.read().items()
        }

    removal_log.append(
        find_duplicate_ids(
            read_catalog_excluding(removal_log.read())
            if removal_log.exists()
            else catalog.read()
        )
    )
    removals = removal_log.read()
    writes = [
        partial(catalog.tables[name].replace, rows)
        for name, rows in read_catalog_excluding(removals).items()
    ]
    run_in_parallel(catalog.spark, *writes)
    return removals


def _with_new_labels(main: DataFrame, rules: Rules) -> DataFrame:
    """Add labels from the name, falling back to the stored colour as it may come from a photo."""
    return main.withColumns(
        {
            "new_stone_type": empty_to_null(classify("name", rules.stone_types)),
            "new_color": coalesce(
                empty_to_null(classify("name", rules.colors)), "color"
            ),
        }
    )


def reclassify(
    main: DataFrame, output: Table, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Relabel ``main`` using ``rules``, write it to ``output`` and return the changed rows."""
    relabelled = _with_new_labels(main, rules)
    labels = {"stone_type": col("new_stone_type"), "color": col("new_color")}
    output.replace(relabelled.withColumns(labels).select(*main.columns))
    is_unchanged = expr("stone_type <=> new_stone_type AND color <=> new_color")
    return relabelled.filter(~is_unchanged).selectExpr(
        "id",
        "stone_type AS old_stone_type",
        "new_stone_type",
        "color AS old_color",
        "new_color",
    )
