"""Publishing reports that do not access the object store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    floor,
    lit,
    map_keys,
    when,
)

from slabworks.functions.links import extract_object_key
from slabworks.operators.joins import skew_aware_join
from slabworks.operators.sequences import (
    hour_block,
    with_adjacent_rows,
    with_running_aggregates,
)
from slabworks.publishing.uploads import outcome_counts, with_refusals
from slabworks.sources.object_store import MAX_ATTEMPTS


def summarize_crawl_outcomes(
    routed: DataFrame, upload_errors: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Summarize upload outcomes per crawl from the routed rows and the store's error log."""
    error_free_attempts = array_except(
        lit(list(range(1, max_attempts + 1))), map_keys("refusals")
    )
    first_success = when(col("refusals").isNull(), 1).otherwise(
        array_min(error_free_attempts)
    )
    is_pending = col("outcome") == "pending"
    result_columns = {
        "attempts": when(
            is_pending, coalesce(first_success, lit(max_attempts))
        ).otherwise(0),
        "outcome": when(~is_pending, col("outcome"))
        .when(first_success.isNull(), "failed")
        .otherwise("uploaded"),
    }
    counts = outcome_counts("uploaded", "kept", "no_image", "failed")
    bytes_uploaded = when(col("outcome") == "uploaded", col("n_bytes")).otherwise(0)
    return (
        with_refusals(routed, upload_errors, max_attempts)
        .withColumns(result_columns)
        .groupBy("crawl_id")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.sum("attempts").alias("n_attempts"),
            count_if(col("attempts") > 1).alias("n_retried"),
            F.sum(bytes_uploaded).alias("bytes_uploaded"),
        )
    )


def audit_object_store(
    images: DataFrame, stored_objects: DataFrame, link_base: str
) -> DataFrame:
    """Find objects that are linked but ``missing`` or ``empty``, or stored but ``unlinked``."""
    link_counts = (
        images.select(extract_object_key("image_link", link_base).alias("object_key"))
        .dropna()
        .groupBy("object_key")
        .agg(F.count("*").alias("n_links"))
    )
    problem = (
        when(col("n_links").isNull(), "unlinked")
        .when(col("size_bytes").isNull(), "missing")
        .when(col("size_bytes") == 0, "empty")
    )
    return (
        link_counts.join(stored_objects, "object_key", "full")
        .select("object_key", problem.alias("problem"), "n_links", "size_bytes")
        .filter(col("problem").isNotNull())
        .fillna({"n_links": 0})
    )


def detect_outages(
    upload_errors: DataFrame, gap_minutes: int = 10, min_objects: int = 10
) -> DataFrame:
    """Sessionize upload errors and return the sessions affecting at least ``min_objects`` objects.

    The threshold excludes isolated failures. A session ends after ``gap_minutes`` full clock
    minutes without an error. Sessionization runs on distinct minutes, partitioned by day, so its
    input stays small regardless of the number of errors.
    """
    minute = hour_block("failed_at") * 60 + F.minute("failed_at")
    errors = upload_errors.select(
        "object_key", "attempt", "failed_at", minute.alias("minute")
    )
    day = floor(col("minute") / (24 * 60))
    minutes = with_adjacent_rows(
        errors.select("minute").distinct(), [], ["minute"], day, ["minute"]
    )
    new_session_flag = expr(f"if(minute - previous.minute > {gap_minutes}, 1, 0)")
    sessions = with_running_aggregates(
        minutes, [], ["minute"], day, stretch=(F.sum, new_session_flag)
    )
    return (
        skew_aware_join(errors.distinct(), sessions, "minute", spread_by=["object_key"])
        .groupBy("stretch")
        .agg(
            F.min("failed_at").alias("started_at"),
            F.max("failed_at").alias("ended_at"),
            F.count("*").alias("n_refusals"),
            count_distinct("object_key").alias("n_objects"),
        )
        .filter(col("n_objects") >= min_objects)
        .drop("stretch")
    )
