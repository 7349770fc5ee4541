"""Fixtures for the LLM tests, whose small corpus adds synthetic edge cases to the input tables."""

from math import cos, nan, sin

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture
def small_batches(request, spark):
    """Use small Arrow batches to exercise processing across batch boundaries."""
    spark.conf.set(
        "spark.sql.execution.arrow.maxRecordsPerBatch", getattr(request, "param", 7)
    )
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture(autouse=True)
def usual_reads_afterwards(request):
    """Reset vectored reads, which a stage run standalone disables in the shared session."""
    spark = (
        request.getfixturevalue("spark") if "spark" in request.fixturenames else None
    )
    yield
    if spark:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")
