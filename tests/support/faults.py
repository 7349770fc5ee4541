"""Fault injection for crashing a job at a chosen commit."""

from contextlib import contextmanager
from unittest.mock import patch

from slabworks.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at(table: str, label: str = ""):
    """Simulate a crash after the table's data files are written but before the commit."""
    original_write_json = files.write_json

    def write_json_or_crash(spark, path, content):
        if f"/{table}/_commits/" in path and label in path.rpartition("/")[2]:
            raise SimulatedCrash(table)
        original_write_json(spark, path, content)

    with patch.object(files, "write_json", write_json_or_crash):
        yield
