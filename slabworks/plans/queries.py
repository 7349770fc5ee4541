"""Batch jobs exposed as queries. Each runs in a new directory and returns its written output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabworks.cards.cleaning import summarize_offers
from slabworks.catalog.offers import join_tables_on_id
from slabworks.functions.values import sha256
from slabworks.runtime import materialize, new_scratch_path
from slabworks.schemas import WIDE_SCHEMA
from slabworks.sources.inputs import read_catalog, read_table, read_tables
