"""Queries over the wide CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabworks.cards.cleaning import deduplicate_cards
from slabworks.runtime import new_scratch_path, repartition_if_small
from slabworks.schemas import CSV_LABELS, WIDE_SCHEMA
from slabworks.sources.inputs import read_table
