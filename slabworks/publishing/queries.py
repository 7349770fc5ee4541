"""Publishing queries. Each uses a new, empty directory as its object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabworks.cards.cleaning import deduplicate_cards
from slabworks.functions.links import build_object_link
from slabworks.functions.values import byte_count
from slabworks.photos.content import attach_photos, get_current_photos
from slabworks.publishing import reports
from slabworks.publishing.repairs import repair_links
from slabworks.runtime import new_scratch_path
from slabworks.schemas import CARD_KEY, WIDE_SCHEMA
from slabworks.sources.inputs import read_table, read_tables
from slabworks.sources.object_store import ObjectStore
from slabworks.sources.tables import Table


def _load_pending_uploads(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    listings, fetches = read_tables(
        spark, data_dir, "listing_rows", "image_blobs", check=True
    )
    return deduplicate_cards(listings, *columns), fetches


def upload_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the photo store's write outages and the number of objects affected by each."""
    return reports.detect_outages(read_table(spark, data_dir, "upload_errors"))
