"""Schema definitions for all input tables and the catalog."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
TIME = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_WIDE_COLUMN_TYPES = {
    "date_received": TIME,
    "site_name": TEXT,
    "name": TEXT,
    "stone_type": TEXT,
    "color": TEXT,
    "availability": DOUBLE,
    "thickness": DOUBLE,
    "thickness_deviation": DOUBLE,
    "price": DOUBLE,
    "card_url": TEXT,
    "image_url": TEXT,
    "image_link": TEXT,
}

# The twelve columns that describe one offer.
WIDE_SCHEMA = struct_of(**_WIDE_COLUMN_TYPES)

# Header labels for those columns in a wide CSV file.
CSV_LABELS = {
    "date_received": "Дата получения",
    "site_name": "Сайт",
    "name": "Название",
    "stone_type": "Тип камня",
    "color": "Цвет камня",
    "availability": "Наличие (㎡)",
    "thickness": "Толщина, (мм)",
    "thickness_deviation": "Отклонение толщины, (мм)",
    "price": "Цена (USD/㎡)",
    "card_url": "Ссылка на карточку",
    "image_url": "URL картинки",
    "image_link": "Ссылка на изображение",
}


def _schema_with_id(*names: str) -> StructType:
    return struct_of(id=TEXT, **{name: _WIDE_COLUMN_TYPES[name] for name in names})


# The three catalog tables, in load order.
CATALOG_SCHEMAS = {
    "images": _schema_with_id("image_url", "image_link"),
    "main": _schema_with_id(
        "name", "stone_type", "color", "price", "card_url", "site_name", "date_received"
    ),
    "details": _schema_with_id("availability", "thickness", "thickness_deviation"),
}

# Composite key of a card: its crawl and its position in that crawl.
CARD_KEY = ["crawl_id", "ordinal"]

_PHOTO_FETCH_SCHEMA = struct_of(
    fetch_id=LONG, image_url=TEXT, status=INT, image_bytes=BYTES, fetched_at=TIME
)

INPUT_SCHEMAS = {
    "crawls": struct_of(
        crawl_id=TEXT,
        base_url=TEXT,
        origin=TEXT,
        max_pages=INT,
        started_at=TIME,
        finished_at=TIME,
    ),
    "listing_pages": struct_of(
        fetch_id=LONG,
        crawl_id=TEXT,
        page_no=INT,
        url=TEXT,
        status=INT,
        html=TEXT,
        fetched_at=TIME,
        landed_at=TIME,
    ),
    "raw_cards": struct_of(
        crawl_id=TEXT,
        page_no=INT,
        card_pos=INT,
        ordinal=LONG,
        name=TEXT,
        stock_raw=TEXT,
        thickness_raw=TEXT,
        price_raw=TEXT,
        href=TEXT,
        image_url=TEXT,
        scraped_at=TIME,
    ),
    "image_blobs": _PHOTO_FETCH_SCHEMA,
    "web_photos": _PHOTO_FETCH_SCHEMA,
    "listing_rows": struct_of(crawl_id=TEXT, ordinal=LONG, **_WIDE_COLUMN_TYPES),
    "stored_objects": struct_of(object_key=TEXT, size_bytes=LONG, stored_at=TIME),
    "upload_errors": struct_of(
        object_key=TEXT, attempt=INT, error_text=TEXT, failed_at=TIME
    ),
    "export_files": struct_of(
        file_id=LONG, crawl_id=TEXT, written_at=TIME, csv_text=TEXT
    ),
    "load_rows": struct_of(
        line_id=LONG, batch_id=LONG, sent_at=TIME, id=TEXT, **_WIDE_COLUMN_TYPES
    ),
    "catalog_images": CATALOG_SCHEMAS["images"],
    "catalog_main": CATALOG_SCHEMAS["main"],
    "catalog_details": CATALOG_SCHEMAS["details"],
    "pages": struct_of(page_id=LONG, url=TEXT, html=TEXT),
}
