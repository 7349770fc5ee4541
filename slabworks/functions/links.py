"""Column expressions for page, product and published photo URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    lower,
    regexp_extract,
    substr,
    when,
)

from slabworks.functions.values import (
    ColumnOrName,
    as_column,
    is_non_empty,
    null_to_empty,
)


def build_page_url(base_url: ColumnOrName, page_no: ColumnOrName) -> Column:
    """Return ``base_url`` for page 1 and ``{base_url}/{page_no}`` for later pages."""
    paginated_url = concat(base_url, lit("/"), as_column(page_no).cast("string"))
    return when(as_column(page_no) > 1, paginated_url).otherwise(as_column(base_url))


def card_url(origin: ColumnOrName, href: ColumnOrName) -> Column:
    """Concatenate the origin and the card's raw ``href``; return ``''`` if either is null.

    The URL is not resolved or trimmed, because it is the product's natural key in the catalog.
    """
    return null_to_empty(concat(origin, href))


def site_name(url: ColumnOrName) -> Column:
    """Extract the catalog's short site name: the text between the first ``www.`` and ``.com``.

    Starts at the fourth character if ``www.`` is absent. Returns ``''`` if ``.com`` is absent, and
    null for a null or empty URL. Existing catalogs store these values, so this must not change.
    """
    start = instr(url, "www.") + 4
    return when(
        is_non_empty(url), as_column(url).substr(start, instr(url, ".com") - start)
    )


def host(url: ColumnOrName) -> Column:
    """Return the lowercase authority of a URL, or ``''`` if it has no scheme."""
    return lower(regexp_extract(url, "://([^/?#]*)", 1))


def object_key(
    crawl_id: ColumnOrName, ordinal: ColumnOrName, prefix: str = "images"
) -> Column:
    """Build the object key for a card's photo, namespaced by crawl ID to prevent overwrites."""
    photo_no = (as_column(ordinal) + 1).cast("string")
    return concat(lit(f"{prefix}/"), crawl_id, lit("/"), photo_no, lit(".jpg"))


def build_object_link(key: ColumnOrName, link_base: str) -> Column:
    """Build the public URL of a stored object."""
    return concat(lit(link_base), key)


def extract_object_key(link: ColumnOrName, link_base: str) -> Column:
    """Extract the object key from a public URL; return null if it is not under ``link_base``."""
    return when(
        as_column(link).startswith(link_base), substr(link, lit(len(link_base) + 1))
    )
