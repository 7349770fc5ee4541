"""Pure-Python reference implementations that compute the expected job outputs row by row.

Covers logic that SQL cannot express: HTML, image and CSV parsing. No library parser is reused.
"""

import csv
import hashlib
import io
import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from functools import cache
from html.parser import HTMLParser

from slabworks.rules import COLORS, PALETTE, STONE_TYPES
from slabworks.schemas import CSV_LABELS, WIDE_SCHEMA
from tests.support.data import Data
from tests.support.pictures import decode_png

NUMBER_COLUMNS = ("availability", "thickness", "thickness_deviation", "price")
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def group_rows(rows, *columns) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[c] for c in columns) if len(columns) > 1 else row[columns[0]]
        ].append(row)
    return groups


def latest(rows, *columns) -> dict:
    groups = group_rows(rows, *columns)
    return {
        key: max(group, key=lambda row: row["fetch_id"])
        for key, group in groups.items()
    }


def deduplicate_cards(rows) -> list[dict]:
    return [group[0] for group in group_rows(rows, "crawl_id", "ordinal").values()]


def digest(content: bytes | None) -> str | None:
    return None if content is None else hashlib.sha256(content).hexdigest()


class Element:
    def __init__(self, tag="", attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in attributes}

    def inside(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.inside()

    def all(self, tag, css_class=None, having=None):
        return [
            node
            for node in self.inside()
            if isinstance(node, Element) and node.tag == tag
            if css_class is None
            or css_class in node.attributes.get("class", "").split()
            if having is None or having in node.attributes
        ]

    def first(self, *selector, **options):
        """Return the first matching descendant, or an element with an empty tag if none match."""
        return next(iter(self.all(*selector, **options)), Element())

    def text(self):
        return "".join(node.strip() for node in self.inside() if isinstance(node, str))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element("document")

    def handle_startendtag(self, tag, attrs):
        self.open.children.append(Element(tag, attrs, self.open))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open = self.open.children[-1]

    def handle_endtag(self, tag):
        node = self.open
        while node is not None and node.tag != tag:
            node = node.parent
        self.open = self.open if node is None else node.parent
        self.handle_comment("")

    def handle_comment(self, data):
        self.open.children.append(None)

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        children = self.open.children
        if self.open.tag not in ("script", "style"):
            children.append(
                (children.pop() if children and isinstance(children[-1], str) else "")
                + data
            )


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def parse_product_cards(html: str) -> list[dict] | None:
    container = parse_html(html).first("ul", "productlist")
    if not container.tag:
        return None
    items = container.all("li")
    nested_items = {descendant for item in items for descendant in item.all("li")}
    return [
        {
            "card_pos": position,
            "is_nested": item in nested_items,
            "name": item.first("div", "pname").text(),
            "stock_raw": item.first("p", "size").text(),
            "thickness_raw": item.first("p", "thickness").text(),
            "price_raw": item.first("span", "price").text(),
            "href": item.first("a", having="title").attributes.get("href"),
            "image_url": item.first("div", "imgbox")
            .first("img")
            .attributes.get("data-echo", ""),
        }
        for position, item in enumerate(items)
    ]


@cache
def fetches(data: Data) -> list[dict]:
    """Return page fetches deduplicated by fetch ID, with their parsed product cards."""
    rows = []
    for row in latest(data.rows("listing_pages"), "fetch_id").values():
        is_usable = row["status"] == 200 and row["html"] is not None
        cards = parse_product_cards(row["html"]) if is_usable else None
        rows.append(row | {"cards": cards, "n_cards": len(cards or ())})
    return rows


def pages(data: Data) -> list[dict]:
    return list(latest(fetches(data), "crawl_id", "page_no").values())


def flatten_page_cards(page_rows) -> list[dict]:
    return [page | card for page in page_rows for card in page["cards"] or ()]


def simulate_crawl(crawl_pages: list[dict]) -> dict:
    """Replay a crawl's pagination until a stop condition is met and summarize the result."""
    pages_by_number = {page["page_no"]: page for page in crawl_pages}
    kept_pages = []
    while True:
        stop_page = len(kept_pages) + 1
        page = pages_by_number.get(stop_page)
        if page is None:
            reason = "missing"
        elif page["status"] != 200:
            reason = "failed"
        elif not page["cards"]:
            reason = "no_list" if page["cards"] is None else "no_cards"
        else:
            kept_pages.append(page)
            if len(kept_pages) == 1 or page["n_cards"] == kept_pages[-2]["n_cards"]:
                continue
            reason = "count_changed"
        return {
            "kept": kept_pages,
            "stop_page": stop_page,
            "stop_reason": reason,
            "pages_kept": len(kept_pages),
            "cards_kept": len(flatten_page_cards(kept_pages)),
            "cards_lost": len(flatten_page_cards(crawl_pages))
            - len(flatten_page_cards(kept_pages)),
        }


@cache
def walks(data: Data) -> list[dict]:
    crawls = group_rows(pages(data), "crawl_id")
    return [
        {"crawl_id": crawl_id} | simulate_crawl(group)
        for crawl_id, group in crawls.items()
    ]


def numbered_cards(data: Data) -> list[dict]:
    return [
        card | {"ordinal": ordinal}
        for crawl in walks(data)
        for ordinal, card in enumerate(flatten_page_cards(crawl["kept"]))
    ]


@cache
def photos(data: Data) -> dict[str, bytes]:
    latest_fetches = latest(data.rows("image_blobs"), "image_url")
    return {
        url: row["image_bytes"]
        for url, row in latest_fetches.items()
        if url and row["status"] == 200 and row["image_bytes"] is not None
    }


@cache
def analyse(content: bytes) -> dict | None:
    pixels = decode_png(content)
    if pixels is None:
        return None
    width, height = len(pixels[0]), len(pixels)
    samples = [
        pixels[(2 * j + 1) * height // 100][(2 * i + 1) * width // 100]
        for j in range(50)
        for i in range(50)
    ]
    counts = Counter(samples)
    dominant_rgba = max(counts, key=counts.get)
    color, distance = nearest_anchor(dominant_rgba[:3])
    return {
        **dict(zip(("red", "green", "blue"), dominant_rgba)),
        "width": width,
        "height": height,
        "n_samples": counts[dominant_rgba],
        "color": color,
        "distance": distance,
        "samples": samples,
    }


@cache
def nearest_anchor(rgb: tuple) -> tuple[str, int]:
    distances = [
        (label, sum((a - b) ** 2 for a, b in zip(rgb, anchor)))
        for label, anchors in PALETTE.items()
        for anchor in anchors
    ]
    return min(distances, key=lambda pair: pair[1])


def readable_photos(data: Data) -> dict[str, dict]:
    return {
        url: stats
        for url, content in photos(data).items()
        if (stats := analyse(content))
    }


def label(name: str | None, keywords) -> str:
    return next(
        (keywords[keyword] for keyword in keywords if keyword in (name or "")), ""
    )


def with_card_color(data: Data, card: dict) -> dict:
    content = photos(data).get(card["image_url"])
    if color := label(card["name"], COLORS):
        return card | {"color": color, "color_source": "name"}
    if content is not None and analyse(content):
        return card | {"color": analyse(content)["color"], "color_source": "photo"}
    return card | {
        "color": "",
        "color_source": "no_photo" if content is None else "unreadable",
    }


def parse_decimal(text: str, flags: int = 0) -> float | None:
    return float(text) if re.fullmatch(DECIMAL_PATTERN, text, flags) else None


def parse_amount(text: str | None) -> float | None:
    return parse_decimal(
        ".".join("".join(filter(str.isdigit, part)) for part in (text or "").split("."))
    )


def thickness(text: str | None) -> tuple:
    head, paren, tail = (text or "").replace("Thickness：", "").partition("(")
    value = parse_decimal(head.replace("mm", "").strip())
    deviation = parse_decimal(
        tail.partition("(")[0].replace("mm)", "").replace("±", "").strip()
    )
    is_malformed = (head and value is None) or (paren and deviation is None)
    return (None, None) if is_malformed else (value, deviation)


def site_name(url: str | None) -> str | None:
    if not url:
        return None
    prefix, www, _ = url.partition("www.")
    name, dot_com, _ = url.partition(".com")
    return name[len(prefix + www) if www else 3 :] if dot_com else ""


def typed_rows(data: Data, cards: list[dict]) -> list[dict]:
    crawls = {crawl["crawl_id"]: crawl for crawl in data.rows("crawls")}
    rows = []
    for (crawl_id, href), group in group_rows(cards, "crawl_id", "href").items():
        if crawl_id not in crawls:
            continue
        card = min(group, key=lambda card: card["ordinal"])
        card_url = "" if href is None else crawls[crawl_id]["origin"] + href
        rows.append(
            with_card_color(data, card)
            | dict(
                zip(
                    ("thickness", "thickness_deviation"),
                    thickness(card["thickness_raw"]),
                )
            )
            | {
                "date_received": crawls[crawl_id]["finished_at"],
                "site_name": site_name(card_url),
                "name": card["name"] or "",
                "stone_type": label(card["name"], STONE_TYPES),
                "availability": parse_amount(card["stock_raw"]),
                "price": parse_amount(card["price_raw"]),
                "card_url": card_url,
                "image_url": card["image_url"] or "",
                "image_sha256": digest(photos(data).get(card["image_url"])),
            }
        )
    return rows


def parse_csv_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?", text, re.A
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def read_export(text: str | None) -> dict:
    """Parse a CSV export permissively and return its validation status, header and records."""
    empty_result = {
        "missing_columns": None,
        "n_extra": None,
        "header": [],
        "records": [],
    }
    if text is None:
        return empty_result | {"status": "missing"}
    # Append a sentinel line, which parses as its own record unless a quote is left unclosed.
    source = io.StringIO(text.removeprefix("\N{BOM}") + "\nEND", newline="")
    lines = [line for line in csv.reader(source) if line]
    quotes_closed = lines[-1] == ["END"]
    header, *lines = (lines[:-1] if quotes_closed else lines) or [None]
    if header is None:
        return empty_result | {"status": "empty"}
    column_by_label = {csv_label: name for name, csv_label in CSV_LABELS.items()}
    names = [column_by_label.get(raw_name, raw_name) for raw_name in header]
    missing_columns = [name for name in WIDE_SCHEMA.names if name not in names]
    records = []
    for record_no, fields in enumerate(lines, 1):
        record = {"record_no": record_no, "fields": fields, "status": "bad_shape"}
        if len(fields) == len(header) and (quotes_closed or record_no < len(lines)):
            raw = {
                name: fields[names.index(name)] if name in names else ""
                for name in WIDE_SCHEMA.names
            }
            values = {name: value or None for name, value in raw.items()}
            values |= {name: parse_decimal(raw[name], re.A) for name in NUMBER_COLUMNS}
            values["date_received"] = parse_csv_timestamp(raw["date_received"])
            n_bad_values = sum(bool(raw[name]) and values[name] is None for name in raw)
            status = (
                "bad_value" if n_bad_values or not values["date_received"] else "ok"
            )
            record |= values | {"n_bad_values": n_bad_values, "status": status}
        records.append(record)
    return {
        "status": "incomplete" if missing_columns else "ok",
        "missing_columns": ",".join(missing_columns),
        "n_extra": len(header) - len(WIDE_SCHEMA) + len(missing_columns),
        "header": header,
        "records": records,
    }


@cache
def exports(data: Data) -> list[dict]:
    return [row | read_export(row["csv_text"]) for row in data.rows("export_files")]


def strict_records(files: list[dict]) -> list[dict]:
    null_values = dict.fromkeys(WIDE_SCHEMA.names)
    return [
        {"file_id": file["file_id"]}
        | record
        | ({} if record["status"] == "ok" else null_values)
        for file in files
        if file["status"] == "ok"
        for record in file["records"]
    ]


def valid_records(data: Data) -> list[dict]:
    return [
        record for record in strict_records(exports(data)) if record["status"] == "ok"
    ]


def stored_rows(data: Data) -> list[dict]:
    rows_by_id = defaultdict(
        lambda: dict.fromkeys(WIDE_SCHEMA.names) | {"is_new": False}
    )
    for table in ("catalog_images", "catalog_main", "catalog_details"):
        for row in data.rows(table):
            rows_by_id[row["id"]] |= row
    return list(rows_by_id.values())


def current_offers(data: Data) -> list[dict]:
    offers = []
    for card_url, rows in group_rows(stored_rows(data), "card_url").items():
        if card_url:
            latest_row = max(rows, key=lambda row: (row["date_received"], row["id"]))
            offers.append(
                latest_row
                | {
                    c: None
                    for c in NUMBER_COLUMNS
                    if not math.isfinite(latest_row[c] or 0)
                }
            )
    return offers
