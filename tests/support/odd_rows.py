"""Generate edge-case rows for every input table, within each table's constraints.

All data is synthetic, including the corrupted text and images.
"""

import random
from datetime import datetime, timedelta

import numpy as np

from slabworks.rules import COLORS, STONE_TYPES
from slabworks.schemas import CATALOG_SCHEMAS, CSV_LABELS
from tests.support.pictures import encode_png, make_solid_png

NAN, INF = float("nan"), float("inf")

TEXTS = [
    *[
        "",
        " ",
        "NA",
        "null",
        '"',
        '""',
        'a "b", c',
        "back\\slash\\",
        '\\"',
        "#note",
        "*",
        " pad ",
    ],
    *[
        "line\nbreak",
        "two\r\nends",
        "lone\rreturn",
        "\n",
        "tab\t",
        "\U0001f48e",
        "￮",
        "é",
    ],
]
AMOUNTS = [
    *[
        None,
        "",
        ".",
        "$45.50/㎡",
        "US$1,234.5",
        "$45-60",
        "-5",
        "120 m2",
        "120 m²",
        "Approx. 30",
    ],
    *[
        "12 sq.m",
        "１２",
        "٣٦.٥ $",
        "\U0001d7d9\U0001d7da",
        "Yard ① 9",
        "H₂O 5",
        "½ 7",
        "⑩ 3",
        "0",
    ],
    *[
        "1,2345.6",
        "12,5",
        "1.2.3",
        "1e5",
        "7.",
        "5\n",
        "Negotiable",
        "१,२३४",
        "00012",
        "$20",
        "$31",
    ],
]
THICKNESSES = [
    *[
        None,
        "",
        "Thickness：",
        "Thickness：18mm(±1mm)",
        "18 mm (± 0.5 mm)",
        "18mm(-1mm)",
        "20mm",
    ],
    *[
        "(±1mm)",
        " (±1mm)",
        "18mm(±1)",
        "2cm",
        "18d",
        "18f",
        "0x1p3",
        "Thickness:18mm",
        "18mm(",
    ],
    *[
        "\xa018mm ",
        "１８mm(±１mm)(x)",
        "1e1mm(.5mm)",
        "1mm8",
        "mm",
        "nan",
        "Infinity",
        "1_0",
    ],
    *[
        "+18.mm(+1mm)",
        "18mm\n",
        "18MM",
        "18(1m±m)",
        "1Thickness：8",
        "18²",
        "18mm((1mm)",
        "mm(1mm)",
    ],
]
NUMBERS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -3.0,
    1e-7,
    1.5e12,
    5.0,
    20.0,
    20.0,
    35.5,
    80.0,
    80.0,
]
MARKUP = [
    *[
        "<li>",
        "</li>",
        "<LI class=x>",
        "<li/>",
        "<ul>",
        "</ul>",
        "<div>",
        "</div>",
        "</p>",
        "</b>",
    ],
    *[
        '<div class="pname">',
        "<div class='a pname'>",
        "<DIV CLASS=pname>",
        '<div class="Pname">',
    ],
    *[
        "<p class=size>",
        '<p class="thickness">',
        '<span class="price">',
        "</span>",
        "<b>",
        "<br>",
    ],
    *[
        "<div class=imgbox>",
        '<img data-echo="u1?a&amp;b">',
        "<img src=x>",
        "<img data-echo>",
    ],
    *[
        '<a title href="/p/1">',
        "<a href=/x>",
        '<a title="a>b">',
        "<a title=t href=/p/2/>",
        "</a>",
    ],
    *[
        '<a TITLE="" href="">',
        "<!-- <li> -->",
        "<script>'<li></ul>'</script>",
        "</br>",
        "<p/>",
    ],
    *[
        "<STYLE>li<b{}</Style >",
        " Blue ",
        "Onyx",
        "&nbsp;Gold &amp; Red",
        "1 < 2",
        "&#x24;12",
        "\n",
    ],
]
CSV_VALUES = [
    "",
    '""',
    " 1",
    "1 ",
    "+5",
    "-.5e3",
    "1.",
    "1,5",
    "NaN",
    "１",
    "1d",
    "12",
    "7.25",
]
CSV_TIMES = [
    *["2025-03-09 02:30:00", "2025-10-03 14:05:09.1", "2024-02-29 23:59:59.999999"] * 4,
    *[
        "2025-02-30 00:00:00",
        "2025-1-3 04:05:06",
        "2025-10-03T14:05:09",
        "2025-10-03 24:00:00",
    ],
    *["2025-10-03 14:05:60", "2025-10-03 14:05:09.1234567", "0000-01-01 00:00:00", ""],
]

CRAWL_IDS = [
    "",
    "..",
    "a/b",
    "sp ace",
    "100%",
    "é",
    "\U0001f48e",
    "￮",
    *map(str, range(22)),
]
ORIGINS = [
    "https://www.a.example.com",
    "https://shop.example.com",
    "https://www.example.org",
    "x",
]
PHOTO_URLS = [f"https://img.example.com/odd/{n}" for n in range(110)]
LINKS = [f"https://www.a.example.com/odd/{n}" for n in [*range(150), "\U0001f48e", "￮"]]
# Timestamps near month and week boundaries, and in the DST gap and overlap.
TIMES = [
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 2, 28, 12),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 23, 40),
    datetime(2025, 11, 2, 1, 30),
]
CSV_HEADER = ",".join(CSV_LABELS)


def make_csv_line(name: str) -> str:
    """Return a wide CSV line matching ``CSV_HEADER`` with only the timestamp and name set."""
    return f"2025-10-03 14:05:09,,{name},,,,,,,,,"


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    catalog = generator.catalog()
    listing_rows = generator.with_copies(generator.listing_rows())
    keys = sorted(
        {f"images/{row['crawl_id']}/{row['ordinal'] + 1}.jpg" for row in listing_rows}
    )
    return {
        "crawls": generator.crawls(),
        "listing_pages": generator.with_copies(generator.listing_pages()),
        "raw_cards": generator.with_copies(generator.raw_cards()),
        "image_blobs": generator.with_copies(generator.image_blobs()),
        "listing_rows": listing_rows,
        "stored_objects": generator.stored_objects(keys),
        "upload_errors": generator.with_copies(generator.upload_errors(keys)),
        "export_files": generator.export_files(),
        "load_rows": generator.with_copies(generator.load_rows()),
        "pages": generator.pages(),
        **catalog,
    }


class _EdgeCaseGenerator(random.Random):
    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def time(self):
        return self.choice(TIMES) + timedelta(
            minutes=self.choice([0, 0, 10, 25, 61, 3000])
        )

    def name(self):
        if self.random() < 0.15:
            return self.choice([None, *TEXTS])
        if self.random() < 0.2:
            return " ".join(
                self.sample([f"w{n}" for n in range(19)], self.randint(9, 19))
            )
        words = [
            *STONE_TYPES,
            *list(COLORS)[8:],
            "GOLDEN",
            "Édition",
            "slab2",
            "слэб",
            "3/4",
        ]
        return self.choice([" ", ", ", ""]).join(self.sample(words, self.randint(1, 6)))

    def photo_url(self):
        return self.choice(
            [None, "", "never fetched", *PHOTO_URLS[:1] * 20, *PHOTO_URLS]
        )

    def wide(self):
        return {
            "date_received": self.time(),
            "site_name": self.choice([None, "", "*", "a", "a", "a", "b", "c"]),
            "name": self.name(),
            "stone_type": self.choice(
                [None, "", "Мрамор", "Мрамор", "Мрамор", "Оникс"]
            ),
            "color": self.choice(
                [None, "", "Белый", "Белый", "Белый", "Белый", "Синий"]
            ),
            "availability": self.choice(NUMBERS),
            "thickness": self.choice([*NUMBERS[:7], *[16 + n / 4 for n in range(30)]]),
            "thickness_deviation": self.choice(NUMBERS),
            "price": self.choice([*NUMBERS, *map(float, range(18, 34))]),
            "card_url": self.choice([None, "", *LINKS[:3] * 20, *LINKS]),
            "image_url": self.photo_url(),
            "image_link": self.choice(
                [
                    None,
                    "",
                    "elsewhere",
                    *[f"https://objects.example.com/slabs/{k}" for k in TEXTS],
                ]
            ),
        }

    def crawls(self):
        return [
            {
                "crawl_id": crawl_id,
                "base_url": self.choice(
                    ["https://a.example.com/s/", "https://b.example.com/?q=1"]
                ),
                "origin": self.choice(ORIGINS),
                "max_pages": self.choice([-1, 0, 1, 2, 3, 9, 9, 9, 12_345]),
                "started_at": self.time(),
                "finished_at": self.time(),
            }
            for crawl_id in CRAWL_IDS[:-2]
        ]

    def soup(self):
        return "".join(self.choices(MARKUP, k=self.randint(0, 60)))

    def page(self, n_cards):
        if self.random() < 0.15:
            return f"<div>{self.soup()}<ul class='wide productlist'><li>{self.soup()}"
        cards = "".join(
            f'<li><div class=imgbox><img data-echo="{self.photo_url() or ""}"></div>'
            f'<div class=pname><a title href="/p/{self.randrange(9)}">{self.name() or ""}</a></div>'
            f"<p class=thickness>{self.choice(THICKNESSES[1:])}</p>"
            f"<p class=size>{self.choice(AMOUNTS[1:])}</p>"
            f"<span class=price>{self.choice(AMOUNTS[1:])}</span></li>"
            for _ in range(n_cards)
        )
        return self.choice(
            [None, "<p>robot?", *[f"<ul class=productlist>{cards}</ul>"] * 30]
        )

    def listing_pages(self):
        rows = []
        for crawl_id in CRAWL_IDS:
            page_numbers = [
                n for n in range(1, self.randint(2, 8)) if self.random() < 0.95
            ]
            for page_no in page_numbers + self.choices([-1, 0, 1, 2, 2**31 - 1], k=2):
                fetched_at = self.time()
                rows.append(
                    {
                        "fetch_id": 10**12 + len(rows),
                        "crawl_id": crawl_id,
                        "page_no": page_no,
                        "url": self.choice(
                            ["", "no scheme", "HTTP://A.Example:80?x", "a://#b://c"]
                        ),
                        "status": self.choice([None, 403, 429, 500, *[200] * 40]),
                        "html": self.page(self.choice([0, 2, 4, *[3] * 20])),
                        "fetched_at": fetched_at,
                        "landed_at": fetched_at
                        + timedelta(seconds=self.choice([5, 3600, 3600.001])),
                    }
                )
        return rows

    def pages(self):
        urls = [None, "", *ORIGINS, "https://www.compare.example.com/"]
        return [
            {
                "page_id": -n,
                "url": self.choice(urls),
                "html": self.soup() * 2 if n > 1 else None,
            }
            for n in range(1, 60)
        ]

    def raw_cards(self):
        return [
            {
                "crawl_id": crawl_id,
                "page_no": 1,
                "card_pos": ordinal,
                "ordinal": ordinal,
                "name": self.name(),
                "stock_raw": self.choice(AMOUNTS[: self.choice([2, 99])]),
                "thickness_raw": self.choice(THICKNESSES),
                "price_raw": self.choice(AMOUNTS[: self.choice([4, 99])]),
                "href": self.choice(
                    [None, "", "/P/1", "/p/1 ", *[f"/p/{n}" for n in range(9)]]
                ),
                "image_url": self.photo_url(),
                "scraped_at": self.time(),
            }
            for crawl_id in CRAWL_IDS[:8] + CRAWL_IDS[10:]
            for ordinal in range(self.randint(1, 40))
        ]

    def picture(self, rng):
        """Generate a PNG by perturbing one of a few base patterns, so near-duplicates occur."""
        channels = self.randint(1, 4)
        blocks = np.random.default_rng(self.randrange(3)).integers(0, 2, (12, 12))
        blocks.flat[rng.integers(0, 144, self.randint(0, 6))] = 2
        size = self.choice([(12, 12), (12, 12), (12, 12), (1, 1), (1, 7), (9, 1)])
        blocks = blocks[: size[0], : size[1]]
        colors = np.sort(rng.integers(0, 256, (3, 4)), 0)
        filters = self.sample(range(5), self.randint(1, 5))
        if self.random() < 0.25:
            return encode_png(blocks[..., None], filters, palette=colors[:, :3])
        return encode_png(colors[blocks, :channels], filters)

    def image_blobs(self):
        rng = np.random.default_rng(self.randrange(100))
        rows = []
        for url in PHOTO_URLS + self.choices(PHOTO_URLS[1:], k=30):
            png = self.picture(rng)
            edge_cases = [
                None,
                b"",
                b"<html>",
                png[:-1],
                png[:40],
                *[make_solid_png(250, 250, 250)] * 3,
            ]
            rows.append(
                {
                    "fetch_id": (
                        -len(rows) - 1 if self.random() < 0.5 else 10**12 + len(rows)
                    ),
                    "image_url": url,
                    "status": self.choice([None, 404, *[200] * 20]),
                    "image_bytes": (
                        self.choice([*edge_cases, *[png] * 30]) if rows else png
                    ),
                    "fetched_at": self.time(),
                }
            )
        return rows

    def listing_rows(self):
        rows = []
        for crawl_id in CRAWL_IDS[:14]:
            for ordinal in self.sample(range(40), 20):
                row = self.wide() | {"crawl_id": crawl_id, "ordinal": ordinal}
                for column in ("card_url", "color", "image_url", "name", "stone_type"):
                    row[column] = row[column] or ""
                rows.append(
                    row | {"image_link": self.choice([row["image_link"], *[None] * 5])}
                )
        return rows

    def stored_objects(self, keys):
        return [
            {
                "object_key": key,
                "size_bytes": self.choice([0, 9]),
                "stored_at": self.time(),
            }
            for key in self.sample(keys, 50) + TEXTS[::2]
        ]

    def upload_errors(self, keys):
        return [
            {
                "object_key": key,
                "attempt": attempt,
                "error_text": self.choice([None, "", f"refused {attempt}"]),
                "failed_at": self.time(),
            }
            for key in self.sample(keys, 150)
            for attempt in self.sample(range(5), self.randint(1, 5))
        ]

    def csv_file(self):
        def format_field(value):
            needs_quotes = (
                any(char in value for char in ',"\r\n') or self.random() < 0.1
            )
            return (
                '"' + value.replace('"', '""') + '"'
                if needs_quotes and value != '""'
                else value
            )

        def generate_value(column):
            if column == "date_received":
                return self.choice(CSV_TIMES)
            if column in CATALOG_SCHEMAS["details"].names or column == "price":
                return self.choice(CSV_VALUES[self.choice([0, -2, -2, -2]) :])
            return self.choice(TEXTS)

        columns = [
            *CSV_LABELS,
            *self.choices(["extra", "", "price"], k=self.choice([0, 0, 2])),
        ]
        columns = self.sample(columns, len(columns) - self.choice([0, 0, 0, 2]))
        lines = [
            [
                self.choice([column, CSV_LABELS.get(column, column)])
                for column in columns
            ]
        ]
        for _ in range(self.choice([0, 1, 12, 12])):
            fields = [generate_value(column) for column in columns]
            lines.append(
                self.choice([[], [" "], fields[1:], [*fields, ""], *[fields] * 12])
            )
        newline = self.choice(["\n", "\r\n"])
        body = newline.join(",".join(map(format_field, line)) for line in lines)
        unclosed_quote_line = (
            newline + "," * (len(columns) - 1) + '"never closed' + newline
        )
        return (
            self.choice(["", "\N{BOM}", newline, "\N{BOM}\n"])
            + body
            + self.choice(["", newline, unclosed_quote_line])
        )

    def export_files(self):
        texts = [
            None,
            "",
            "\N{BOM}",
            "\n\r\n",
            " ",
            *[self.csv_file() for _ in range(40)],
        ]
        return [
            {
                "file_id": -n,
                "crawl_id": "0",
                "written_at": self.time(),
                "csv_text": text,
            }
            for n, text in enumerate([*texts, *texts[-3:]], 1)
        ]

    def catalog(self):
        rows = [self.wide() | {"id": f"odd-{n}"} for n in range(400)]
        # Build a chain of products, most with no stone type, each sharing a photo with the next.
        for n, url in enumerate(PHOTO_URLS[60:]):
            for row in rows:
                row["image_url"] = None if row["image_url"] == url else row["image_url"]
            for chain_index in (n, n + 1):
                overrides = {
                    "card_url": f"chain/{chain_index * 37 % 101}",
                    "image_url": url,
                }
                overrides["stone_type"] = None if chain_index % 9 else "Гранит"
                rows.append(self.wide() | overrides | {"id": f"odd-{len(rows)}"})
        return {
            f"catalog_{name}": [row for row in rows if self.random() < 0.95]
            for name in CATALOG_SCHEMAS
        }

    def load_rows(self):
        rows, record = [], {}
        for n in range(200):
            updates = dict(
                self.sample(sorted(self.wide().items()), self.choice([0, 1, 12]))
            )
            record = self.wide() | record | updates
            if n % 3 == 0:
                record["id"] = self.choice(
                    [*["odd-1"] * 10, "ODD-1", *[f"odd-{n * 23}" for n in range(30)]]
                )
            rows.append(
                record
                | {"line_id": 10**12 + n * 3000, "batch_id": 0, "sent_at": self.time()}
            )
        return rows
