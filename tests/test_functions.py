"""Test column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, lit

from slabworks.functions import links, numbers, values, words
from slabworks.rules import COLORS, STONE_TYPES
from tests.support.data import make_df, collect_dicts


@pytest.fixture
def check(spark):
    def assert_cases(expression, cases, input_type="string"):
        input_df = make_df(spark, f"x {input_type}", [(x,) for x in cases])
        results = [
            row["y"] for row in collect_dicts(input_df.select(expression.alias("y")))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_number_keeps_only_digits_and_decimal_points(check):
    valid = {
        "$45.50/㎡": 45.5,
        "US$1,234.5": 1234.5,
        "350㎡": 350,
        "12 sq.m": 12,
        "-5": 5,
    }
    concatenated = {
        "$45-60": 4560,
        "120 m2": 1202,
        "12,5": 125,
        "Approx. 30": 0.3,
        "1e5": 15,
    }
    unicode_digits = {
        "１２": 12,
        "٣٦.٥": 36.5,
        "\U0001d7d9": 1,
        "\U00011f53": 3,
        "½ 7": 7,
    }
    invalid = dict.fromkeys(
        [None, "", ".", "Negotiable", "120 m²", "① 9", "$45.00-60.00"]
    )
    check(numbers.parse_number("x"), valid | concatenated | unicode_digits | invalid)


def test_first_number_extracts_first_numeric_token(check):
    cases = {
        "$45-60": 45,
        "US$1,234.5": 1234.5,
        "12,5": 12,
        "Approx. 30": 30,
        "７.": 7,
        "no": None,
    }
    check(numbers.first_number("x"), cases)


def test_parse_measure_parses_fully_or_returns_nulls(check):
    valid = {
        "Thickness：18mm(±1mm)(sawn)": [18, 1],
        "18 mm (± 0.5 mm)": [18, 0.5],
        "18mm(-1mm)": [18, -1],
        "\xa0２０mm": [20, None],
        "(±1mm)": [None, 1],
    }
    invalid = [
        None,
        "",
        " (±1mm)",
        "mm(1mm)",
        "18mm(±1)",
        "2cm(±1mm)",
        "18d",
        "Thickness:18mm",
    ]
    value_and_tolerance = array(*numbers.parse_measure("x"))
    check(value_and_tolerance, valid | dict.fromkeys(invalid, [None, None]))


def test_parse_measure_accepts_custom_label_and_unit(check):
    value, _ = numbers.parse_measure("x", label="Width: ", unit="in.")
    check(value, {"Width: 24in.(±1in.)": 24, "Width: 24inx": None, "24mm": None})


def test_mask_digit_runs_masks_only_decimal_digits(check):
    check(numbers.mask_digit_runs("x"), {"$45.00-６0": "$9.9-9", "120 m³": "9 m³"})


def test_classify_follows_rule_order_and_is_case_sensitive(check):
    labels = array(words.classify("x", STONE_TYPES), words.classify("x", COLORS))
    cases = {
        "Black Gold Granite Marble": ["Мрамор", "Золотой"],
        "Semi White Onyx": ["Оникс", "Белый"],
        "Golden Macaubas Quartzite": ["Кварцит", "Золотой"],
        "white marble": ["", ""],
        None: ["", ""],
    }
    check(labels, cases)


def test_keywords_match_literally_and_may_be_empty(check):
    check(
        words.classify("x", {"a.c": "dot", "b": "bee"}), {"abc": "bee", "a.c b": "dot"}
    )
    check(words.classify("x", {}), {"Marble": ""})
    check(words.find_keywords("x", []), {"Marble": []})
    check(words.remove_keywords("x", ["a.c", "Éa"]), {"xA.Cy abc éA": "x y abc  "})


def test_extract_distinct_words(check):
    check(
        words.extract_distinct_words("x"),
        {'Slab, 3/4" SLAB Édition': ["3", "4", "slab", "édition"], "-": []},
    )
    check(
        words.extract_distinct_words("x", words.LETTERS), {"İz2b": ["b", "İz".lower()]}
    )


def test_site_name_extraction(check):
    cases = {
        "https://www.a.example.com/p/1": "a.example",
        "https://shop.example.com/x": "ps://shop.example",
        "https://www.example.org/": "",
        "https://www.compare.example.com/": "",
        "": None,
        None: None,
    }
    check(links.site_name("x"), cases)


def test_object_keys_round_trip_through_links(check):
    key = links.object_key(lit("c1"), "x")
    check(key, {0: "images/c1/1.jpg", 41: "images/c1/42.jpg"}, "long")
    check(
        links.extract_object_key(links.build_object_link("x", "s://b/"), "s://b/"),
        {"a/1.jpg": "a/1.jpg"},
    )
    check(
        links.extract_object_key("x", "s://b/"),
        {"s://c/k": None, "s://b/": "", None: None},
    )


def test_timestamp_truncation_ignores_session_time_zone(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    check(
        values.truncate_to_hour("x"),
        {dst_gap_time: datetime(2025, 3, 9, 2)},
        "timestamp_ntz",
    )
    check(
        values.truncate_to_week("x"), {dst_gap_time: date(2025, 3, 3)}, "timestamp_ntz"
    )
    check(
        values.truncate_to_month("x"),
        {datetime(2025, 1, 31, 23, 59): date(2025, 1, 1)},
        "timestamp_ntz",
    )
