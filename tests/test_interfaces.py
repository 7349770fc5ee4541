"""Test the contracts that consumers rely on: query output schemas and the catalog vocabulary."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from slabworks.cli import discover_queries
from slabworks.rules import COLORS, PALETTE, STONE_TYPES
from tests.support.data import Data

_QUERY_COLUMN_LINES = (
    Path(__file__).with_name("query_columns.txt").read_text().splitlines()
)
EXPECTED_COLUMNS = dict(line.split(": ") for line in _QUERY_COLUMN_LINES)


@pytest.fixture(scope="module")
def columns_on_empty_tables(request, spark, tmp_path_factory):
    """Yield a schema future per selected query. Small jobs mostly wait, so run them in parallel."""
    empty_data = Data.write(tmp_path_factory.mktemp("empty"), {})
    queries = discover_queries()

    def get_output_schema(name):
        result_df = queries[name](spark.newSession(), empty_data.folder)
        assert result_df.count() <= 1
        return ", ".join(map(" ".join, result_df.dtypes))

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(3) as pool:
        yield {
            (name := test.callspec.params["name"]): pool.submit(get_output_schema, name)
            for test in tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", discover_queries())
def test_query_returns_expected_schema_on_empty_tables(columns_on_empty_tables, name):
    assert columns_on_empty_tables[name].result() == EXPECTED_COLUMNS[name]


def test_keyword_labels_and_order_are_stable():
    def format_keywords(keywords):
        return ", ".join(map(" ".join, keywords.items()))

    assert format_keywords(STONE_TYPES) == (
        "Marble Мрамор, Granite Гранит, Onyx Оникс, Quartzite Кварцит, Sodalite Содалит, "
        "Macaubas Макаубас"
    )
    assert format_keywords(COLORS) == (
        "White Белый, Blue Синий, Grey Серый, Beige Бежевый, Green Зеленый, "
        "Multicolor Многоцветный, Gold Золотой, Brown Коричневый, Silver Серебряный, "
        "Purple Фиолетовый, Black Черный, Semi White Полубелый, Bordeaux Бордовый, Red Красный, "
        "Lilac Лиловый, Pink Розовый"
    )


def test_palette_reference_colors_and_order_are_stable():
    assert list(PALETTE) == list(COLORS.values())
    assert list(PALETTE.values()) == [
        [(240, 240, 240), (255, 255, 255)],
        [(0, 0, 255), (70, 130, 180)],
        [(128, 128, 128), (169, 169, 169)],
        [(245, 245, 220), (222, 184, 135)],
        [(0, 128, 0), (34, 139, 34)],
        [(255, 0, 255)],
        [(255, 215, 0), (255, 223, 0)],
        [(139, 69, 19), (160, 82, 45)],
        [(192, 192, 192)],
        [(128, 0, 128), (75, 0, 130)],
        [(0, 0, 0)],
        [(245, 245, 245)],
        [(128, 0, 0)],
        [(255, 0, 0)],
        [(221, 160, 221)],
        [(255, 182, 193)],
    ]
