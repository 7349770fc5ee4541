"""Parse prices, stock quantities and thicknesses from seller-entered free text.

Only built-in expressions are used. Text is validated by regex before casting, because Spark's cast
also accepts forms such as ``18d`` and ``NaN``, and a failed cast costs an exception per row.
"""

from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    when,
)

from slabworks.functions.values import ColumnOrName, as_column

UNSIGNED_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
DECIMAL_PATTERN = rf"[+-]?{UNSIGNED_PATTERN}(?:[eE][+-]?[0-9]++)?"
THICKNESS_LABEL = "Thickness："

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_NON_DECIMAL_PLACEHOLDER = "²"
# Include unassigned code points, since the JVM may use an older Unicode version than Python.
_NON_ASCII_DIGIT_CANDIDATE = r"[\p{N}\p{Cn}&&[^0-9]]"


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return the non-ASCII digits (all in the first two Unicode planes) and their replacements."""
    digits = "".join(filter(str.isdigit, map(chr, range(0x80, 0x20000))))
    return digits, "".join(
        str(int(d)) if d.isdecimal() else _NON_DECIMAL_PLACEHOLDER for d in digits
    )


def normalize_digits(text: ColumnOrName) -> Column:
    """Map Unicode decimal digits to ASCII, and superscript, subscript and circled digits to ``²``."""
    text = as_column(text)
    translated = translate(text, *_build_digit_translation())
    return when(text.rlike(_NON_ASCII_DIGIT_CANDIDATE), translated).otherwise(text)


def _extract_number(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group as a double; return null if the pattern or group does not match."""
    matches = regexp_extract_all(text, lit(pattern), group)
    return get(array_remove(matches, ""), 0).cast("double")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a price or stock quantity by keeping only digits and decimal points.

    Signs, commas and units are stripped, so ``US$1,234.5`` is 1234.5 but the range ``$45-60`` is
    4560. Returns null if the stripped text has no digits, multiple decimal points or a non-decimal
    digit such as the ``²`` in ``m²``.
    """
    stripped = regexp_replace(
        normalize_digits(text), f"[^0-9.{_NON_DECIMAL_PLACEHOLDER}]+", ""
    )
    return _extract_number(stripped, rf"\A({UNSIGNED_PATTERN})\z")


def first_number(text: ColumnOrName) -> Column:
    """Extract the first unsigned number in the text, ignoring comma thousands separators."""
    number_text = regexp_extract(
        normalize_digits(text), r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?", 0
    )
    return _extract_number(_remove_substrings(number_text, ","), "(.+)")


def parse_measure(
    text: ColumnOrName, label: str = THICKNESS_LABEL, unit: str = "mm"
) -> tuple[Column, Column]:
    """The value and the deviation in text like ``Thickness：18mm(±1mm)``.

    Either may be absent. If a part is there but is no number in ``unit``, the whole text is
    distrusted and both are null.
    """
    text = _remove_substrings(text, label)
    value_text = substring_index(text, "(", 1)
    tolerance_text = get(split(text, r"\(", 3), 1)
    # Append a space so that a unit without a number is treated as invalid rather than absent.
    value = when(
        value_text != "", concat(_remove_substrings(value_text, unit), lit(" "))
    ).otherwise("")
    normalized = normalize_digits(
        concat_ws("(", value, _remove_substrings(tolerance_text, f"{unit})", "±"))
    )
    number_pattern = f"{_WHITESPACE_PATTERN}({DECIMAL_PATTERN}){_WHITESPACE_PATTERN}"
    measure_pattern = rf"\A(?:{number_pattern})?(?:\({number_pattern})?\z"
    return _extract_number(normalized, measure_pattern, 1), _extract_number(
        normalized, measure_pattern, 2
    )


def _remove_substrings(text: ColumnOrName, *substrings: str) -> Column:
    return reduce(lambda acc, substring: replace(acc, lit(substring)), substrings, text)


def mask_digit_runs(text: ColumnOrName) -> Column:
    """Replace each run of Unicode decimal digits with a single ``9``."""
    non_ascii_digits = "".join(filter(str.isdecimal, _build_digit_translation()[0]))
    return regexp_replace(
        translate(text, non_ascii_digits, "9" * len(non_ascii_digits)), "[0-9]+", "9"
    )
