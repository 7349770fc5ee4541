"""Keyword matching and tokenization for product names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    when,
)

from slabworks.functions.values import ColumnOrName, as_column
from slabworks.rules import Keywords

LETTERS = r"\p{L}+"
LETTERS_AND_DIGITS = r"[\p{L}\p{Nd}]+"


def classify(name: ColumnOrName, keywords: Keywords) -> Column:
    """Return the label of the first entry in ``keywords`` found in the name, or ``''`` if none is.

    Uses case-sensitive substring matching, so ``Golden`` is classified as gold.
    """
    name = as_column(name)
    labels = [
        when(name.contains(keyword), label) for keyword, label in keywords.items()
    ]
    return coalesce(*labels, lit(""))


def find_keywords(name: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return all keywords found in the name, in the order of ``keywords``."""
    name = as_column(name)
    matches = array(*[when(name.contains(keyword), keyword) for keyword in keywords])
    return array_compact(matches.cast("array<string>"))


def remove_keywords(name: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Replace every keyword in the name with a space, ignoring case."""
    escaped = (
        "".join(rf"\x{{{ord(char):x}}}" for char in keyword) for keyword in keywords
    )
    return regexp_replace(name, f"(?iu){'|'.join(escaped) or '(?!)'}", " ")


def extract_distinct_words(
    name: ColumnOrName, token_pattern: str = LETTERS_AND_DIGITS
) -> Column:
    """Return the tokens matching ``token_pattern``, lowercased, deduplicated and sorted.

    Tokenization comes first, because lowercasing can add combining marks that would split a token.
    """
    lowercased = lower(array_join(regexp_extract_all(name, lit(token_pattern), 0), " "))
    return sort_array(array_distinct(array_remove(split(lowercased, " "), "")))
