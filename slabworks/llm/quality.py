"""Line-level quality filtering: drop non-prose lines, then flag documents that lost too much text.

All processing is map-side, with no shuffle.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slabworks.llm.arrays import Words, lengths_to_offsets, hash_windows
from slabworks.llm.frames import annotate

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

# Words and phrases treated as site navigation when they make up a whole line.
MENU_ITEMS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "next page",
    "previous page",
    "read more",
    "click here",
    "back to top",
    "skip to content",
)

# Phrases typical of legal notices and site prompts.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
    "©",
)

REPEAT_WINDOW = 5

_SENTENCE_END_PATTERN = r"""(?:[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？][」』”]*)"""
_SEPARATOR_PATTERN = r"[|»›•·]|\s[>/]\s"
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_navigation_lines long, n_boilerplate_lines long, n_punctuation_lines long,
    lost_chars long, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    menu_items: tuple[str, ...] = MENU_ITEMS
    max_menu_item_words: int = 3
    boilerplate: tuple[str, ...] = BOILERPLATE
    max_boilerplate_words: int = 30
    max_noise_percent: int = 10
    max_lost_percent: int = 50
    min_words: int = 10
    max_repeat_percent: int = 20


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``clean_text`` (``text`` with failing lines removed) and a ``kept`` flag.

    A failing line is attributed to the first rule that it matches:

    - navigation: it is a menu item, or a delimited list of short items;
    - boilerplate: it is short and contains a boilerplate phrase;
    - punctuation: most of it follows its last sentence terminator, or its ratio of symbols,
      ``!`` and ``?`` is too high.

    Blank lines are preserved. A document is rejected if the removed lines (``lost_chars``) account
    for too many of its ``word_chars``, or if the original text is too short or repetitive
    (``base_failed``). Supporting metrics are also added: failing line counts per rule, ``n_words``,
    ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in
    a 5-gram that occurs more than once in the text).

    Each row is evaluated independently and in full, so duplicate rows get the same result and ids
    are ignored. A null text is treated as empty: all its counts are 0, and it is rejected.
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col(
        "word_chars"
    )
    return (
        annotate(documents, partial(_compute_metrics, rules), _METRICS_SCHEMA)
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & within_loss_limit)
    )


def _compute_metrics(rules: QualityRules, batch: pa.RecordBatch) -> list:
    doc_lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
    lines = doc_lines.flatten()
    doc_indices = pc.list_parent_indices(doc_lines).to_numpy()
    words = Words(lines)
    char_counts = _count_marked_bytes(words, words.inside & (words.data & 0xC0 != 0x80))
    failed_rule = _find_first_failed_rule(rules, lines, words, char_counts)
    is_valid = failed_rule == 0

    def sum_by_doc(per_line: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(per_line)[doc_lines.offsets.to_numpy()])

    valid_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(sum_by_doc(is_valid)), lines.filter(is_valid)
    )
    is_repeated = _flag_repeated_words(words.hashes(), doc_indices[words.owner])
    return [
        sum_by_doc(words.counts),
        sum_by_doc(char_counts),
        sum_by_doc(_count_characters(words, SYMBOLS)),
        sum_by_doc(_flag_duplicate_lines(lines, doc_indices) & (words.counts > 0)),
        sum_by_doc(np.diff(lengths_to_offsets(is_repeated)[words.first])),
        *(sum_by_doc(failed_rule == rule) for rule in (1, 2, 3)),
        sum_by_doc(char_counts * ~is_valid),
        pc.binary_join(valid_lines, pa.scalar("\n", lines.type)),
    ]


def _find_first_failed_rule(
    rules: QualityRules, lines: pa.Array, words: Words, char_counts: np.ndarray
) -> np.ndarray:
    """Return the 1-based index of the first rule each line fails, or 0 if it passes them all."""
    separator_counts = pc.count_substring_regex(lines, _SEPARATOR_PATTERN).to_numpy()
    has_short_items = words.counts - separator_counts <= rules.max_menu_item_words * (
        separator_counts + 1
    )
    is_navigation = (separator_counts >= 2) & has_short_items
    is_navigation |= _match_lines(
        lines, rf"(?i)^[^\pL\pN]*{_build_alternation(rules.menu_items)}[^\pL\pN]*$"
    )

    is_boilerplate = words.counts <= rules.max_boilerplate_words
    is_boilerplate &= _match_lines(
        lines, f"(?i){_build_alternation(rules.boilerplate)}"
    )

    is_unterminated = ~_match_lines(lines, rf"{_SENTENCE_END_PATTERN}\s*$")
    unterminated_lines = lines.filter(is_unterminated)
    suffixes = pc.replace_substring_regex(
        unterminated_lines, f"^.*{_SENTENCE_END_PATTERN}", ""
    )
    lengths = [
        pc.utf8_length(strings).to_numpy() for strings in (suffixes, unterminated_lines)
    ]
    is_unterminated[is_unterminated] = lengths[0] > lengths[1] // 2
    symbol_counts = _count_characters(words, SYMBOLS + b"!?")
    is_noisy = (symbol_counts > 1) & (
        100 * symbol_counts > rules.max_noise_percent * char_counts
    )

    return np.select(
        [words.counts == 0, is_navigation, is_boilerplate, is_unterminated | is_noisy],
        [0, 1, 2, 3],
    )


def _build_alternation(phrases: tuple[str, ...]) -> str:
    return "(?:" + "|".join(map(re.escape, phrases)) + ")" if phrases else r"[^\s\S]"


def _match_lines(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count_marked_bytes(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.offsets))


def _count_characters(words: Words, characters: bytes) -> np.ndarray:
    return _count_marked_bytes(
        words, np.isin(np.arange(256), list(characters))[words.data]
    )


def _flag_duplicate_lines(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same document."""
    keys = doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _flag_repeated_words(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in an n-gram that occurs more than once in the same document."""
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(doc_indices[last_offset:] == doc_indices[:-last_offset])
    keys = hash_windows(hashes, starts, REPEAT_WINDOW) + doc_indices[starts].astype(
        np.uint64
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
