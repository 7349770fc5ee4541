"""Audits that show maintainers the gaps in the number parsing and keyword rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    posexplode,
    sort_array,
    struct,
    when,
)

from slabworks.cards.cleaning import deduplicate_cards
from slabworks.functions.numbers import (
    first_number,
    mask_digit_runs,
    parse_measure,
    parse_number,
)
from slabworks.functions.values import is_non_empty
from slabworks.functions.words import (
    LETTERS,
    classify,
    find_keywords,
    extract_distinct_words,
)
from slabworks.rules import DEFAULT_RULES, Rules
from slabworks.schemas import CARD_KEY


def _unpivot_raw_fields(cards: DataFrame, *fields: str) -> DataFrame:
    """Unpivot to one row per card and ``field``, keeping only non-empty ``raw_text``."""
    raw_fields = cards.select(
        *CARD_KEY, *[col(f"{field}_raw").alias(field) for field in fields]
    )
    return raw_fields.unpivot(CARD_KEY, list(fields), "field", "raw_text").filter(
        is_non_empty("raw_text")
    )


def find_misparsed_numbers(cards: DataFrame) -> DataFrame:
    """Find parsed price and stock values that differ from the first number in the raw text.

    These come from ranges, decimal commas and units like ``m2`` whose digits were concatenated.
    """
    return (
        _unpivot_raw_fields(cards, "price", "stock")
        .withColumns(
            {
                "parsed": parse_number("raw_text"),
                "first_number": first_number("raw_text"),
            }
        )
        .filter(col("parsed") != col("first_number"))
        .distinct()
    )


def count_unparsed_formats(cards: DataFrame) -> DataFrame:
    """Count cards and crawls for each text format that cannot be parsed as a number."""
    thickness = when(col("field") == "thickness", coalesce(*parse_measure("raw_text")))
    is_unparsed = thickness.otherwise(parse_number("raw_text")).isNull()
    return (
        _unpivot_raw_fields(cards, "price", "stock", "thickness")
        .filter(is_unparsed)
        .distinct()
        .groupBy("field", mask_digit_runs("raw_text").alias("shape"))
        .agg(
            count("*").alias("n_cards"),
            count_distinct("crawl_id").alias("n_crawls"),
            F.min("raw_text").alias("example"),
        )
    )


def find_shadowed_keywords(cards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find keyword pairs that co-occur in names, where ``winner`` has priority over ``loser``."""
    matches = {
        "stone_type": find_keywords("name", rules.stone_types),
        "color": find_keywords("name", rules.colors),
    }
    return (
        deduplicate_cards(cards, "name")
        .groupBy("name")
        .count()
        .withColumns(matches)
        .unpivot("count", list(matches), "kind", "keywords")
        .select("*", posexplode("keywords").alias("position", "loser"))
        .filter(col("position") > 0)
        .groupBy("kind", get("keywords", 0).alias("winner"), "loser")
        .agg(F.sum("count").alias("n_cards"), count("*").alias("n_names"))
    )


def find_keyword_candidates(
    cards: DataFrame, rules: Rules = DEFAULT_RULES, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` words that occur in more names without a stone type than with one."""
    has_stone_type = classify("name", rules.stone_types) != ""
    top_words = (
        cards.select("name")
        .distinct()
        .withColumn("is_typed", has_stone_type)
        .select(
            "is_typed", explode(extract_distinct_words("name", LETTERS)).alias("word")
        )
        .groupBy("word")
        .agg(
            count_if(~col("is_typed")).alias("n_untyped"),
            count_if("is_typed").alias("n_typed"),
        )
        .filter(col("n_untyped") > col("n_typed"))
        .orderBy(desc("n_untyped"), "word")
        .limit(top_n)
    )
    ranking = sort_array(collect_list(struct(-col("n_untyped"), *top_words.columns)))
    return (
        top_words.agg(ranking.alias("ranking"))
        .select(posexplode("ranking"))
        .selectExpr("col.word", "pos + 1 AS word_rank", "col.n_untyped", "col.n_typed")
    )
