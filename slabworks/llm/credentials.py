"""Secret scanning that links the parts of a credential, in built-in expressions only.

Some strings are secrets by their look. Others, such as a short password, a random-looking token, a
user name or a host, are everywhere, and matter only together. So every candidate has a role, and a
weak one is reported only if an interval join finds a complementary part near it in the same scope.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from slabworks.llm.frames import join_results, document_key, settle
from slabworks.llm.spans import mask_spans


@dataclass(frozen=True)
class CredentialRule:
    """A kind of candidate. The pattern ends with its one group, the value, which must ``fit``."""

    kind: str
    role: str
    pattern: str
    fit: str = ""
    strong: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_PASSWORD_KEY_PATTERN = "(?:pass(?:word|wd)?|pwd|secret|token|key)"
_USER_KEY_PATTERN = (
    r"(?:user(?:_?name)?|login|uid|(?:user|client|account|app|key)[_\x20]?s?id)"
)

# In the order that breaks ties. A strong part's span is its whole match, a weak part's its value.
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        fit="^.{12}",
        strong=True,
    ),
    CredentialRule("access", "identifier", r"(AKIA[A-Z0-9]{14,})", strong=True),
    CredentialRule("hex", "secret", r"([0-9a-f]{16,})", strong=True),
    CredentialRule(
        "password",
        "secret",
        rf"""(?i){_PASSWORD_KEY_PATTERN}{_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
    ),
    CredentialRule("password", "secret", r"://[^\s/:@]*+:([^\s/@]++)(?=@)"),
    CredentialRule(
        "token",
        "secret",
        r"(?<![A-Za-z0-9+/_.-])(?!//)([A-Za-z0-9+/_-]{20,}={0,2})",
        fit="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialRule(
        "user", "identifier", rf"(?i){_USER_KEY_PATTERN}{_ASSIGNMENT_PATTERN}([\w.@-]+)"
    ),
    CredentialRule("user", "identifier", r"://([^\s/:@]++)(?=:[^\s/@]++@)"),
    CredentialRule(
        "endpoint",
        "endpoint",
        rf"(?i)(?:://(?:[^\s/@]*+@)?+|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w++://))"
        r"([a-z0-9.-]*[a-z0-9](?::[0-9]+)?)",
    ),
)

# A blank line or a section header such as "[staging]" begins a new scope.
_SCOPE_BREAK_RULE = CredentialRule(
    "scope", "break", r"\n[\x20\t\r]*+(\n|\[[\w\x20.-]++\](?=\r?\n))"
)
# No text without one of these holds a strong part or a secret. It is far cheaper than the patterns.
_PREFILTER_PATTERN = r"[:=0-9]|AKIA|[a-f]{16}"


def find_secrets(
    documents: DataFrame, reach: int = 200, mask: str = "[SECRET]"
) -> DataFrame:
    """Add the ``spans`` of ``text`` that are parts of credentials, and ``clean_text`` without them.

    A span has a ``kind``, a ``role``, ``start``, ``end`` and ``value_start`` in code points, and
    tells whether it is ``linked``: a secret with an identifier or an endpoint, or one of those with
    a secret, at most ``reach`` code points apart in one scope. Values are replaced by ``mask``.

    A null or empty text has no spans and stays as it is. Spans depend on the text alone, so ids may
    be null or shared, and repeated rows get the same. Candidates are shuffled as positions only,
    and each meets only those within a few times the reach.
    """
    if reach < 1:
        raise ValueError("the reach must be positive")
    parts = settle(
        _find_candidates(documents.filter(col("text").rlike(_PREFILTER_PATTERN)))
    )
    span = struct("kind", "start", "end", "value_start", "role", "linked").alias("span")
    findings = settle(
        parts.join(
            _filter_paired_candidates(parts, reach), ["key", "number", "start"], "left"
        )
        .withColumn("linked", col("linked").isNotNull())
        .filter("strong OR linked")
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "number", span))).span.alias(
                "spans"
            )
        )
    )
    values = expr(
        "sort_array(transform(spans, s -> struct(s.value_start start, s.end end)))"
    )
    return (
        join_results(documents, document_key(), findings, to_few=True)
        .withColumn("spans", coalesce("spans", array()))
        .withColumn(
            "clean_text", mask_spans(col("text"), values, lambda span, value: lit(mask))
        )
    )


def _match_rule(number: int, part: CredentialRule) -> Column:
    """A part's description, with its matches, their values and the texts between them."""
    pattern = lit(part.pattern)
    found = arrays_zip(
        split("text", part.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, 1).alias("value"),
    )

    def lengths(match: Column) -> Column:
        sizes = [length(match[name]).alias(name) for name in ("gap", "whole", "value")]
        return struct(*sizes, match.value.rlike(part.fit).alias("fits"))

    described = {
        "number": number,
        "kind": part.kind,
        "role": part.role,
        "strong": part.strong,
    }
    return struct(
        *[lit(value).alias(name) for name, value in described.items()],
        when(col("text").rlike(part.pattern), transform(found, lengths)).alias(
            "matches"
        ),
    )


def _find_candidates(documents: DataFrame) -> DataFrame:
    """Every fitting match with its place and ``scope``, but for weak ones inside strong ones."""
    per_part = array(
        *[
            _match_rule(*numbered)
            for numbered in enumerate([*CREDENTIAL_RULES, _SCOPE_BREAK_RULE])
        ]
    )
    of_part = Window.partitionBy("key", "number").orderBy("place")
    in_text = Window.partitionBy("key").orderBy("start", "number")
    return (
        documents.select(document_key().alias("key"), per_part.alias("parts"))
        .dropDuplicates(["key"])
        .select("key", inline("parts"))
        .select("*", posexplode("matches").alias("place", "match"))
        .drop("matches")
        .withColumn("end", F.sum(expr("match.gap + match.whole")).over(of_part))
        .filter("match.fits")
        .withColumn("value_start", expr("end - match.value"))
        .withColumn("start", expr("if(strong, end - match.whole, value_start)"))
        .withColumn("scope", count_if(col("role") == "break").over(in_text))
        .withColumn("covered_to", F.max(expr("if(strong, end, 0)")).over(in_text))
        .filter("role != 'break' AND (strong OR end > covered_to)")
        .drop("place", "match", "covered_to")
    )


def _filter_paired_candidates(parts: DataFrame, reach: int) -> DataFrame:
    """The parts with a complementary one in reach, by an equi-join on cells of that width."""

    def cells(margin: int) -> Column:
        low = f"(value_start - {margin}) div {reach}"
        high = f"(end + {margin}) div {reach}"
        return expr(f"explode(sequence({low}, {high}))").alias("cell")

    is_secret = col("role") == "secret"
    seeking = parts.select("*", (~is_secret).alias("secret"), cells(reach))
    other = struct("value_start", "end").alias("other")
    offered = parts.select("key", "scope", is_secret.alias("secret"), other, cells(0))
    gap = expr("greatest(value_start - other.end, other.value_start - end)")
    return (
        seeking.join(offered, ["key", "scope", "secret", "cell"])
        .filter(gap.between(0, reach))
        .select("key", "number", "start", lit(True).alias("linked"))
        .distinct()
    )
