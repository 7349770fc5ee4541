"""PII redaction based on term disclosure risk (Sánchez and Batet, 2016).

Regexes detect the protected entities: email and IP addresses, card and phone numbers. Masking them
is not enough if a nearby name or street allows re-identification. The risk of a term t is estimated
from the corpus as its pointwise mutual information with an entity c, log(P(c | t) / P(c)), divided
by the information content of c, -log P(c). Its disclosure score is the maximum over all entities.
"""

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    exists,
    expr,
    format_string,
    lit,
    log,
    lower,
    map_from_arrays,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from slabworks.llm.arrays import Words, hash_strings, concat_ranges, to_utf8_buffer
from slabworks.llm.frames import (
    annotate,
    join_results,
    document_key,
    settle,
    slice_batches,
)
from slabworks.llm.spans import mask_spans
from slabworks.operators.sieve import TaskBloomFilter

# Patterns by entity kind, in tie-breaking order. (*SKIP) does not affect the matches; it keeps
# the search linear on long runs that fail to match.
ENTITY_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

# Rare pairs may co-occur by chance, so add this pseudocount of texts with the term but no entity.
_SMOOTHING = 0.5

_CANDIDATE_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, term: long>>"
)
_COOCCURRENCE_SCHEMA = pa.schema(
    dict.fromkeys(["term", "entity", "version", "n"], pa.int64())
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for scoring and redacting terms that disclose an entity.

    A term and an entity co-occur if they are at most ``window`` terms apart. Every such pair is
    scored, with smoothing if it appears in fewer than ``min_support`` distinct texts. A term
    scoring at least ``generalise_at`` is replaced by the ``broader`` entry for its lowercase form,
    or else by a placeholder such as ``[NAME]``. At ``remove_at`` or above it is fully redacted.
    """

    window: int = 12
    min_support: int = 3
    generalise_at: float = 0.9
    remove_at: float = 0.99
    broader: Mapping[str, str] = field(default_factory=dict)


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add the ``spans`` of ``text`` that disclose PII, and the redacted ``clean_text``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``disclosure``
    score. Entities are replaced by their kind, such as ``[EMAIL]``. Spans of kind ``term`` are
    case-insensitive alphanumeric tokens, and are redacted everywhere, not just near the entity.

    Null and empty texts have no spans and are left unchanged. Duplicate texts, including duplicate
    rows, count as one observation and get the same spans; ids may be null or non-unique. Only
    documents that may contain a disclosing term are shuffled.
    """
    disclosing_terms = settle(find_disclosing_terms(documents, policy))
    find_spans = partial(
        _find_candidates, _Scanner(), TaskBloomFilter(disclosing_terms, "term")
    )
    annotated = annotate(documents, find_spans, _CANDIDATE_SCHEMA)
    has_terms = exists("spans", lambda span: span.kind == "term")

    candidates = settle(annotated.filter(has_terms))
    entity_score = lit(1.0)
    confirmed_spans = settle(
        candidates.select(
            document_key().alias("key"), posexplode("spans").alias("place", "span")
        )
        .distinct()
        .join(disclosing_terms, col("span.term") == col("term"), "left")
        .filter("span.kind != 'term' OR disclosure IS NOT NULL")
        .withColumn(
            "span", _with_disclosure(col("span"), coalesce("disclosure", entity_score))
        )
        .groupBy("key")
        .agg(sort_array(collect_list(struct("place", "span"))).span.alias("spans"))
    )
    entity_spans = transform("spans", lambda span: _with_disclosure(span, entity_score))
    return (
        annotated.filter(~has_terms)
        .withColumn("spans", entity_spans)
        .union(join_results(candidates, document_key(), confirmed_spans))
        .withColumn("spans", coalesce("spans", array()))
        .withColumn(
            "clean_text",
            mask_spans(col("text"), col("spans"), partial(_mask_span, policy)),
        )
    )


def find_disclosing_terms(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the hash (``term``) and ``disclosure`` score of each term that the policy redacts.

    Counts cover every document and are pre-aggregated on the map side.
    """
    count_cooccurrences = partial(_count_cooccurrences, _Scanner(), policy.window)
    counts = settle(
        documents.select("text", xxhash64("text").alias("version"))
        .mapInArrow(count_cooccurrences, "term long, entity long, version long, n long")
        .groupBy("term", "entity")
        .agg(F.sum("n").alias("rows"), count_distinct("version").alias("texts"))
    )
    n_docs = (
        counts.filter("term IS NULL AND entity IS NULL").agg(F.sum("rows")).first()[0]
        or 0
    )
    term_counts = counts.filter("entity IS NULL").selectExpr(
        "term", "rows AS term_rows"
    )
    entity_information = counts.filter("term IS NULL").select(
        "entity", log(n_docs / nullif("texts", lit(0))).alias("information")
    )
    support = col("texts")
    term_support = expr("term_rows - (rows - texts)")
    is_rare = support < policy.min_support
    conditional_info = -log(
        support / (term_support + when(is_rare, _SMOOTHING).otherwise(0))
    )
    # In a large corpus, any rare term scores high with an entity it co-occurs with by chance, so
    # weight rare pairs by the fraction of the term's texts that contain the pair.
    weight = when(is_rare, support / term_support).otherwise(1)
    disclosure = weight * (1 - try_divide(conditional_info, "information"))
    return (
        counts.join(term_counts, "term")
        .join(entity_information, "entity")
        .groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"))
        .filter(col("disclosure") >= policy.generalise_at)
    )


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each valid match. Matches of one kind never overlap."""
    return [
        (kind, *match.span())
        for kind, pattern in ENTITY_PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_valid_entity(kind, match[0])
    ]


def _is_valid_entity(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (doubled_sum + sum(digits[::-2])) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def _hash_entity(kind: str, value: str) -> int:
    """Hash the normalised entity so that case and formatting variants get the same hash."""
    normalised = (
        "".join(filter(str.isdigit, value))
        if kind in ("card", "phone")
        else value.lower()
    )
    return xxh3_64_intdigest(f"{kind}:{normalised}".encode()) >> 1


class _Scanner:
    """Extracts terms and entities from a batch of texts."""

    @cached_property
    def _in_terms(self) -> np.ndarray:
        return np.char.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))

    def terms(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the terms, their distinct hashes, and each term's index into those hashes."""
        data, _ = to_utf8_buffer(texts)
        term_mask = self._in_terms[:256][data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        term_mask[non_ascii] = self._in_terms[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        words = Words(texts, term_mask)
        vocabulary, codes = words.distinct
        hashes, inverse = np.unique(
            hash_strings(pc.utf8_lower(vocabulary)), return_inverse=True
        )
        return words, hashes.view(np.int64), inverse[codes]

    def entities(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[tuple[str, int, int]]]]:
        """Yield the row index, text and entities of each text that contains an entity."""
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            if matches := find_entities(text := texts[row].as_py()):
                yield row, text, matches


def _count_cooccurrences(
    scanner: _Scanner, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield document counts: overall, per term, per entity and per co-occurring pair."""
    for batch in slice_batches(batches):
        words, hashes, codes = scanner.terms(batch["text"])
        term_doc_keys = np.sort(codes * len(batch) + words.owner)
        doc_freqs = np.bincount(
            term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0] // len(batch)
        )
        nulls = pa.nulls(len(hashes), pa.int64())
        yield pa.record_batch([hashes, nulls, nulls, doc_freqs], _COOCCURRENCE_SCHEMA)

        starts, ends = words.spans()
        records, text_hashes = [(None, None, None, len(batch))], batch[
            "version"
        ].to_pylist()
        for row, text, entities in scanner.entities(batch["text"]):
            doc_slice = slice(*words.first[row : row + 2])
            terms = hashes[codes[doc_slice]].tolist()
            pairs = _find_entity_term_pairs(
                text, entities, terms, starts[doc_slice], ends[doc_slice], window
            )
            records += [(term, entity, text_hashes[row], 1) for term, entity in pairs]
        yield pa.record_batch([*map(list, zip(*records))], _COOCCURRENCE_SCHEMA)


def _find_entity_term_pairs(
    text: str,
    entities: list,
    terms: list[int],
    starts: np.ndarray,
    ends: np.ndarray,
    window: int,
) -> set[tuple[int | None, int]]:
    """Return the ``(term, entity)`` pairs within the window, plus ``(None, entity)`` per entity."""
    pairs = set()
    for kind, start, end in entities:
        entity = _hash_entity(kind, text[start:end])
        left = np.searchsorted(ends, start, "right")
        right = np.searchsorted(starts, end)
        context_terms = (
            terms[max(left - window, 0) : left] + terms[right : right + window]
        )
        pairs.update((term, entity) for term in [None, *context_terms])
    return pairs


def _find_candidates(
    scanner: _Scanner, bloom: TaskBloomFilter, batch: pa.RecordBatch
) -> list:
    """Return each text's entities and any Bloom filter matches outside them, sorted by start."""
    spans = [[] for _ in range(len(batch))]
    entity_masks = {}
    for row, text, entities in scanner.entities(batch["text"]):
        entity_masks[row] = np.zeros(len(text), bool)
        for kind, start, end in entities:
            spans[row].append((kind, start, end, None))
            entity_masks[row][start:end] = True
    words, hashes, codes = scanner.terms(batch["text"])
    candidates = np.flatnonzero(bloom.passes(hashes)[codes])
    columns = (
        words.owner[candidates],
        *words.spans(candidates),
        hashes[codes[candidates]],
    )
    for row, start, end, term in zip(*(column.tolist() for column in columns)):
        if row not in entity_masks or not entity_masks[row][start:end].any():
            spans[row].append(("term", start, end, term))
    return [[sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans]]


def _with_disclosure(span: Column, disclosure: Column) -> Column:
    return span.dropFields("term").withField("disclosure", disclosure)


def _mask_span(policy: RedactionPolicy, span: Column, value: Column) -> Column:
    placeholder = when(value.rlike(r"\p{N}"), "[NUMBER]").when(
        value.rlike(r"^\p{Lu}"), "[NAME]"
    )
    replacement = placeholder.otherwise("[WORD]")
    if policy.broader:
        broader_map = map_from_arrays(
            lit([*policy.broader]), lit([*policy.broader.values()])
        )
        replacement = coalesce(broader_map[lower(value)], replacement)
    return (
        when(span.kind != "term", format_string("[%s]", upper(span.kind)))
        .when(span.disclosure >= policy.remove_at, "[REMOVED]")
        .otherwise(replacement)
    )
