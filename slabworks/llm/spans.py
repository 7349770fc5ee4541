"""Column expressions for arrays of text spans (``kind``, ``start``, ``end``), sorted by start."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def mask_spans(
    text: Column, spans: Column, mask: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with ``mask(span, span_text)``.

    Overlapping spans are merged and use the first span's mask. The text is sliced as UTF-32, where
    code point lookup needs no scan, so the cost stays linear in text length even with many spans.
    """

    def build_masked_text(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            data = context.wide.substr(
                (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), data), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = context.ends[index]
            segment = concat(
                slice_text(prev_end, span.start),
                mask(span, slice_text(span.start, span.end)),
            )
            return when(span.start >= prev_end, segment)

        suffix = slice_text(element_at(context.ends, -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    ends = sort_array(array_append(spans.getField("end"), lit(0).cast("long")))
    precomputed = array(
        struct(encode(text, "UTF-32").alias("wide"), ends.alias("ends"))
    )
    return when(
        size(spans) > 0, transform(precomputed, build_masked_text)[0]
    ).otherwise(text)


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    items = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(items, ",")
