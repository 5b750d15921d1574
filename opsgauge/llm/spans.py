"""Column expressions for text spans. Offsets are zero-based code point positions, and end offsets are exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsgauge.functions.columns import let

_BLOCK_ITEMS = 128
_PAGE_CHARS = 1024


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``start``, ``end`` and ``value``."""

    def to_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        ends = cumulative_aggregate(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, to_span)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def cumulative_aggregate(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of non-negative integers. Uses blocks because each append copies the array."""

    def accumulate(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(values, F.array(initial), accumulate)

    def split_into_blocks(values: Column) -> Column:
        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK_ITEMS)
        )
        return F.transform(
            block_starts, lambda start: F.slice(values, start, _BLOCK_ITEMS)
        )

    def scan_blocks(blocks: Column) -> Column:
        prefixes = scan(
            F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)),
            F.lit(0),
        )
        prefixes = F.slice(prefixes, 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 2, _BLOCK_ITEMS),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def with_excerpts(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(excerpt)``, where ``excerpt(start, end)`` extracts a substring without scanning preceding text."""

    def apply_body(pages: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            first_page, last_page = (
                F.floor(offset / _PAGE_CHARS).cast("int")
                for offset in (start, F.greatest(start, end))
            )
            page_text = F.concat_ws(
                "", F.slice(pages, first_page + 1, last_page - first_page + 1)
            )
            return F.substring(page_text, start % _PAGE_CHARS + 1, end - start)

        return body(excerpt)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0), apply_body
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with its ``replacement``. Overlapping spans merge and use the first one's."""

    def rewrite_text(excerpt: Callable[[Column, Column], Column]) -> Column:
        def build_segment(prev_end: Column, span: Column) -> Column:
            gap = excerpt(prev_end, F.coalesce(span["start"], F.length(text)))
            return F.concat_ws(
                "", gap, F.when(span["start"] >= prev_end, span["replacement"])
            )

        running_max_ends = cumulative_aggregate(
            F.array_prepend(spans["end"], 0), lambda a, b: F.greatest(a, b)
        )
        return F.concat_ws("", F.zip_with(running_max_ends, spans, build_segment))

    return F.when(F.size(spans) > 0, with_excerpts(text, rewrite_text)).otherwise(text)
