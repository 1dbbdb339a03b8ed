"""Column expressions over arrays of spans: structs with a `kind`, a `start` and an `end`.

Positions are zero-based code point offsets, ends are exclusive, and arrays are sorted by start.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakegauge.functions.arrays import bind_once, prefix_scan


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each span, or each group of overlapping spans, in `text` with one `placeholder`."""

    def replace_spans(bound_spans: Column, max_ends: Column) -> Column:
        def gap_before(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, index - 1))
            gap = F.substr(text, prev_end + 1, span["start"] - prev_end)
            return F.when(span["start"] >= prev_end, gap)

        suffix = F.substr(text, F.zeroifnull(F.array_max(max_ends)) + 1)
        return F.array_join(
            F.array_append(F.transform(bound_spans, gap_before), suffix), placeholder
        )

    def with_max_ends(bound_spans: Column) -> Column:
        return bind_once(
            prefix_scan(bound_spans["end"], F.greatest),
            lambda max_ends: replace_spans(bound_spans, max_ends),
        )

    return F.when(F.isnotnull(text), bind_once(spans, with_max_ends))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` values."""
    fields = ("kind", "start", "end")
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
