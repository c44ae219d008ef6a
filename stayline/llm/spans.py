"""SQL expressions on arrays of spans: structs of ``start``, ``end`` and ``kind``, in code points, end exclusive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"
SCAN_BLOCK = 256


def let(body: str, **bindings: str) -> str:
    """Build a SQL let expression around ``body``. Each binding is evaluated once and may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan_sql(values: str, step: str = "total + item") -> str:
    """Build SQL for the prefix scan of an integer array: 0, then the running ``total`` after each ``item``.

    Appending copies the array, so the scan runs in blocks to stay cheap on long arrays.
    """
    last_total = "element_at(totals, -1)"
    append_block_total = (
        f"array_append(totals, aggregate(items, {last_total}, (total, item) -> {step}))"
    )
    append_item_total = f"array_append(totals, {let(step, total=last_total)})"
    block_scan = f"aggregate(items, array(carried[block]), (totals, item) -> {append_item_total})"
    slice_block = f"first_item -> slice(all_items, first_item + 1, {SCAN_BLOCK})"
    return let(
        f"flatten(transform(blocks, (items, block) -> slice({block_scan}, 1, {SCAN_BLOCK})))",
        all_items=values,
        blocks=f"transform(sequence(0, size(all_items), {SCAN_BLOCK}), {slice_block})",
        carried=f"aggregate(blocks, array(0), (totals, items) -> {append_block_total})",
    )


def sql_string_literals(values: Sequence[str]) -> str:
    """Format the values as comma-separated, escaped SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def in_order(spans: str, kinds: Sequence[str]) -> str:
    """Build SQL that sorts spans by start, then by their kind's position in ``kinds``, dropping any extra fields."""
    rank = f"array_position(array({sql_string_literals(kinds)}), span.kind)"
    keyed = f"transform({spans}, span -> struct(span.start AS start, {rank}, span.end AS end, span.kind AS kind))"
    return f"transform(sort_array({keyed}), span -> struct(span.start AS start, span.end AS end, span.kind AS kind))"


def redact_spans(spans: str) -> Column:
    """Replace each of the sorted spans in the ``text`` column with ``[KIND]``. Overlapping spans share a placeholder.

    The text is sliced as UTF-32, which allows constant-time access to any code point.
    """
    placeholder = "IF(place > 0 AND span.start < reach[place], '', concat('[', upper(span.kind), ']'))"
    gap = "greatest(coalesce(get(found, place + 1).start, n_points) - reach[place + 1], 0)"
    # Decode each gap with the preceding code point, because the decoder drops a leading byte-order mark.
    gap_text = f"substring(decode(substring(points, 4 * reach[place + 1] - 3, 4 * {gap} + 4), 'UTF-32'), 2)"
    segments = f"transform(found, (span, place) -> concat({placeholder}, {gap_text}))"
    redacted = let(
        f"concat(left(whole, found[0].start), array_join({segments}, ''))",
        found=spans,
        whole="make_valid_utf8(text)",
        points="encode(whole, 'UTF-32')",
        n_points="length(whole)",
        reach=prefix_scan_sql("found.end", "greatest(total, item)"),
    )
    return expr(f"IF(size({spans}) > 0, {redacted}, text)")


def span_summary(spans: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a SHA-256 digest of the base spans, and all ``spans`` as ``kind:start:end``."""

    def serialize(subset: str) -> str:
        return f"array_join(transform({subset}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def filter_by_kind(*kinds: str) -> str:
        return f"filter({spans}, span -> span.kind IN ({sql_string_literals(kinds)}))"

    return [
        *(
            expr(f"bigint(size({filter_by_kind(kind)})) AS n_{kind}")
            for kind in base_kinds
        ),
        expr(f"sha2({serialize(filter_by_kind(*base_kinds))}, 256) AS base_sha256"),
        expr(f"{serialize(spans)} AS spans"),
    ]
